"""Institutions whose holdings are most alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Holders compared with one another in one row of work.
_BLOCK = 256


def _block(at: Column) -> Column:
    return F.slice("holders", at + 1, F.lit(_BLOCK))


def shared_entries(held: DataFrame) -> DataFrame:
    """``(a, b, shared)``: entries that both of two institutions hold, for all pairs ``a < b`` with any.

    ``held`` has distinct ``(institution_id, entry_id)`` pairs.  Entries sold as
    a package have the same holders, so equal lists of holders are counted
    first and compared once.  Long lists are cut into blocks that are spread over
    the cluster, and pairs are summed before they are shuffled.
    """
    lists = (held.groupBy("entry_id").agg(F.array_sort(F.collect_list("institution_id")).alias("holders"))
             .where(F.size("holders") > 1).groupBy("holders").agg(F.count("*").alias("entries")))
    last = F.size("holders") - 1
    blocks = (lists.select("*", F.explode(F.sequence(F.lit(0), last, F.lit(_BLOCK))).alias("i"))
              .select("*", F.explode(F.sequence("i", last, F.lit(_BLOCK))).alias("j"))
              .select("entries", _block(F.col("i")).alias("left"), _block(F.col("j")).alias("right"))
              .repartition("left", "right"))
    return (blocks.select("entries", "right", F.explode("left").alias("a"))
            .select("entries", "a", F.explode("right").alias("b")).where("a < b")
            .groupBy("a", "b").agg(F.sum("entries").alias("shared")))


def peer_institutions(holdings: DataFrame, peers: int = 10) -> DataFrame:
    """The ``peers`` institutions most like each one: ``(institution_id, rank, peer_id, shared, similarity)``.

    ``similarity`` is the number of entries both hold over the number that
    either holds; of equal peers the smaller id comes first.  Repeated holdings
    count once, those without an institution or entry not at all.
    """
    held = holdings.where("institution_id IS NOT NULL AND entry_id IS NOT NULL").select(
        "institution_id", "entry_id").distinct()
    sizes = held.groupBy("institution_id").agg(F.count("*").alias("size"))
    pairs = shared_entries(held)
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("institution_id").alias(side), F.col("size").alias(f"size_{side}")), side)
    alike = pairs.withColumn("similarity", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
    both = alike.select("shared", "similarity", F.inline(F.array(
        F.struct(F.col("a").alias("institution_id"), F.col("b").alias("peer_id")),
        F.struct(F.col("b").alias("institution_id"), F.col("a").alias("peer_id")))))
    # Spark keeps the first rows of each institution per task before it shuffles them.
    best_first = Window.partitionBy("institution_id").orderBy(F.desc("similarity"), "peer_id")
    return (both.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= peers)
            .select("institution_id", "rank", "peer_id", "shared", "similarity"))
