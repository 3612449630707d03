"""Helpers the corpus operators share: kept tables, id filters, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbflow.session import new_run_folder

#: Bits of an id filter.  Its rows are at most 2048 bitmaps of 4 KB, whatever the input.
FILTER_BITS = 1 << 26


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage with files every executor can read, so later steps
    survive lost executors and never recompute ``df``.
    """
    path = f"{new_run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``ids`` and those where it is not.

    The ids are folded into a bitmap of :data:`FILTER_BITS` bits, at most
    8 MB however many ids there are, and only that bitmap is broadcast.  The
    first part holds every row with a listed id and some others (rows that
    share a bit); the second part holds none.  It spares a later join from
    shuffling wide rows that have no partner.
    """
    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    marks = (ids.select(slot(F.col(key)).alias("_slot"))
             .groupBy(F.bitmap_bucket_number("_slot").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    place = F.bitmap_bit_position(F.col("_at"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = (rows.select(F.struct(*rows.columns).alias("_row"), slot(F.col(key)).alias("_at"))
              .join(F.broadcast(marks), F.bitmap_bucket_number("_at") == F.col("_bucket"), "left")
              .withColumn("_listed", F.coalesce(
                  byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0,
                  F.lit(False))))
    return marked.filter("_listed").select("_row.*"), marked.filter("not _listed").select("_row.*")


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is null or not in ``ids``; only rows that may be listed are shuffled."""
    listed, rest = split_by_ids(rows, ids, key)
    return rest.unionByName(listed.join(ids, key, "left_anti"))


def one_row_per_id(rows: DataFrame, key: str) -> DataFrame:
    """Of rows that repeat a ``key``, keep the smallest one, compared by column; rows without a key all stay.

    Only rows whose key repeats are shuffled, so columns of the others may be wide.
    """
    repeated = keep(rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
                    .filter("n > 1").select(key), "repeated")
    some, rest = split_by_ids(rows, repeated, key)
    first = (some.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.min(F.struct(*rows.columns)).alias("_row")).select("_row.*"))
    return rest.unionByName(some.filter(F.col(key).isNull())).unionByName(first)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every node of an undirected graph: ``node``, ``component``.

    ``component`` is the smallest node reachable.  Alternates between linking
    each node's larger neighbours and its smaller neighbours to its smallest
    one until nothing changes; the number of steps grows with the logarithm
    of the graph.  Minima are pre-aggregated and joined back, so a node with
    very many links costs no single task.  Nodes without links do not appear.
    """
    def checksum(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = keep(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .filter("u > v").distinct(), "links")
    before = checksum(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
        outward = (both.join(smallest, F.col("u") == F.col("x")).filter("v > u")
                   .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        smallest = outward.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
        inward = (outward.join(smallest, F.col("u") == F.col("x"))
                  .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                  .select("e.u", "e.v").filter("u > v").distinct())
        edges = keep(inward, "links")
        after = checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
