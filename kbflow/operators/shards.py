"""Key-prefix shards and balanced pages of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbflow.operators.sequence import number_within_groups

HEX_DIGITS = "0123456789abcdef"
REMAINDER_SHARD = "rest"


def hex_prefixes(digits: int = 2) -> list[str]:
    """All lower-case hex prefixes of ``digits`` characters, ``00`` .. ``ff``."""
    prefixes = [""]
    for _ in range(digits):
        prefixes = [p + d for p in prefixes for d in HEX_DIGITS]
    return prefixes


def prefix_shard(key: Column | str, digits: int = 2, remainder: str = REMAINDER_SHARD) -> Column:
    """The shard of a key: its first ``digits`` characters when all are lower-case hex.

    Keys that are NULL, shorter, or start otherwise (upper case, a space,
    ``legacy-``) go to the remainder shard.
    """
    col = F.col(key) if isinstance(key, str) else key
    head = F.substring(col, 1, digits)
    return F.when(head.rlike(f"\\A[0-9a-f]{{{digits}}}\\z"), head).otherwise(F.lit(remainder))


def assign_prefix_shards(rows: DataFrame, key: str = "id", digits: int = 2) -> DataFrame:
    """``(id, shard)`` for every row; shards are disjoint and cover the table."""
    return rows.select(F.col(key).alias("id"), prefix_shard(key, digits).alias("shard"))


def shard_sizes(rows: DataFrame, key: str = "id", digits: int = 2) -> DataFrame:
    """``(shard, rows)`` for every prefix shard and the remainder, empty shards included.

    Counts combine map-side; the list of shards (16^digits + 1 names) is
    joined in as a broadcast table of that fixed size.
    """
    spark = rows.sparkSession
    names = spark.createDataFrame([(p,) for p in hex_prefixes(digits)] + [(REMAINDER_SHARD,)], "shard string")
    counts = rows.groupBy(prefix_shard(key, digits).alias("_shard")).agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(F.broadcast(names), F.col("_shard") == F.col("shard"), "right")
    return joined.select("shard", F.coalesce("_n", F.lit(0)).cast("bigint").alias("rows"))


def page_of_rank(rank: Column, total: Column, pages: int) -> Column:
    """Page (0-based) of the row at 0-based ``rank`` among ``total`` rows.

    With q = total div pages and r = total mod pages, page i holds q + 1 rows
    if i < r and q otherwise, starting at i*q + min(i, r).  Long arithmetic.
    """
    q = F.floor(total / pages).cast("bigint")
    r = (total % pages).cast("bigint")
    big = r * (q + 1)  # rows covered by the r larger pages
    in_big = F.floor(rank / (q + 1)).cast("bigint")
    in_small = (r + F.floor((rank - big) / F.when(q == 0, F.lit(1)).otherwise(q))).cast("bigint")
    return F.when(rank < big, in_big).otherwise(in_small).cast("int")


def balanced_pages(rows: DataFrame, key: str = "id", pages: int = 16,
                   partitions: int | None = None) -> DataFrame:
    """``(id, page_no)``: rows in key order cut into ``pages`` near-equal pages.

    Ranks come from a range-partitioned numbering, not a single-partition
    window, so the cost spreads over the cluster.  Only the row count (one
    number) reaches the driver.
    """
    keyed = rows.select(F.col(key).alias("id"))
    ranked = number_within_groups(keyed, [], [F.col("id")], name="_rank", partitions=partitions)
    total = ranked.count()
    return ranked.select("id", page_of_rank(F.col("_rank") - 1, F.lit(total).cast("bigint"),
                                            pages).alias("page_no"))
