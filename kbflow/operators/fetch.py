"""Fetch entries by key prefix for a stream or table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefix_lengths(requests: DataFrame, prefix: str = "id_prefix") -> list[int]:
    """Distinct prefix lengths among the requests (a handful of small numbers)."""
    rows = requests.select(F.length(prefix).alias("n")).where("n is not null").distinct().collect()
    return sorted(int(r["n"]) for r in rows)


def fetch_by_prefix(requests: DataFrame, entries: DataFrame, prefix: str = "id_prefix",
                    key: str = "id", lengths: list[int] | None = None) -> DataFrame:
    """Every (request, entry) pair where the entry key starts with the request's prefix.

    Matching is literal and case-sensitive.  The prefix test is turned into
    an equi-join: each entry is keyed by its leading substrings of the
    lengths that requests use, so the join shuffles on (length, prefix)
    instead of comparing every request with every entry.  A prefix asked by
    many requests yields its entries once per request; adaptive skew-join
    handling splits such hot keys.
    """
    if lengths is None:
        lengths = prefix_lengths(requests, prefix)
    # Without requests there is nothing to match; any length gives an empty join.
    lengths = lengths or [1]
    req = requests.select("*", F.length(prefix).alias("_plen"), F.col(prefix).alias("_pkey"))
    heads = F.explode(F.array(*[
        F.when(F.length(key) >= n, F.struct(F.lit(n).alias("_elen"), F.substring(key, 1, n).alias("_ekey")))
        for n in lengths]))
    keyed = entries.select("*", heads.alias("_head")).where("_head is not null").select(
        "*", "_head._elen", "_head._ekey").drop("_head")
    joined = req.join(keyed, (F.col("_plen") == F.col("_elen")) & (F.col("_pkey") == F.col("_ekey")))
    return joined.drop("_plen", "_pkey", "_elen", "_ekey")
