"""Keyed sums and counts of document batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def grouped_sum(rows: DataFrame, key: str, value: str, name: str = "sum") -> DataFrame:
    """``(key, sum)`` of an integer column per key, in 64 bits; partial sums combine map-side."""
    return rows.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def counted_documents(batches: DataFrame, docs: str = "docs",
                      metric: str = "documentCount") -> tuple[DataFrame, Observation]:
    """Pass document batches through and total the documents in them (not the batches)."""
    obs = Observation(metric)
    return batches.observe(obs, F.coalesce(F.sum(F.size(docs)), F.lit(0)).alias(metric)), obs
