"""Spreading CPU-heavy row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(rows: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``rows`` over the cluster when a batch input has too few partitions.

    A large table arrives in many file splits and passes through unchanged,
    so no shuffle is added at scale.  A small or unsplittable input (one
    file, one row group) would otherwise put all tokenizing or JSON work on
    one core.  Streaming inputs pass through unchanged.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= target:
        return rows
    return rows.repartition(target)
