"""Changelogs of streaming aggregates and helpers to run streams to completion."""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.session import list_names

BATCH = "batch"
#: Folder of merged batches inside a changelog; readers of the log skip it.
_BASES = "_bases"


def changelog_writer(path: str, keys: list[str] | None = None, compact_every: int = 100):
    """``foreachBatch`` function that writes each micro-batch's changed rows to a folder of its own under ``path``.

    A batch replayed after a failure adds the same rows again (state is
    restored to the same version), which :func:`latest_rows` reads as one;
    nothing written is ever deleted.  With ``keys``, every ``compact_every``
    batches are merged by :func:`compact`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/{BATCH}={batch_id}")
        if keys and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, path, keys)
    return write


def _base(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The newest complete base of a changelog and the last batch in it."""
    folder = f"{path}/{_BASES}"
    names = [(int(n.split("-")[1]), int(n.split("-")[2]), n) for n in list_names(spark, folder)]
    for through, _, name in sorted(names, reverse=True):
        if "_SUCCESS" in list_names(spark, f"{folder}/{name}"):
            return f"{folder}/{name}", through
    return None, -1


def _latest(spark: SparkSession, path: str, keys: list[str], through: int | None = None) -> DataFrame:
    base, merged = _base(spark, path)
    log = spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("bigint")).where(F.col(BATCH) > merged)
    if through is not None:
        log = log.where(F.col(BATCH) <= through)
    if base:
        log = log.unionByName(spark.read.parquet(base).withColumn(BATCH, F.lit(merged).cast("bigint")))
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, "_v.*")


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of a changelog: each key's row from its latest batch.

    Reads the newest base and the batches after it; older ones are not opened.
    """
    return _latest(spark, path, keys)


def compact(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Merge the batches of a changelog written so far into a new base: one row per key.

    The stream may go on meanwhile, and readers see the same rows before and
    after.  Batches and bases that the new one covers are no longer read and
    may be removed by whoever owns the folder.
    """
    batches = sorted((int(n.partition("=")[2]) for n in list_names(spark, path) if n.startswith(f"{BATCH}=")), reverse=True)
    through = next((b for b in batches if "_SUCCESS" in list_names(spark, f"{path}/{BATCH}={b}")), None)
    if through is not None and through > _base(spark, path)[1]:
        _latest(spark, path, keys, through).write.parquet(f"{path}/{_BASES}/through-{through}-{time.time_ns()}")


def state_partitions(spark: SparkSession) -> int:
    """Default state-store partitions for a new stateful query: twice the cluster's cores."""
    return 2 * spark.sparkContext.defaultParallelism


@contextmanager
def stateful_start(spark: SparkSession, partitions: int | None = None):
    """Start a stateful query with ``partitions`` state-store partitions.

    A stateful query fixes its partition count when its checkpoint is
    created (later runs keep the checkpoint's count), so the setting only
    needs to hold while the query starts.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def start_update_stream(aggregate: DataFrame, log_path: str, checkpoint: str,
                        trigger: dict | None = None, partitions: int | None = None,
                        keys: list[str] | None = None):
    """Run an aggregate in update mode into a changelog, merged from time to time if its ``keys`` are given."""
    with stateful_start(aggregate.sparkSession, partitions):
        return (aggregate.writeStream.outputMode("update").foreachBatch(changelog_writer(log_path, keys))
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def run_until_done(query) -> None:
    """Wait for a query started with ``availableNow`` (or ``once``) to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
