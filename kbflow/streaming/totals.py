"""Exact totals of a stream over all its micro-batches, whatever stops and restarts it.

Every micro-batch adds one entry to a ledger: a small file with the totals up
to and including that batch.  A batch that runs again after a failure finds its
entry, or adds it to the entry of the batch before; either way it counts once.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.session import list_names, read_small_file, write_small_file


@dataclass
class Totals:
    """What to total per group of ``keys``: ``sums`` add up, of ``largest`` the greatest value stays."""

    keys: list[str] = field(default_factory=list)
    sums: dict[str, Column] = field(default_factory=lambda: {"records": F.count(F.lit(1))})
    largest: dict[str, Column] = field(default_factory=dict)

    def of(self, rows: DataFrame) -> list[dict]:
        """Totals of one batch: as many rows as there are groups."""
        columns = [c.alias(n) for n, c in (self.sums | self.largest).items()]
        return [r.asDict() for r in rows.groupBy(*self.keys).agg(*columns).collect()]

    def merge(self, before: list[dict], new: list[dict]) -> list[dict]:
        """Add the totals of a batch to those before it."""
        merged = {tuple(row[k] for k in self.keys): dict(row) for row in before}
        for row in new:
            own = merged.setdefault(tuple(row[k] for k in self.keys), {k: row[k] for k in self.keys})
            for name in self.sums:
                own[name] = own.get(name, 0) + row[name]
            for name in self.largest:
                own[name] = max((v for v in (own.get(name), row[name]) if v is not None), default=None)
        return list(merged.values())


def _entry(batch_id: int) -> str:
    return f"batch-{batch_id:015d}.json"


def _entries(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_names(spark, folder) if n.startswith("batch-")]


def read_totals(spark: SparkSession, folder: str) -> list[dict]:
    """The totals after the last complete micro-batch, one row per group; none before the first."""
    names = _entries(spark, folder)
    return json.loads(read_small_file(spark, f"{folder}/{names[-1]}")) if names else []


def counted_batches(publish: Callable[[DataFrame, int], None], totals: Totals,
                    folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each micro-batch and keeps ``totals`` of it in ``folder``.

    A batch whose entry exists has been published in full and is skipped.  The
    number of groups must be small, such as the partitions of the topics read.
    """
    last: dict[int, list[dict]] = {}  # totals by batch, of the latest one only

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id - 1 not in last:
            names = [n for n in _entries(spark, folder) if n <= _entry(batch_id)]
            if names and names[-1] == _entry(batch_id):
                return
            last[batch_id - 1] = json.loads(read_small_file(spark, f"{folder}/{names[-1]}")) if names else []
        batch = batch.persist()
        try:
            publish(batch, batch_id)
            now = totals.merge(last.pop(batch_id - 1), totals.of(batch))
        finally:
            batch.unpersist()
        write_small_file(spark, f"{folder}/{_entry(batch_id)}", json.dumps(now))
        last.clear()
        last[batch_id] = now
    return run
