"""Prefix fetches for a stream of requests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.operators.fetch import fetch_by_prefix


def fetch_stream(requests: DataFrame, entries: DataFrame, out: str, checkpoint: str,
                 prefix: str = "id_prefix", trigger: dict | None = None):
    """Answer each micro-batch of requests with the entries matching their prefixes.

    ``entries`` is a batch DataFrame (a lake table, or a JDBC read per batch
    via :func:`kbflow.sources.jdbc.prefix_fetch`).  Matches are appended to
    ``out`` with their ``batch`` id; a batch replayed after a failure appends
    its matches again, so readers keep one copy per (batch, request, entry).
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        (fetch_by_prefix(batch, entries, prefix=prefix).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(out))
    return (requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def covering_prefixes(prefixes: Iterable[str]) -> Iterator[str]:
    """The prefixes, given in order, that extend no other one; together they match the same keys, each once."""
    last = None
    for prefix in prefixes:
        if last is None or not prefix.startswith(last):
            last = prefix
            yield prefix


def fetch_stream_from_database(spark, requests: DataFrame, source, out: str, checkpoint: str,
                               prefix: str = "id_prefix", key: str = "id", trigger: dict | None = None,
                               max_prefixes: int = 1000):
    """Like :func:`fetch_stream`, querying the database once per prefix of each batch.

    A prefix that extends another one is covered by it, so no row is read twice.

    Only prefixes (SQL text) reach the driver, at most ``max_prefixes`` at once
    however large a batch is; each becomes one JDBC partition with the source's
    timeout and fetch size, and concurrent connections stay within
    ``source.max_connections``.
    """
    from kbflow.sources import jdbc

    def answer(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.select(prefix).where(F.col(prefix).isNotNull()).distinct().orderBy(prefix).toLocalIterator()
        covering = covering_prefixes(r[0] for r in wanted)
        while part := list(islice(covering, max_prefixes)):
            # The parts fetch different keys, so a request meets each of its rows once.
            rows = jdbc.prefix_fetch(spark, source, part, key=key)
            (fetch_by_prefix(batch, rows, prefix=prefix, key=key).withColumn("batch", F.lit(batch_id).cast("bigint"))
             .write.mode("append").parquet(out))
    return (requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())
