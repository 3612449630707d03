"""Tumbling time windows, count windows and window cascades.

Time windows are Spark's epoch-aligned ``window()``; they work unchanged on
streaming DataFrames.  Count windows (every n rows of a key) number rows in
order with :func:`kbflow.operators.sequence.number_within_groups`, which
spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbflow.operators.sequence import number_within_groups


def tumbling_sum(rows: DataFrame, ts: str, key: str, value: str, size: str) -> DataFrame:
    """``(key, window_start, window_end, total, n)`` per key and tumbling window."""
    w = F.window(F.col(ts).cast("timestamp"), size)
    return (rows.where(F.col(ts).isNotNull())
            .groupBy(F.col(key), w.alias("w"))
            .agg(F.sum(value).cast("double").alias("total"), F.count(F.lit(1)).alias("n"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "n"))


def window_token_counts(tokens: DataFrame, ts: str, size: str, word: str = "word") -> DataFrame:
    """``(window_start, window_end, word, count)`` of exploded tokens."""
    w = F.window(F.col(ts).cast("timestamp"), size)
    return (tokens.groupBy(w.alias("w"), F.col(word))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    word, "count"))


def with_span(counts: DataFrame) -> DataFrame:
    """``(word, window_start, count, span_ms)``: the window length in milliseconds."""
    return counts.select("word", "window_start", "count",
                         (F.unix_millis("window_end") - F.unix_millis("window_start")).alias("span_ms"))


def count_windows(rows: DataFrame, key: str, order: list[Column | str], n: int,
                  ts: str | None = None, value: str | None = None) -> DataFrame:
    """One row per complete group of ``n`` consecutive rows of a key.

    ``(key, window_no, count, last_ts, total)``; the incomplete tail of each
    key is not emitted.  ``last_ts`` and ``total`` appear when ``ts`` and
    ``value`` are given.
    """
    numbered = number_within_groups(rows.where(F.col(key).isNotNull()), [key], order, name="_seq")
    grouped = numbered.withColumn("window_no", F.floor((F.col("_seq") - 1) / n).cast("bigint") + 1)
    aggs = [F.count(F.lit(1)).alias("count")]
    if ts:
        aggs.append(F.max(F.col(ts).cast("timestamp")).alias("last_ts"))
    if value:
        aggs.append(F.sum(value).cast("double").alias("total"))
    return grouped.groupBy(key, "window_no").agg(*aggs).where(F.col("count") == n)


def window_cascade(counts: DataFrame, n: int, key: str = "word", start: str = "window_start",
                   value: str = "count") -> DataFrame:
    """Sum a key's window counts over consecutive groups of ``n`` windows.

    ``(key, group_no, total, first_window_start, last_window_start)``; only
    complete groups are emitted.
    """
    numbered = number_within_groups(counts, [key], [F.col(start)], name="_seq")
    grouped = numbered.withColumn("group_no", F.floor((F.col("_seq") - 1) / n).cast("bigint") + 1)
    return (grouped.groupBy(key, "group_no")
            .agg(F.sum(value).cast("bigint").alias("total"),
                 F.min(start).alias("first_window_start"),
                 F.max(start).alias("last_window_start"),
                 F.count(F.lit(1)).alias("_windows"))
            .where(F.col("_windows") == n).drop("_windows"))


def occurrence_windows(counts: DataFrame, n: int, key: str = "word", value: str = "count",
                       chunk: int = 100_000) -> DataFrame:
    """Count windows of ``n`` occurrences from per-key occurrence counts.

    When only the window number and size are reported, a key with c
    occurrences emits windows 1 .. c div n whatever the order, so the
    windows follow from the counts without ordering the occurrences.  Each
    key's windows are first cut into chunks of ``chunk`` numbers, which are
    spread over the cluster before they are expanded, so a key holding a
    large share of all occurrences does not expand in a single task.
    """
    full = F.floor(F.col(value) / n).cast("bigint")
    chunks = (counts.where(full >= 1)
              .select(key, full.alias("_full"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor((full - 1) / chunk).cast("bigint"))).alias("_chunk")))
    spread_chunks = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_full"), (F.col("_chunk") + 1) * chunk)
    return spread_chunks.select(key, F.explode(F.sequence(first, last)).alias("window_no"),
                                F.lit(n).cast("bigint").alias("count"))


def tumbling_batches(rows: DataFrame, ts: str, key: str, size: str, items: list[str],
                     shards: int | None = None, order: str | None = None) -> DataFrame:
    """Gather each key's rows per tumbling window into one list.

    ``(key, window_start, window_end, shard, count, items)`` where ``items``
    is an array of structs of the ``items`` columns, sorted by ``order`` when
    given.  ``shards`` splits a key's window over that many lists by a hash
    of the first item column, so a key that carries most rows (one
    collection for a whole catalogue) is not gathered by a single task.
    """
    w = F.window(F.col(ts).cast("timestamp"), size)
    shard = (F.pmod(F.xxhash64(F.col(items[0])), F.lit(shards)) if shards else F.lit(0)).alias("shard")
    grouped = rows.groupBy(F.col(key), w.alias("w"), shard).agg(
        F.count(F.lit(1)).alias("count"),
        F.collect_list(F.struct(*[F.col(c) for c in items])).alias("items"))
    listed = F.col("items")
    if order:
        listed = F.array_sort(listed, lambda a, b: F.when(a[order] < b[order], -1)
                              .when(a[order] > b[order], 1).otherwise(0))
    return grouped.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "shard", "count", listed.alias("items"))
