"""Running and windowed word counts over line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.operators.words import explode_space_tokens, explode_words
from kbflow.streaming.changelog import start_update_stream


def running_word_counts(lines: DataFrame, log_path: str, checkpoint: str, value: str = "value",
                        trigger: dict | None = None):
    """Keep ``(word, count)`` over all lines seen; counts live in the state store."""
    counts = explode_words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start_update_stream(counts, log_path, checkpoint, trigger, keys=["word"])


def bounded_delay_watermark(rows: DataFrame, ts: str, delay: str = "12 seconds") -> DataFrame:
    """Event-time watermark trailing the latest ``ts`` seen by ``delay``."""
    return rows.withColumn(ts, F.col(ts).cast("timestamp")).withWatermark(ts, delay)


def windowed_space_token_counts(lines: DataFrame, ts: str, size: str, value: str = "line",
                                watermark: str | None = None) -> DataFrame:
    """``(window_start, window_end, word, count)`` of space-split tokens per tumbling window.

    Without ``watermark`` every late row still counts in its own window
    (state is kept for all windows); with one, rows behind the watermark
    are dropped and closed windows leave the state.  Spark tests rows
    against the watermark of the previous micro-batch, so a late row is
    dropped from the batch after the one that moved the watermark past it.
    """
    rows = lines.select(F.col(ts).cast("timestamp").alias("_ts"), F.col(value))
    if watermark:
        rows = rows.withWatermark("_ts", watermark)
    tokens = explode_space_tokens(rows, value, keep=["_ts"])
    w = F.window("_ts", size)
    return (tokens.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def processing_time_windows(lines: DataFrame, size: str, value: str = "line") -> DataFrame:
    """Space-split token counts per tumbling window of arrival time.

    Arrival time is the micro-batch's processing time, so results depend
    on when lines arrive, as with any processing-time window.
    """
    stamped = lines.select(F.current_timestamp().alias("_arrival"), F.col(value))
    tokens = explode_space_tokens(stamped, value, keep=["_arrival"])
    w = F.window("_arrival", size)
    return (tokens.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))
