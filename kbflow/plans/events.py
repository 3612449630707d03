"""Keyed event windows: tumbling sums and count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.operators.windows import count_windows, tumbling_sum
from kbflow.session import new_run_folder, use_utc
from kbflow.sources.tables import read_table, stream_table
from kbflow.streaming.changelog import latest_rows, run_until_done, start_update_stream

AVAILABLE_NOW = {"availableNow": True}


def event_tumbling_sums(spark: SparkSession, tables_dir: str, size: str = "1 hour") -> DataFrame:
    """Sum of value per event type and one-hour window, over the events read as a stream."""
    use_utc(spark)
    run = new_run_folder(spark, "event-sums")
    events = stream_table(spark, tables_dir, "events")
    sums = tumbling_sum(events, "ts", "event_type", "value", size)
    keys = ["event_type", "window_start", "window_end"]
    run_until_done(start_update_stream(sums, run + "/sums", run + "/checkpoint", AVAILABLE_NOW, keys=keys))
    return latest_rows(spark, run + "/sums", keys).select(
        "event_type", "window_start", "window_end", "total", "n")


def event_count_windows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """One row per complete group of ``n`` consecutive events of a user."""
    use_utc(spark)
    events = read_table(spark, tables_dir, "events").select(
        "user_id", F.col("ts").cast("timestamp").alias("ts"), "event_id", "value")
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first(),
             F.col("value").asc_nulls_first()]
    return count_windows(events, "user_id", order, n, ts="ts", value="value").select(
        "user_id", "window_no", "count", "last_ts", "total")


# Reference SQL (DuckDB dialect) over the input tables registered as views.

EVENT_TUMBLING_SUMS_SQL = r"""
SELECT event_type, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       sum(value) AS total, count(*) AS n
FROM events WHERE ts IS NOT NULL
GROUP BY event_type, time_bucket(INTERVAL 1 HOUR, ts)
"""

EVENT_COUNT_WINDOWS_SQL = r"""
WITH numbered AS (
  SELECT user_id, ts, value,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY ts NULLS FIRST, event_id NULLS FIRST, value NULLS FIRST) AS rn
  FROM events WHERE user_id IS NOT NULL
)
SELECT user_id, (rn - 1) // 3 + 1 AS window_no, count(*) AS count, max(ts) AS last_ts,
       sum(value) AS total
FROM numbered GROUP BY user_id, (rn - 1) // 3 + 1 HAVING count(*) = 3
"""
