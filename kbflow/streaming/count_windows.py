"""Count windows on a stream: one row per n arrivals of a key.

State per key is five numbers: rows in the open window, windows emitted,
the open window's partial sum and its first and latest timestamp.  Rows are never
buffered across micro-batches; within a micro-batch a key's rows are put in
``order`` before they are cut into windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from kbflow.session import ship_package
from kbflow.streaming.changelog import stateful_start

STATE_SCHEMA = "filled long, emitted long, psum double, phas boolean, pts long, pfirst long"


def _cutter(key: str, n: int, order: list[str], ts: str | None, value: str | None):
    def cut(key_values: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        filled, emitted, psum, phas, pts, pfirst = state.get if state.exists else (0, 0, 0.0, False, None, None)
        pdf = pd.concat(list(batches), ignore_index=True)
        if order:
            pdf = pdf.sort_values(order, kind="stable", na_position="first").reset_index(drop=True)
        m = len(pdf)
        position = filled + np.arange(1, m + 1)
        window = (position - 1) // n
        complete = (filled + m) // n
        vals = pdf[value].astype("float64") if value else pd.Series(np.nan, index=pdf.index)
        if ts:
            tsv = pd.to_datetime(pdf[ts]).astype("int64") // 1000
        else:
            tsv = pd.Series(np.iinfo("int64").min, index=pdf.index)
        frame = pd.DataFrame({"w": window, "v": vals, "t": tsv})
        rows = []
        for w, part in frame.groupby("w", sort=True):
            s = part["v"].sum(min_count=1)
            has = not pd.isna(s)
            t, first = int(part["t"].max()), int(part["t"].min())
            if w == 0:
                if phas:
                    s = (s if has else 0.0) + psum
                    has = True
                if pts is not None:
                    t, first = max(t, pts), min(first, pfirst)
            if w < complete:
                rows.append((emitted + w + 1, s if has else None, t, first))
            else:
                psum, phas, pts, pfirst = (float(s) if has else 0.0), has, t, first
        new_filled = (filled + m) % n
        if complete > 0 and new_filled == 0:
            psum, phas, pts, pfirst = 0.0, False, None, None
        state.update((int(new_filled), int(emitted + complete), float(psum), bool(phas),
                      None if pts is None else int(pts), None if pfirst is None else int(pfirst)))
        if not rows:
            return
        out = pd.DataFrame(rows, columns=["window_no", "total", "last", "first"])
        result = pd.DataFrame({key: [key_values[0]] * len(out),
                               "window_no": out["window_no"].astype("int64"),
                               "count": np.full(len(out), n, dtype="int64")})
        if ts:
            result["first_ts"] = pd.to_datetime(out["first"] * 1000)
            result["last_ts"] = pd.to_datetime(out["last"] * 1000)
        if value:
            result["total"] = out["total"].astype("float64")
        yield result
    return cut


def count_window_stream(rows: DataFrame, key: str, n: int, order: list[str] | None = None,
                        ts: str | None = None, value: str | None = None) -> DataFrame:
    """``(key, window_no, count[, first_ts, last_ts][, total])`` for every n rows of a key.

    An incomplete window stays in state until its key has filled it.  Use
    append output mode.
    """
    ship_package(rows.sparkSession)
    key_type = rows.schema[key].dataType
    fields = [T.StructField(key, key_type), T.StructField("window_no", T.LongType()),
              T.StructField("count", T.LongType())]
    if ts:
        fields += [T.StructField("first_ts", T.TimestampType()), T.StructField("last_ts", T.TimestampType())]
    if value:
        fields.append(T.StructField("total", T.DoubleType()))
    return rows.where(rows[key].isNotNull()).groupBy(key).applyInPandasWithState(
        _cutter(key, n, order or [], ts, value), T.StructType(fields), STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout)


CLOSED_WINDOWS = "word string, window_start timestamp, count bigint"


def start_closed_windows(tokens: DataFrame, ts: str, size: str, watermark: str, folder: str, checkpoint: str,
                         trigger: dict | None = None):
    """First step of a cascade: append every word's count per time window to ``folder`` once the window is closed.

    A window closes when the watermark passes it; rows later than that are left
    out.  The file sink commits each micro-batch once.
    """
    window = F.window("_ts", size)
    closed = (tokens.select(F.col(ts).cast("timestamp").alias("_ts"), "word").withWatermark("_ts", watermark)
              .groupBy(window.alias("_w"), "word").agg(F.count(F.lit(1)).alias("count"))
              .select("word", F.col("_w.start").alias("window_start"), "count"))
    with stateful_start(tokens.sparkSession):
        return (closed.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def window_cascade_stream(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """Second step of a cascade: closed windows summed over consecutive groups of ``n`` windows of a word.

    Reads what :func:`start_closed_windows` writes to ``folder``, as a stream of
    its own: Spark allows no such grouping after an aggregation within one
    query.  Gives ``(word, group_no, total, first_window_start,
    last_window_start)`` as :func:`kbflow.operators.windows.window_cascade` does
    for a table; use append output mode.
    """
    closed = spark.readStream.schema(CLOSED_WINDOWS).parquet(folder)
    return count_window_stream(closed, "word", n, order=["window_start"], ts="window_start", value="count").select(
        "word", F.col("window_no").alias("group_no"), F.col("total").cast("bigint").alias("total"),
        F.col("first_ts").alias("first_window_start"), F.col("last_ts").alias("last_window_start"))
