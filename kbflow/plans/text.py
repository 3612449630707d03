"""Word-count and line jobs over text files, documents and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.operators.sequence import running_max
from kbflow.operators.windows import occurrence_windows, window_cascade, window_token_counts, with_span
from kbflow.operators.words import (drop_blank_lines, explode_space_tokens, explode_words,
                                    key_value_lines, line_space_tokens, line_word_tokens, word_counts)
from kbflow.session import new_run_folder, use_utc
from kbflow.sinks.files import read_lines, write_lines
from kbflow.sources.tables import read_table, stream_table
from kbflow.sources.topics import FolderTopic
from kbflow.streaming.changelog import latest_rows, run_until_done, start_update_stream
from kbflow.streaming.relays import publish_lines
from kbflow.streaming.word_counts import (processing_time_windows, running_word_counts,
                                          windowed_space_token_counts)

AVAILABLE_NOW = {"availableNow": True}
LINE_TOPIC_OUT = "kb-lines-out"
WINDOW_KEYS = ["window_start", "window_end", "word"]


def drop_blank_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-file lines without the empty and whitespace-only ones."""
    lines = read_table(spark, tables_dir, "text_lines").select("path", "line_no", "value")
    return drop_blank_lines(lines)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's lower-cased word tokens, as the word counts split them."""
    return line_word_tokens(read_table(spark, tables_dir, "text_lines"), ["path", "line_no"])


def space_split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line split at single spaces, case and punctuation kept."""
    return line_space_tokens(read_table(spark, tables_dir, "text_lines"), ["path", "line_no"])


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all text-file lines, written as 'word : count' lines."""
    counts = word_counts(read_table(spark, tables_dir, "text_lines"))
    out = new_run_folder(spark, "word-count") + "/counts"
    write_lines(key_value_lines(counts), out, mode="errorifexists")
    return read_word_count_lines(spark, out)


def read_word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, count)`` read back from 'word : count' lines."""
    parts = F.split(F.col("value"), " : ", 2)
    return read_lines(spark, folder).select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the texts of the document corpus."""
    return word_counts(read_table(spark, tables_dir, "documents"), value="text")


def count_window_word_count(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """One row each time a word has occurred another ``n`` times; one text line per window.

    Reported windows carry only the word, window number and size, so they
    follow from each word's occurrence count.  The streaming form, which
    keeps per-word counters between arrivals, is
    :func:`kbflow.streaming.count_windows.count_window_stream`.
    """
    counts = word_counts(read_table(spark, tables_dir, "text_lines"))
    windows = occurrence_windows(counts, n)
    out = new_run_folder(spark, "count-windows") + "/windows"
    write_lines(windows.select(F.concat_ws(" ", "word", "window_no", "count").alias("value")), out)
    parts = F.split(F.col("value"), " ")
    return read_lines(spark, out).select(parts[0].alias("word"), parts[1].cast("bigint").alias("window_no"),
                                       parts[2].cast("bigint").alias("count"))


def streaming_file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over text files as they arrive; final counts as 'word : count' lines."""
    run = new_run_folder(spark, "file-words")
    lines = stream_table(spark, tables_dir, "text_lines").select("value")
    run_until_done(running_word_counts(lines, run + "/counts", run + "/checkpoint",
                                       trigger=AVAILABLE_NOW))
    counts = latest_rows(spark, run + "/counts", ["word"])
    write_lines(key_value_lines(counts), run + "/word_counts")
    return read_word_count_lines(spark, run + "/word_counts")


def new_files_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every line of newly arrived text files as a keyless message."""
    run = new_run_folder(spark, "files-topic")
    topic = FolderTopic(run + "/topic", LINE_TOPIC_OUT)
    lines = stream_table(spark, tables_dir, "text_lines").select("value")
    run_until_done(publish_lines(lines, topic, run + "/checkpoint", trigger=AVAILABLE_NOW))
    return topic.read(spark).select("key", "value")


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split word counts per 5-second event-time window of the line stream."""
    use_utc(spark)
    run = new_run_folder(spark, "windowed-words")
    lines = stream_table(spark, tables_dir, "line_stream")
    counts = windowed_space_token_counts(lines, "event_ts", "5 seconds")
    run_until_done(start_update_stream(counts, run + "/counts", run + "/checkpoint", AVAILABLE_NOW, keys=WINDOW_KEYS))
    return latest_rows(spark, run + "/counts", WINDOW_KEYS).select(
        "window_start", "window_end", "word", "count")


def tumbling_count_with_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's count per 2-second window of the line stream, with the window length."""
    use_utc(spark)
    lines = read_table(spark, tables_dir, "line_stream")
    tokens = explode_words(lines, "line", keep=["event_ts"])
    return with_span(window_token_counts(tokens, "event_ts", "2 seconds"))


def window_cascade_sums(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    """Each word's 2-second window counts summed over consecutive groups of ``n`` windows."""
    counts = tumbling_count_with_span(spark, tables_dir)
    return window_cascade(counts, n)


def late_row_watermark_word_count(spark: SparkSession, tables_dir: str, delay_s: int = 12) -> DataFrame:
    """Space-split word counts per 5-second event-time window, without late rows.

    A row is late when its event time is more than ``delay_s`` seconds
    behind the latest event time of the rows that arrived before it (by
    ``seq``).  This is the per-row rule a watermark approximates per
    micro-batch (see :func:`kbflow.streaming.word_counts.windowed_space_token_counts`).
    """
    use_utc(spark)
    lines = read_table(spark, tables_dir, "line_stream").select(
        "seq", F.col("event_ts").cast("timestamp").alias("event_ts"), "line")
    seen = running_max(lines, "event_ts", [F.col("seq")], "_latest_before")
    on_time = seen.where(F.col("_latest_before").isNull()
                         | (F.col("event_ts") >= F.col("_latest_before") - F.expr(f"INTERVAL {delay_s} SECONDS")))
    tokens = explode_space_tokens(on_time, "line", keep=["event_ts"])
    return window_token_counts(tokens, "event_ts", "5 seconds")


def processing_time_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split word counts in 5-second windows of arrival (processing) time."""
    run = new_run_folder(spark, "arrival-words")
    lines = stream_table(spark, tables_dir, "line_stream")
    counts = processing_time_windows(lines, "5 seconds")
    run_until_done(start_update_stream(counts, run + "/counts", run + "/checkpoint", AVAILABLE_NOW, keys=WINDOW_KEYS))
    return latest_rows(spark, run + "/counts", WINDOW_KEYS).select(
        "window_start", "window_end", "word", "count")


# Reference SQL (DuckDB dialect) over the input tables registered as views.
# DuckDB lower-cases U+0130 to a bare 'i'; Unicode's default mapping (and
# Spark's) gives 'i' followed by U+0307, spelled out here.

DROP_BLANK_LINES_SQL = r"""
SELECT path, line_no, value FROM text_lines
WHERE regexp_matches(value,
  '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
"""

LINE_TOKENS_SQL = r"""
SELECT path, line_no,
       CASE WHEN regexp_full_match(lower(replace(value, 'İ', 'i' || chr(775))), '[^a-z0-9_]+') THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '[^a-z0-9_]+$', ''), '[^a-z0-9_]+')
       END AS tokens
FROM text_lines
"""

SPACE_SPLIT_TOKENS_SQL = r"""
SELECT path, line_no,
       CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(value, ' +$', ''), ' ')
       END AS tokens
FROM text_lines
"""

BATCH_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(replace(text, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
"""

COUNT_WINDOW_WORD_COUNT_SQL = r"""
WITH counts AS (
  SELECT word, count(*) AS c
  FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word
)
SELECT word, unnest(range(1, c + 1)) AS window_no, 1 AS count FROM counts
"""

WINDOWED_WORD_COUNT_SQL = r"""
WITH tokens AS (
  SELECT to_timestamp(floor(epoch(event_ts) / 5) * 5) AS window_start,
         unnest(CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, ' +$', ''), ' ') END) AS word
  FROM line_stream
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM tokens GROUP BY window_start, word
"""

TUMBLING_COUNT_WITH_SPAN_SQL = r"""
WITH tokens AS (
  SELECT to_timestamp(floor(epoch(event_ts) / 2) * 2) AS window_start,
         unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word
  FROM line_stream
)
SELECT word, window_start, count(*) AS count, 2000 AS span_ms
FROM tokens WHERE word <> '' GROUP BY word, window_start
"""

WINDOW_CASCADE_SUMS_SQL = r"""
WITH tokens AS (
  SELECT to_timestamp(floor(epoch(event_ts) / 2) * 2) AS window_start,
         unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word
  FROM line_stream
), windows AS (
  SELECT word, window_start, count(*) AS c FROM tokens WHERE word <> '' GROUP BY ALL
), numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY word ORDER BY window_start) - 1) // 2000 + 1 AS group_no
  FROM windows
)
SELECT word, group_no, sum(c) AS total, min(window_start) AS first_window_start,
       max(window_start) AS last_window_start
FROM numbered GROUP BY word, group_no HAVING count(*) = 2000
"""

LATE_ROW_WATERMARK_WORD_COUNT_SQL = r"""
WITH seen AS (
  SELECT event_ts, line,
         max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM line_stream
), tokens AS (
  SELECT to_timestamp(floor(epoch(event_ts) / 5) * 5) AS window_start,
         unnest(CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, ' +$', ''), ' ') END) AS word
  FROM seen WHERE latest IS NULL OR event_ts >= latest - INTERVAL 12 SECOND
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM tokens GROUP BY window_start, word
"""
