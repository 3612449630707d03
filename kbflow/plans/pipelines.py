"""End-to-end pipelines over any source and sink.

These are the catalogue service's jobs with their endpoints as arguments:
a DataFrame of entries (from :mod:`kbflow.sources.jdbc` or a lake table), a
topic (:class:`~kbflow.sources.topics.KafkaTopic` or
:class:`~kbflow.sources.topics.FolderTopic`), index options for
:mod:`kbflow.sinks.search_index`, and folders.  Batch pipelines return
their record counts; streaming ones return the running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kbflow.functions.records import named_fields_json
from kbflow.operators.exports import export_entries, export_json_lines, index_entries, publish_entries
from kbflow.operators.records import entry_projection
from kbflow.operators.words import key_value_lines, word_counts
from kbflow.sinks.files import write_lines
from kbflow.sources.files import text_scan, watch_text_files
from kbflow.sources.jdbc import JdbcTable, conditional_scan, prefix_scan
from kbflow.streaming.count_windows import count_window_stream
from kbflow.streaming.relays import archive_topic, copy_topic, publish_lines
from kbflow.streaming.word_counts import windowed_space_token_counts

ROLLING_FILE_RECORDS = 100_000


def table_snapshot_to_files(entries: DataFrame, folder: str) -> int:
    """Publish a new JSON-lines snapshot of the entries as the current version of ``folder``."""
    return export_entries(entry_projection(entries), folder, mode="replace")


def query_to_files(spark: SparkSession, source: JdbcTable, query_condition: str | None,
                   columns: list[str], fields: str, folder: str, query: str | None = None) -> int:
    """Run a conditional query, name two or more result columns from ``fields``, write JSON lines.

    ``query`` replaces the conditional query with any SQL that the database takes.
    """
    rows = conditional_scan(spark, source, query_condition, query).select(*columns)
    return export_json_lines(named_fields_json(rows, fields), folder, mode="replace")


def table_append_to_files(entries: DataFrame, folder: str) -> int:
    """Append the entries as JSON lines to new, size-bounded part files; returns rows written."""
    return export_entries(entry_projection(entries), folder, mode="append",
                          max_records_per_file=ROLLING_FILE_RECORDS)


def table_to_topic(entries: DataFrame, topic) -> int:
    """Publish each entry as a keyless JSON message; returns the message count."""
    return publish_entries(entry_projection(entries), topic)


def sharded_table_to_files(spark: SparkSession, source: JdbcTable, folder: str) -> int:
    """Read the table in key-prefix shards and append it as JSON lines."""
    return table_append_to_files(prefix_scan(spark, source), folder)


def sharded_table_to_topic(spark: SparkSession, source: JdbcTable, topic) -> int:
    """Read the table in key-prefix shards and publish it as keyless JSON messages."""
    return table_to_topic(prefix_scan(spark, source), topic)


def sharded_table_to_index(spark: SparkSession, source: JdbcTable, index_options: dict[str, str],
                           batch_size: int = 1000, writers: int | None = None) -> int:
    """Read the table in key-prefix shards and index every entry; returns documents sent."""
    return index_entries(entry_projection(prefix_scan(spark, source)), index_options,
                         batch_size=batch_size, writers=writers)


def topic_to_index(spark: SparkSession, topic, index_options: dict[str, str], checkpoint: str,
                   quarantine_folder: str, batch_size: int = 1000, trigger: dict | None = None):
    """Keep indexing the entry topic (latest document per id); returns both running queries."""
    from kbflow.plans.topics import index_latest_documents, quarantine_stream
    bad = quarantine_stream(topic.read_stream(spark), quarantine_folder, checkpoint + "/quarantine",
                            trigger)
    good, sent = index_latest_documents(topic.read_stream(spark), index_options, checkpoint + "/index",
                                        batch_size=batch_size, trigger=trigger)
    return good, bad, sent


def files_to_topic(spark: SparkSession, folder: str, topic, checkpoint: str, trigger: dict | None = None):
    """Publish every line of each new file in ``folder`` as a keyless message."""
    return publish_lines(watch_text_files(spark, folder), topic, checkpoint, trigger=trigger)


def topic_to_files(spark: SparkSession, topic, folder: str, checkpoint: str, trigger: dict | None = None):
    """Archive the topic's values as text lines, exactly once across restarts."""
    return archive_topic(topic.read_stream(spark), folder, checkpoint, trigger=trigger,
                         max_records_per_file=ROLLING_FILE_RECORDS)


def topic_to_topic(spark: SparkSession, topic, stage_topic, checkpoint: str, trigger: dict | None = None):
    """Copy the topic's values to a stage topic without keys."""
    return copy_topic(topic.read_stream(spark), stage_topic, checkpoint, trigger=trigger)


def word_count(spark: SparkSession, path: str, out: str) -> None:
    """Count lower-cased words of the text files under ``path``; write 'word : count' lines.

    Refuses to overwrite an existing ``out``.
    """
    write_lines(key_value_lines(word_counts(text_scan(spark, path))), out, mode="errorifexists")


def count_window_word_count(spark: SparkSession, folder: str, n: int, out: str, checkpoint: str,
                            trigger: dict | None = None):
    """One text line per n occurrences of a word in files arriving in ``folder``."""
    from pyspark.sql import functions as F

    from kbflow.operators.words import explode_words
    words = explode_words(watch_text_files(spark, folder), "value")
    windows = count_window_stream(words, "word", n)
    lines = windows.select(F.concat_ws(" ", "word", "window_no", "count").alias("value"))
    return (lines.writeStream.format("text").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def windowed_word_count(lines: DataFrame, sink_folder: str, checkpoint: str, size: str = "5 seconds",
                        ts: str = "event_ts", value: str = "line", trigger: dict | None = None):
    """Case-sensitive space-split word counts per tumbling window, kept in a changelog."""
    from kbflow.streaming.changelog import start_update_stream
    counts = windowed_space_token_counts(lines, ts, size, value=value)
    return start_update_stream(counts, sink_folder, checkpoint, trigger, keys=["window_start", "window_end", "word"])
