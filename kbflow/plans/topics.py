"""Jobs over the catalogue-entry topic and the text-line topic."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.operators.exports import index_documents
from kbflow.operators.history import current_entries, daily_changes, holder_digest, version_history
from kbflow.operators.holdings import with_recomputed_holdings
from kbflow.operators.messages import (malformed_messages, merge_entry_changes, message_documents,
                                       parse_entry_messages)
from kbflow.operators.messages import change_audit
from kbflow.operators.messages import quarantine_summary as summarize_quarantine
from kbflow.operators.parallel import spread
from kbflow.operators.records import search_documents
from kbflow.operators.windows import tumbling_batches
from kbflow.schemas import DEFAULT_COLLECTION, document_columns, entry_struct
from kbflow.session import new_run_folder, use_utc
from kbflow.sinks.collections import FolderCollections, rebuild_collection
from kbflow.sinks.files import read_current_version, write_table_version
from kbflow.sinks.search_index import INDEX_TIMESTAMP_FORMAT, VERSION_FIELD
from kbflow.sources.tables import read_table, stream_table, table_path
from kbflow.sources.topics import FolderTopic
from kbflow.streaming.changelog import latest_rows, run_until_done
from kbflow.streaming.relays import archive_topic, copy_topic, message_lines, relay_topics, relay_totals
from kbflow.streaming.word_counts import running_word_counts

ENTRY_TOPIC = "kb-entries"
LINE_TOPIC = "kb-lines"
STAGE_TOPIC = "kb-entries-stage"
AVAILABLE_NOW = {"availableNow": True}


def entry_topic(tables_dir: str) -> FolderTopic:
    """The catalogue-entry topic kept as the ``topic_records`` table."""
    return FolderTopic(table_path(tables_dir, "topic_records"), ENTRY_TOPIC)


def entry_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry topic's messages, spread over the cores when the table is one split."""
    return spread(entry_topic(tables_dir).read(spark))


def quarantine(parsed: DataFrame, folder: str) -> None:
    """Append malformed messages with their topic, partition, offset and raw value."""
    malformed_messages(parsed).write.mode("append").parquet(folder)


def topic_entry_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every entry message readable ('ok') or 'malformed'; malformed ones are kept aside.

    One pass parses the topic and writes the verdicts split by status; the
    ``status=malformed`` folder, which keeps the raw value, is the quarantine.
    """
    use_utc(spark)
    out = new_run_folder(spark, "entry-validation") + "/verdicts"
    parsed = parse_entry_messages(entry_messages(spark, tables_dir))
    verdicts = parsed.select("topic", "partition", "offset", F.col("entry.id").alias("id"),
                             F.when(F.col("status") == "malformed", F.col("value")).alias("value"),
                             "status")
    verdicts.write.partitionBy("status").parquet(out)
    return spark.read.schema(verdicts.schema).parquet(out).select("topic", "partition", "offset", "status", "id")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed entry messages per partition and reason, to monitor the producer."""
    return summarize_quarantine(parse_entry_messages(entry_messages(spark, tables_dir)))


def entry_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update churn per entry id on the topic: changes, retries, first and last change."""
    use_utc(spark)
    return change_audit(parse_entry_messages(entry_messages(spark, tables_dir)))


def topic_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search document of every readable entry message."""
    use_utc(spark)
    return message_documents(parse_entry_messages(entry_messages(spark, tables_dir)))


def entry_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the topic's entry changes into the catalogue and publish the new version."""
    use_utc(spark)
    run = new_run_folder(spark, "entry-merge")
    parsed = parse_entry_messages(entry_messages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(parsed, run + "/quarantine")
        merged = merge_entry_changes(read_table(spark, tables_dir, "kb_entries"), parsed)
        write_table_version(merged, run + "/kb_entries")
    finally:
        parsed.unpersist()
    return read_current_version(spark, run + "/kb_entries")


def entry_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every catalogue entry with the time it was valid, written as a table."""
    use_utc(spark)
    run = new_run_folder(spark, "entry-history")
    parsed = parse_entry_messages(entry_messages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table_version(version_history(read_table(spark, tables_dir, "kb_entries"), parsed), run + "/history")
    finally:
        parsed.unpersist()
    return read_current_version(spark, run + "/history")


def holder_change_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day and per institution, which of the entries it holds were added, changed or removed."""
    use_utc(spark)
    changes = daily_changes(read_table(spark, tables_dir, "kb_entries"),
                            parse_entry_messages(entry_messages(spark, tables_dir)))
    return holder_digest(changes, read_table(spark, tables_dir, "holdings"))


def search_index_rebuild(spark: SparkSession, tables_dir: str, batch_size: int = 500) -> DataFrame:
    """Rebuild the search collection from catalogue, changes and holdings, and make it live once complete.

    Returns the documents of the live collection.
    """
    use_utc(spark)
    run = new_run_folder(spark, "index-rebuild")
    parsed = parse_entry_messages(entry_messages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A message without a value but with a key deletes an entry.
        quarantine(parsed.where("value IS NOT NULL OR key IS NULL"), run + "/quarantine")
        entries = with_recomputed_holdings(current_entries(read_table(spark, tables_dir, "kb_entries"), parsed),
                                           read_table(spark, tables_dir, "holdings"))
        docs = search_documents(entries)
        rebuild_collection(docs, FolderCollections(spark, run + "/live"), batch_size)
    finally:
        parsed.unpersist()
    return (spark.read.schema(docs.schema).option("multiLine", "true")
            .option("timestampFormat", INDEX_TIMESTAMP_FORMAT).option("timeZone", "UTC").json(run + "/live"))


def collection_window_batches(spark: SparkSession, tables_dir: str, size: str = "1 second") -> DataFrame:
    """Readable entry messages grouped by collection and one-second window of arrival."""
    use_utc(spark)
    parsed = parse_entry_messages(entry_messages(spark, tables_dir))
    docs = parsed.where("status = 'ok'").select(
        F.lit(DEFAULT_COLLECTION).alias("collection"), "timestamp", F.col("entry.id").alias("id"))
    batches = tumbling_batches(docs, "timestamp", "collection", size, ["id"])
    return batches.select("collection", "window_start", "window_end",
                          F.col("count").alias("doc_count"),
                          F.array_sort(F.col("items.id")).alias("ids"))


def message_version() -> Column:
    """Text that sorts as messages do: by timestamp, partition and offset."""
    micros = F.unix_micros(F.col("timestamp").cast("timestamp")) + F.lit(1 << 60)  # also positive before 1970
    return F.concat(*[F.lpad(c.cast("string"), 19, "0") for c in (micros, F.col("partition"), F.col("offset"))])


def index_latest_documents(messages: DataFrame, index_options: dict[str, str], checkpoint: str,
                           batch_size: int = 1000, trigger: dict | None = None):
    """Stream: send each micro-batch's latest readable document per id to the index, with its version.

    The index keeps the document with the highest version (see
    :data:`~kbflow.sinks.search_index.VERSION_FIELD`), so a late, older message
    changes nothing and the stream holds no documents in state.  Requests are of
    bounded size and named by batch; one sent again changes nothing either.
    """
    docs = message_documents(parse_entry_messages(messages), keep=["timestamp", "partition", "offset"])
    versioned = docs.select(*document_columns(), message_version().alias(VERSION_FIELD))
    sent = {"documents": 0}

    def send(batch: DataFrame, batch_id: int) -> None:
        latest = (batch.groupBy("no").agg(F.max_by(F.struct(*batch.columns), VERSION_FIELD).alias("_doc"))
                  .select("_doc.*"))
        options = {**index_options, "run": f"{index_options.get('run', 'stream')}-b{batch_id:09d}"}
        sent["documents"] += index_documents(latest, options, batch_size)

    query = (versioned.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "1 second"})).start())
    return query, sent


def quarantine_stream(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Stream malformed messages to a quarantine folder (exactly once per message)."""
    bad = malformed_messages(parse_entry_messages(messages))
    return (bad.writeStream.format("parquet").option("path", folder)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def topic_entries_to_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the entry topic continuously, latest document per id; returns the index contents."""
    use_utc(spark)
    run = new_run_folder(spark, "topic-index")
    topic = entry_topic(tables_dir)
    bad = quarantine_stream(topic.read_stream(spark), run + "/quarantine", run + "/ckpt-quarantine",
                            AVAILABLE_NOW)
    query, _ = index_latest_documents(topic.read_stream(spark),
                                      {"transport": "folder", "folder": run + "/requests",
                                       "run": "topic"},
                                      run + "/ckpt-index", trigger=AVAILABLE_NOW)
    run_until_done(bad)
    run_until_done(query)
    return read_index_contents(spark, run + "/requests")


def read_index_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The index after all requests in ``folder``: the document with the highest version per ``no``."""
    schema = _document_schema(spark).add(VERSION_FIELD, "string")
    docs = (spark.read.schema(schema).option("multiLine", "true")
            .option("timestampFormat", INDEX_TIMESTAMP_FORMAT).option("timeZone", "UTC").json(folder))
    latest = docs.groupBy("no").agg(F.max_by(F.struct(*document_columns()), VERSION_FIELD).alias("_d"))
    return latest.select("_d.*")


def _document_schema(spark: SparkSession):
    empty = spark.createDataFrame([], entry_struct())
    return search_documents(empty, zero_null_longs=False, whole_seconds=False).schema


def topic_archive_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the entry topic's values as text lines with checkpoints; returns the archive."""
    run = new_run_folder(spark, "topic-archive")
    query = archive_topic(entry_topic(tables_dir).read_stream(spark), run + "/archive",
                          run + "/checkpoint", trigger=AVAILABLE_NOW)
    run_until_done(query)
    return spark.read.text(run + "/archive").select(F.col("value").alias("line"))


def topic_to_stage_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the entry topic's values to a stage topic without keys; returns the stage topic."""
    run = new_run_folder(spark, "stage-topic")
    stage = FolderTopic(run + "/stage", STAGE_TOPIC)
    query = copy_topic(entry_topic(tables_dir).read_stream(spark), stage, run + "/checkpoint",
                       trigger=AVAILABLE_NOW)
    run_until_done(query)
    return stage.read(spark).select("key", "value")


def topic_relay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every topic to its stage topic; messages read and copied per topic and partition."""
    run = new_run_folder(spark, "topic-relay")
    stage = FolderTopic(run + "/stage", STAGE_TOPIC)
    run_until_done(relay_topics(stream_table(spark, tables_dir, "topic_records"), stage, run + "/checkpoint",
                                trigger=AVAILABLE_NOW))
    return spark.createDataFrame(
        relay_totals(spark, run + "/checkpoint"),
        "topic string, partition int, messages_read bigint, messages_copied bigint, last_offset bigint")


def topic_line_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over the line topic; returns the counts after the whole topic."""
    run = new_run_folder(spark, "topic-words")
    lines = FolderTopic(table_path(tables_dir, "topic_records"), LINE_TOPIC).read_stream(spark)
    query = running_word_counts(message_lines(lines), run + "/counts", run + "/checkpoint",
                                trigger=AVAILABLE_NOW)
    run_until_done(query)
    return latest_rows(spark, run + "/counts", ["word"])


TOPIC_RELAY_TOTALS_SQL = """
SELECT topic, partition, count(*) AS messages_read, count(value) AS messages_copied, max("offset") AS last_offset
FROM topic_records GROUP BY topic, partition
"""
