"""Export jobs: the catalogue table to JSON files, to a topic and to the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.operators.exports import (export_entries, export_json_lines, index_documents, index_entries,
                                      publish_entries, read_back_json_lines)
from kbflow.functions.records import row_json
from kbflow.operators.holdings import changed_holdings
from kbflow.operators.records import search_documents
from kbflow.operators.title_lists import title_list_lines, write_title_lists
from kbflow.schemas import document_columns
from kbflow.session import new_run_folder, use_utc
from kbflow.sinks.search_index import INDEX_TIMESTAMP_FORMAT
from kbflow.sources.tables import query_tables, read_table
from kbflow.sources.topics import FolderTopic

OUTPUT_TOPIC = "kb-entries-export"
ROLLING_FILE_RECORDS = 100_000


def entry_snapshot_to_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a folder's JSON-lines snapshot of the whole catalogue table."""
    use_utc(spark)
    out = new_run_folder(spark, "entry-snapshot") + "/snapshot"
    export_entries(read_table(spark, tables_dir, "kb_entries"), out, mode="replace")
    return read_back_json_lines(spark, out)


def entry_append_to_rolling_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the catalogue as JSON lines to new, size-bounded part files."""
    use_utc(spark)
    out = new_run_folder(spark, "entry-append") + "/entries"
    export_entries(read_table(spark, tables_dir, "kb_entries"), out, mode="append",
                   max_records_per_file=ROLLING_FILE_RECORDS)
    return read_back_json_lines(spark, out)


def entry_table_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every entry as a keyless JSON message; returns the published messages."""
    use_utc(spark)
    topic = FolderTopic(new_run_folder(spark, "entry-topic") + "/topic", OUTPUT_TOPIC)
    publish_entries(read_table(spark, tables_dir, "kb_entries"), topic)
    return topic.read(spark).select("key", "value")


def prefix_sharded_entries_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalogue as JSON lines appended to part files.

    A lake table is read in file splits; from a database the same export reads
    key-prefix shards (:func:`kbflow.sources.jdbc.prefix_scan`).
    """
    use_utc(spark)
    out = new_run_folder(spark, "sharded-files") + "/entries"
    export_entries(read_table(spark, tables_dir, "kb_entries"), out, mode="append",
                   max_records_per_file=ROLLING_FILE_RECORDS)
    return read_back_json_lines(spark, out)


def prefix_sharded_entries_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the catalogue as keyless JSON messages; a database is read in key-prefix shards."""
    use_utc(spark)
    topic = FolderTopic(new_run_folder(spark, "sharded-topic") + "/topic", OUTPUT_TOPIC)
    publish_entries(read_table(spark, tables_dir, "kb_entries"), topic)
    return topic.read(spark).select("key", "value")


def _read_index_folder(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    return (spark.read.schema(like.schema).option("multiLine", "true")
            .option("timestampFormat", INDEX_TIMESTAMP_FORMAT).option("timeZone", "UTC")
            .json(folder).select(*document_columns()))


def entry_table_to_search_index(spark: SparkSession, tables_dir: str, batch_size: int = 500) -> DataFrame:
    """Index the whole catalogue in bounded requests; returns the documents the index received."""
    use_utc(spark)
    folder = new_run_folder(spark, "search-index") + "/requests"
    entries = read_table(spark, tables_dir, "kb_entries")
    index_entries(entries, {"transport": "folder", "folder": folder, "run": "entries"},
                  batch_size=batch_size)
    return _read_index_folder(spark, folder, search_documents(entries))


def index_request_batches(spark: SparkSession, tables_dir: str, batch_size: int = 500) -> DataFrame:
    """Send search documents in requests of at most ``batch_size``; one row per request sent."""
    use_utc(spark)
    folder = new_run_folder(spark, "index-requests") + "/requests"
    entries = read_table(spark, tables_dir, "kb_entries")
    index_entries(entries, {"transport": "folder", "folder": folder, "run": "entries"},
                  batch_size=batch_size)
    requests = spark.read.text(folder, wholetext=True)
    return requests.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)\.json$", 1).alias("request"),
        F.size(F.from_json("value", "array<struct<no:string>>")).cast("bigint").alias("doc_count"))


def changed_holdings_reindex(spark: SparkSession, tables_dir: str, batch_size: int = 500) -> DataFrame:
    """After a new holdings snapshot, index only the entries whose holders changed; returns their documents."""
    use_utc(spark)
    changed = changed_holdings(read_table(spark, tables_dir, "holdings"), read_table(spark, tables_dir, "holdings_later"))
    entries = read_table(spark, tables_dir, "kb_entries").drop("holdings_instid", "holdings_regid").join(
        changed, F.col("id") == F.col("entry_id"))
    docs = search_documents(entries)
    folder = new_run_folder(spark, "holdings-reindex") + "/requests"
    index_documents(docs, {"transport": "folder", "folder": folder, "run": "changed"}, batch_size)
    return _read_index_folder(spark, folder, docs)


#: How much of each collection every institution holds, as a caller might ask it.
COLLECTION_COVERAGE_QUERY = """
SELECT h.institution_id, e.collection_uid, count(*) AS held, min(s.entries) AS collection_size
FROM (SELECT DISTINCT institution_id, entry_id FROM holdings WHERE institution_id IS NOT NULL) h
JOIN kb_entries e ON e.id = h.entry_id
JOIN (SELECT collection_uid, count(*) AS entries FROM kb_entries GROUP BY collection_uid) s
  ON s.collection_uid = e.collection_uid
GROUP BY h.institution_id, e.collection_uid
"""


def export_query(spark: SparkSession, tables_dir: str, sql: str, folder: str) -> int:
    """Run any SQL text over the tables of a folder and put its result there as JSON lines; returns the rows written."""
    rows = query_tables(spark, tables_dir, sql)
    return export_json_lines(rows.select(row_json(rows).alias("json")), folder, mode="replace")


def collection_coverage_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export how much of each collection every institution holds; returns the exported rows."""
    folder = new_run_folder(spark, "coverage") + "/rows"
    export_query(spark, tables_dir, COLLECTION_COVERAGE_QUERY, folder)
    return spark.read.schema("institution_id bigint, collection_uid string, held bigint, collection_size bigint").json(folder)


# The same count in one pass over the joined rows (DuckDB dialect).
COLLECTION_COVERAGE_SQL = """
WITH sizes AS (SELECT collection_uid, count(*) AS n FROM kb_entries GROUP BY ALL)
SELECT institution_id, e.collection_uid, count(DISTINCT e.id) AS held, any_value(n) AS collection_size
FROM kb_entries e JOIN holdings ON entry_id = id JOIN sizes ON sizes.collection_uid = e.collection_uid
WHERE institution_id IS NOT NULL GROUP BY ALL
"""


def collection_title_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every collection's title list in KBART format, one file each; returns the lines written."""
    lines = title_list_lines(read_table(spark, tables_dir, "kb_entries"))
    write_title_lists(lines, new_run_folder(spark, "title-lists") + "/lists")
    return lines


COLLECTION_TITLE_LISTS_SQL = r"""
WITH texts AS (
  SELECT collection_uid, id, title AS publication_title, coalesce(issn, isbn) AS print_identifier,
         eissn AS online_identifier, coverage_start AS date_first_issue_online, volume_start AS num_first_vol_online,
         issue_start AS num_first_issue_online, coverage_end AS date_last_issue_online,
         volume_end AS num_last_vol_online, issue_end AS num_last_issue_online, url AS title_url,
         author AS first_author, id AS title_id, '' AS embargo_info, content AS coverage_depth,
         coverage_note AS coverage_notes, publisher AS publisher_name
  FROM kb_entries WHERE collection_uid IS NOT NULL),
fields AS (
  SELECT collection_uid AS list, id AS entry,
         regexp_replace(coalesce(CAST(COLUMNS(* EXCLUDE (collection_uid, id)) AS VARCHAR), ''), '[\t\r\n]', ' ', 'g')
  FROM texts)
SELECT list AS collection_uid, row_number() OVER (PARTITION BY list ORDER BY publication_title, entry) AS line_no,
       * EXCLUDE (list, entry)
FROM fields
"""
