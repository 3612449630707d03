"""Deliveries of table rows: JSON line files, topics and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.operators.metrics import counted
from kbflow.operators.parallel import spread
from kbflow.operators.records import entry_json_lines, search_documents
from kbflow.sinks.files import read_lines, write_lines
from kbflow.sinks.search_index import send_documents
from kbflow.sources.topics import keyless_utf8


def export_json_lines(json_lines: DataFrame, out: str, mode: str = "replace",
                      max_records_per_file: int | None = None) -> int:
    """Write a one-column frame of JSON text; returns the record count written."""
    lines, obs = counted(json_lines)
    write_lines(lines, out, mode=mode, max_records_per_file=max_records_per_file)
    return int(obs.get["recordCount"])


def export_entries(entries: DataFrame, out: str, mode: str = "replace",
                   max_records_per_file: int | None = None) -> int:
    """Entries as JSON lines in ``out`` (a new version with ``replace``, new files with ``append``)."""
    return export_json_lines(entry_json_lines(spread(entries)).select("json"), out, mode,
                             max_records_per_file)


def publish_entries(entries: DataFrame, topic) -> int:
    """Publish each entry as one keyless UTF-8 JSON message; returns the message count."""
    messages, obs = counted(keyless_utf8(entry_json_lines(spread(entries)), value="json"))
    topic.write(messages)
    return int(obs.get["recordCount"])


def index_entries(entries: DataFrame, index_options: dict[str, str], batch_size: int = 1000,
                  writers: int | None = None) -> int:
    """Send every entry's search document to the index; returns the documents sent."""
    docs, obs = counted(search_documents(spread(entries)))
    send_documents(docs, index_options, batch_size=batch_size, writers=writers)
    return int(obs.get["recordCount"])


def index_documents(documents: DataFrame, index_options: dict[str, str], batch_size: int = 1000) -> int:
    """Send search documents to the index in requests of bounded size; returns the documents sent."""
    docs, obs = counted(documents)
    send_documents(docs, index_options, batch_size=batch_size)
    return int(obs.get["recordCount"])


def read_back_json_lines(spark, folder: str, key: str = "id") -> DataFrame:
    """``(key, json)`` of the JSON lines in a folder, the key taken from each object."""
    return read_lines(spark, folder).select(F.get_json_object("value", f"$.{key}").alias(key),
                                            F.col("value").alias("json"))
