"""Catalogue-entry messages: decoding, validation, documents and upserts.

A message value is UTF-8 JSON of one entry with camel-case field names.
Values are decoded with invalid bytes replaced by U+FFFD, then parsed with
every field read as text so that ``7`` and ``"7"`` both reach the long
check.  A message is valid when it is exactly one JSON object with a string
``id``, its long fields hold integers or digit strings, and its dates read
in the JSON date format.  Everything else is malformed and kept aside with
its topic, partition, offset and raw value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbflow.operators.records import search_documents
from kbflow.schemas import (DEFAULT_COLLECTION, ENTRY_COLUMNS, JSON_TIMESTAMP_FORMAT,
                            camel_case)

_MESSAGE_FIELDS = [(camel_case(n), n, t) for n, t in ENTRY_COLUMNS]


def decoded_text(value: Column | str = "value") -> Column:
    """Binary message value as text; invalid UTF-8 bytes become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def _text_schema() -> T.ArrayType:
    """Messages are read as the elements of an array, so that text after an object shows."""
    return T.ArrayType(T.StructType([T.StructField(f, T.VariantType() if f == "id" else T.StringType())
                                     for f, _, _ in _MESSAGE_FIELDS]))


def parse_json_time(text: Column, fmt: str = JSON_TIMESTAMP_FORMAT) -> Column:
    """Read a JSON date as UTC whatever the session time zone; NULL if unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def _is_long_text(text: Column) -> Column:
    return text.rlike("\\A-?[0-9]+\\z") & text.try_cast("bigint").isNotNull()


def parse_entry_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` ('ok' or 'malformed'), ``reason``, ``entry`` (typed struct) and ``text``.

    ``entry`` holds the entry columns (snake case, entry types) for valid
    messages and is NULL for malformed ones.
    """
    text = decoded_text(value)
    # Brackets inside a message could close the array early.  An element that no message can hold
    # is appended, and only a message with that element right after its object is one object.
    end = uuid.uuid4().hex
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"id":"{end}"}}]')), _text_schema(), strict)
    # The explode keeps later filters from being pushed below the parse, which would repeat it.
    staged = (messages.select("*", text.alias("text"), F.explode_outer(F.array(parsed)).alias("_all"))
              .withColumn("_p", F.when(
                  (F.size("_all") == 2) & (F.get("_all", F.lit(1))["id"].cast("string") == end), F.col("_all")[0]))
              .withColumn("_id", F.when(F.schema_of_variant("_p.id") == "STRING", F.col("_p.id").cast("string"))))
    checks = [F.col("_p").isNotNull(), F.col("_id").isNotNull()]
    typed = []
    for field, column, sql_type in _MESSAGE_FIELDS:
        raw = F.col(f"_p.{field}")
        if sql_type == "bigint":
            checks.append(raw.isNull() | _is_long_text(raw))
            typed.append(raw.try_cast("bigint").alias(column))
        elif sql_type == "timestamp":
            checks.append(raw.isNull() | parse_json_time(raw).isNotNull())
            typed.append(parse_json_time(raw).alias(column))
        else:
            typed.append((F.col("_id") if field == "id" else raw).alias(column))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    valid = F.coalesce(valid, F.lit(False))
    long_ok = F.lit(True)
    date_ok = F.lit(True)
    for field, _, sql_type in _MESSAGE_FIELDS:
        raw = F.col(f"_p.{field}")
        if sql_type == "bigint":
            long_ok = long_ok & (raw.isNull() | _is_long_text(raw))
        elif sql_type == "timestamp":
            date_ok = date_ok & (raw.isNull() | parse_json_time(raw).isNotNull())
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(F.col(value).isNull(), F.lit("null value"))
              .when(F.trim(F.col("text")) == "", F.lit("empty value"))
              .when(F.col("_p").isNull(), F.lit("unreadable json"))
              .when(F.col("_id").isNull(), F.lit("missing id"))
              .when(~F.coalesce(long_ok, F.lit(False)), F.lit("bad long field"))
              .when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad date field"))
              .otherwise(F.lit("unreadable json")))
    return staged.select(
        *[c for c in messages.columns], "text",
        F.when(valid, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        reason.alias("reason"),
        F.when(valid, F.struct(*typed)).alias("entry"))


def validate_entry_messages(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, status, id)`` for every message."""
    parsed = parse_entry_messages(messages)
    return parsed.select("topic", "partition", "offset", "status", F.col("entry.id").alias("id"))


def malformed_messages(parsed: DataFrame) -> DataFrame:
    """Malformed messages with where they came from, why, and their raw value."""
    return parsed.where("status = 'malformed'").select("topic", "partition", "offset", "reason", "value")


def quarantine_summary(parsed: DataFrame) -> DataFrame:
    """Malformed messages per partition and reason, with the offset range they span."""
    return (parsed.where("status = 'malformed'").groupBy("partition", "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def valid_entries(parsed: DataFrame, keep: list[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Entries of valid messages, with the message columns in ``keep``."""
    return parsed.where("status = 'ok'").select(*keep, "entry.*")


def message_documents(parsed: DataFrame, collection: str = DEFAULT_COLLECTION,
                      keep: list[str] = ("partition", "offset")) -> DataFrame:
    """Search documents of valid messages; absent fields stay NULL."""
    entries = valid_entries(parsed, list(keep))
    return search_documents(entries, collection=collection, zero_null_longs=False,
                            whole_seconds=False, keep=list(keep))


def _arrival_order() -> Column:
    return F.struct("timestamp", "partition", "offset")


def latest_per_id(entries: DataFrame, order: Column | None = None) -> DataFrame:
    """The entry of each id from its message last in (timestamp, partition, offset) order.

    ``max_by`` aggregates partially before the shuffle, so an id updated
    millions of times costs one row per map task, not one task holding all
    its messages.
    """
    order = order if order is not None else _arrival_order()
    cols = [c for c in entries.columns if c not in ("timestamp", "partition", "offset")]
    latest = (entries.groupBy("id")
              .agg(F.max_by(F.struct(*cols), order).alias("_latest")))
    return latest.select("_latest.*")


def merge_entry_changes(base: DataFrame, parsed: DataFrame,
                        columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> DataFrame:
    """Upsert valid entry messages into a table snapshot.

    For each id with valid messages the row becomes that id's last message
    in (timestamp, partition, offset) order, absent fields NULL; ids only in
    messages are inserted; other rows stay as they are.  Only the changes
    are reduced by id (partially, so a hot id costs one row per task); the
    snapshot meets the changed ids in an anti-join, which adaptive execution
    broadcasts when the change set is small, leaving the snapshot unshuffled.
    """
    names = [n for n, _ in columns]
    latest = latest_per_id(valid_entries(parsed).select("timestamp", "partition", "offset", *names))
    changed_ids = valid_entries(parsed, []).select(F.col("id").alias("_changed")).distinct()
    kept = base.select(*[F.col(n).cast(t).alias(n) for n, t in columns]).join(
        changed_ids, F.col("id") == F.col("_changed"), "left_anti")
    return kept.unionByName(latest.select(*names))


def change_audit(parsed: DataFrame) -> DataFrame:
    """Per id: valid changes, producer retries among them, first and last change time.

    ``(id, changes, retries, first_change, last_change)``; a retry is a
    message whose value repeats an earlier one of the same id.  Values are
    reduced to (id, value hash) pairs first, so both aggregations combine
    map-side and a hot id costs one row per distinct value per task.
    """
    valid = parsed.where("status = 'ok'").select(
        F.col("entry.id").alias("id"), F.xxhash64("value").alias("_h"), "timestamp")
    per_value = valid.groupBy("id", "_h").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("timestamp").alias("_first"),
                                              F.max("timestamp").alias("_last"))
    return per_value.groupBy("id").agg(
        F.sum("_n").alias("changes"),
        (F.sum("_n") - F.count(F.lit(1))).alias("retries"),
        F.min("_first").alias("first_change"),
        F.max("_last").alias("last_change"))
