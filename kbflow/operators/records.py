"""Catalogue entries as JSON lines and as search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.functions.attributes import attribute_value
from kbflow.functions.records import entry_json
from kbflow.schemas import (COLLECTION_FIELD, COLLECTION_TYPE_FIELD, COLLECTION_TYPE_KEY,
                            DEFAULT_COLLECTION, ENTRY_COLUMNS, ENTRY_TYPES, INDEX_FIELDS,
                            JSON_TIMESTAMP_FORMAT, VENDOR_ID_FIELD, VENDOR_ID_KEY)


def entry_projection(rows: DataFrame, columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> DataFrame:
    """Pick the entry columns by name and cast them to their entry types.

    NULL longs become 0; NULL strings and timestamps stay NULL.  A missing
    column fails analysis.
    """
    out = []
    for name, sql_type in columns:
        value = F.col(name).cast(sql_type)
        if sql_type == "bigint":
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        out.append(value.alias(name))
    return rows.select(*out)


def entry_json_lines(entries: DataFrame, columns: list[tuple[str, str]] = ENTRY_COLUMNS,
                     key: str = "id", timestamp_format: str = JSON_TIMESTAMP_FORMAT) -> DataFrame:
    """``(id, json)``: one JSON object per entry, keyed by the entry id."""
    return entries.select(F.col(key).alias("id"),
                          entry_json(columns, timestamp_format).alias("json"))


def ext_attributes(entries: DataFrame, ext: str = "ext",
                   type_key: str = COLLECTION_TYPE_KEY, vendor_key: str = VENDOR_ID_KEY) -> DataFrame:
    """``(id, collection_type, vendor_id)`` parsed from each entry's attribute text."""
    return entries.select("id",
                          attribute_value(ext, type_key).alias("collection_type"),
                          attribute_value(ext, vendor_key).alias("vendor_id"))


def search_documents(entries: DataFrame, collection: str = DEFAULT_COLLECTION,
                     fields: list[tuple[str, str]] = INDEX_FIELDS,
                     zero_null_longs: bool = True, whole_seconds: bool = True,
                     type_key: str = COLLECTION_TYPE_KEY, vendor_key: str = VENDOR_ID_KEY,
                     ext: str = "ext", keep: list[str] = ()) -> DataFrame:
    """The search document of each entry under index field names.

    Adds the collection name and the collection type and vendor id parsed
    from ``ext``.  ``zero_null_longs`` writes NULL longs as 0 (as a database
    read does); ``whole_seconds`` cuts timestamps to seconds, as the JSON
    date format does.  Columns named in ``keep`` are passed through first.
    """
    out = [F.col(k) for k in keep] + [F.lit(collection).alias(COLLECTION_FIELD),
           attribute_value(ext, type_key).alias(COLLECTION_TYPE_FIELD),
           attribute_value(ext, vendor_key).alias(VENDOR_ID_FIELD)]
    for index_name, column in fields:
        value = F.col(column)
        sql_type = ENTRY_TYPES.get(column)
        if sql_type == "bigint" and zero_null_longs:
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        elif sql_type == "timestamp" and whole_seconds:
            value = F.date_trunc("second", value)
        out.append(value.alias(index_name))
    return entries.select(*out)
