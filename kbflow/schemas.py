"""Column lists and field-name maps of the catalogue entry.

A catalogue entry has 49 flat columns: 38 strings, 9 longs and 2
timestamps.  JSON exports name each column in lower camel case; search
documents use short index field names.  The maps are plain data so that a
different catalogue can pass its own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 catalogue-entry columns with their SQL types, in table order.
ENTRY_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("optimistic_lock", "bigint"),
    ("user_control_nums", "string"),
    ("work_id", "string"),
    ("created_date", "timestamp"),
    ("updated_date", "timestamp"),
    ("uid", "string"),
    ("owner_institution", "bigint"),
    ("source_institution", "bigint"),
    ("collection_uid", "string"),
    ("status", "string"),
    ("control_num", "string"),
    ("issn", "string"),
    ("eissn", "string"),
    ("isbn", "string"),
    ("title", "string"),
    ("publisher", "string"),
    ("url", "string"),
    ("author", "string"),
    ("jkey", "string"),
    ("bkey", "string"),
    ("jsid", "string"),
    ("pubtype", "string"),
    ("coverage", "string"),
    ("coverageenum", "string"),
    ("note", "string"),
    ("coverage_note", "string"),
    ("location", "string"),
    ("isbns", "string"),
    ("user_control_num", "string"),
    ("ext", "string"),
    ("collection_name", "string"),
    ("provider_uid", "string"),
    ("provider_name", "string"),
    ("scrub_title", "string"),
    ("control_nums", "string"),
    ("matchws_executed", "string"),
    ("issnl", "string"),
    ("content", "string"),
    ("coverage_start", "bigint"),
    ("coverage_end", "bigint"),
    ("volume_start", "bigint"),
    ("volume_end", "bigint"),
    ("issue_start", "bigint"),
    ("issue_end", "bigint"),
    ("open_flag", "string"),
    ("open_access", "string"),
    ("holdings_regid", "string"),
    ("holdings_instid", "string"),
]

ENTRY_COLUMN_NAMES = [name for name, _ in ENTRY_COLUMNS]
ENTRY_TYPES = dict(ENTRY_COLUMNS)
LONG_COLUMNS = [n for n, t in ENTRY_COLUMNS if t == "bigint"]
TIMESTAMP_COLUMNS = [n for n, t in ENTRY_COLUMNS if t == "timestamp"]

# Index field name of each indexed entry column, in search-document order.
# The entry's optimistic_lock is not indexed.
INDEX_FIELDS: list[tuple[str, str]] = [
    ("no", "id"),
    ("workId", "work_id"),
    ("cd", "created_date"),
    ("ud", "updated_date"),
    ("e9", "uid"),
    ("x0", "owner_institution"),
    ("eh", "source_institution"),
    ("de", "collection_uid"),
    ("es", "status"),
    ("oc", "control_num"),
    ("in", "issn"),
    ("x2", "eissn"),
    ("bn", "isbn"),
    ("ta", "title"),
    ("pb", "publisher"),
    ("ef", "url"),
    ("au", "author"),
    ("ea", "jkey"),
    ("ej", "bkey"),
    ("eb", "jsid"),
    ("zp", "pubtype"),
    ("ec", "coverage"),
    ("ed", "coverageenum"),
    ("nt", "note"),
    ("cv", "coverage_note"),
    ("lo", "location"),
    ("en", "isbns"),
    ("u1", "user_control_num"),
    ("u2", "user_control_nums"),
    ("eo", "ext"),
    ("z7", "collection_name"),
    ("cs", "provider_uid"),
    ("z0", "provider_name"),
    ("ti", "scrub_title"),
    ("x1", "control_nums"),
    ("er", "matchws_executed"),
    ("dn", "issnl"),
    ("ct", "content"),
    ("e3", "coverage_start"),
    ("e4", "coverage_end"),
    ("e5", "volume_start"),
    ("e6", "volume_end"),
    ("e7", "issue_start"),
    ("e8", "issue_end"),
    ("ek", "open_flag"),
    ("ac", "open_access"),
    ("eg", "holdings_regid"),
    ("li", "holdings_instid"),
]

# Index fields that a search document adds to the entry: the collection
# name, and the collection type and vendor id parsed from the attribute text.
COLLECTION_FIELD = "pa"
COLLECTION_TYPE_FIELD = "ep"
VENDOR_ID_FIELD = "eq"
DEFAULT_COLLECTION = "kb"

# Attribute keys inside the entry's ext text.
COLLECTION_TYPE_KEY = "kb.coll_type"
VENDOR_ID_KEY = "kb.vendor_id"

# Catalogue timestamps in JSON text, always in UTC and English.
JSON_TIMESTAMP_FORMAT = "MMM d, yyyy h:mm:ss a"


def camel_case(column: str) -> str:
    """``control_num`` -> ``controlNum``."""
    head, *rest = column.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def document_columns() -> list[str]:
    """Search-document columns in output order."""
    return [COLLECTION_FIELD, COLLECTION_TYPE_FIELD, VENDOR_ID_FIELD] + [f for f, _ in INDEX_FIELDS]


_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "timestamp": T.TimestampType()}


def entry_struct(columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> T.StructType:
    """The entry columns as a Spark schema, all nullable."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in columns])


# Schema of a message as a topic reader sees it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])
