"""JSON rendering and SQL type normalization of table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbflow.schemas import ENTRY_COLUMNS, JSON_TIMESTAMP_FORMAT, camel_case


def json_options(timestamp_format: str = JSON_TIMESTAMP_FORMAT, time_zone: str = "UTC") -> dict[str, str]:
    """``to_json`` options: the date format, its time zone, and NULL fields left out."""
    return {"timestampFormat": timestamp_format, "timeZone": time_zone,
            "ignoreNullFields": "true"}


def entry_json(columns: list[tuple[str, str]] = ENTRY_COLUMNS,
               timestamp_format: str = JSON_TIMESTAMP_FORMAT,
               time_zone: str = "UTC") -> Column:
    """One JSON object per catalogue entry.

    Fields are the columns in lower camel case, in table order.  NULL longs
    are written as 0, NULL strings and timestamps are left out, and
    timestamps use ``timestamp_format`` in ``time_zone`` (English names).
    """
    fields = []
    for name, sql_type in columns:
        value = F.col(name)
        if sql_type == "bigint":
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        fields.append(value.alias(camel_case(name)))
    return F.to_json(F.struct(*fields), json_options(timestamp_format, time_zone))


def row_json(df: DataFrame, timestamp_format: str = JSON_TIMESTAMP_FORMAT,
             time_zone: str = "UTC") -> Column:
    """One JSON object of all columns of ``df``; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     json_options(timestamp_format, time_zone))


def field_names(names: str) -> list[str]:
    """Split a comma-separated list of field names and trim each."""
    return [n.strip() for n in names.split(",")]


def named_fields_json(df: DataFrame, names: str) -> DataFrame:
    """Name the columns of ``df`` by position from ``names``; one JSON line per row."""
    renamed = df.toDF(*field_names(names))
    return renamed.select(row_json(renamed).alias("json"))


def _fraction_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: fraction without trailing zeros, at least one digit."""
    fraction = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    fraction = F.when(fraction == "", F.lit("0")).otherwise(fraction)
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("."), fraction)


def _fail_on_null(value: Column, name: str, sql_type: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(f"NULL in {sql_type} column {name}")))


def normalized_column(name: str, data_type: T.DataType, sql_type: str | None = None) -> Column:
    """The normalized value of one column for its SQL type.

    NULL booleans become false and NULL numbers 0; tiny integers widen to
    small integers; decimals become doubles; dates and timestamps become
    text; times of day become epoch milliseconds.  A NULL decimal, date,
    timestamp, time or XML value fails the job.
    Strings pass unchanged.  ``sql_type`` overrides the type read from the
    schema (for example ``SQLXML`` for a text column holding XML).
    """
    c = F.col(name)
    kind = (sql_type or "").upper()
    if kind == "SQLXML":
        return F.coalesce(_fail_on_null(c, name, kind), c.cast("string")).alias(name)
    if kind == "TIME":
        # A time of day read as a timestamp on 1970-01-01: epoch milliseconds.
        return F.coalesce(_fail_on_null(c, name, kind), F.unix_millis(c.cast("timestamp"))).alias(name)
    if isinstance(data_type, T.BooleanType):
        return F.coalesce(c, F.lit(False)).alias(name)
    if isinstance(data_type, T.ByteType):
        return F.coalesce(c.cast("smallint"), F.lit(0).cast("smallint")).alias(name)
    if isinstance(data_type, (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)):
        return F.coalesce(c, F.lit(0).cast(data_type)).alias(name)
    if isinstance(data_type, T.DecimalType):
        return F.coalesce(_fail_on_null(c, name, "DECIMAL"), c.cast("double")).alias(name)
    if isinstance(data_type, T.DateType):
        return F.coalesce(_fail_on_null(c, name, "DATE"), F.date_format(c, "yyyy-MM-dd")).alias(name)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(_fail_on_null(c, name, "TIMESTAMP"), _fraction_timestamp(c)).alias(name)
    return c.alias(name)


def normalize_sql_types(df: DataFrame, sql_types: dict[str, str] | None = None) -> DataFrame:
    """Apply :func:`normalized_column` to every column of ``df``."""
    sql_types = sql_types or {}
    return df.select(*[normalized_column(f.name, f.dataType, sql_types.get(f.name))
                       for f in df.schema.fields])
