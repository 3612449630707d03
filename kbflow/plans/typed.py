"""Jobs over a generic typed database table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.functions.records import named_fields_json, normalize_sql_types, row_json
from kbflow.operators.exports import export_json_lines
from kbflow.session import new_run_folder, use_utc
from kbflow.sinks.files import read_lines
from kbflow.sources.tables import read_table

# Column SQL types that a lake schema cannot carry.
TYPED_ROWS_SQL_TYPES = {"xml_val": "SQLXML", "char_val": "CHAR"}
ROW_CONDITION = "int_val > 0"
FIELD_NAMES = " id , label "


def conditional_rows(rows: DataFrame, condition: str | None = None) -> DataFrame:
    """All columns of the rows satisfying an optional SQL condition (pushed into the scan)."""
    if condition and condition.strip():
        return rows.where(F.expr(condition))
    return rows


def conditional_row_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the typed table with ``int_val > 0``, all columns as stored."""
    return conditional_rows(read_table(spark, tables_dir, "typed_rows"), ROW_CONDITION)


def normalize_sql_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the typed table converted to its normalized value."""
    use_utc(spark)
    return normalize_sql_types(read_table(spark, tables_dir, "typed_rows"), TYPED_ROWS_SQL_TYPES)


def typed_table_snapshot_to_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the typed table and replace a folder of its JSON lines."""
    use_utc(spark)
    normalized = normalize_sql_types(read_table(spark, tables_dir, "typed_rows"), TYPED_ROWS_SQL_TYPES)
    out = new_run_folder(spark, "typed-snapshot") + "/rows"
    export_json_lines(normalized.select(row_json(normalized).alias("json")), out, mode="replace")
    return read_lines(spark, out).select(
        F.get_json_object("value", "$.row_id").cast("bigint").alias("row_id"),
        F.col("value").alias("json"))


def query_fields_to_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two query columns as JSON lines under caller-given field names."""
    rows = read_table(spark, tables_dir, "typed_rows").select("row_id", "text_val")
    out = new_run_folder(spark, "query-fields") + "/rows"
    export_json_lines(named_fields_json(rows, FIELD_NAMES), out, mode="replace")
    return read_lines(spark, out).select(F.col("value").alias("json"))


CONDITIONAL_ROW_SCAN_SQL = r"""
SELECT * FROM typed_rows WHERE int_val > 0
"""

NORMALIZE_SQL_TYPES_SQL = r"""
SELECT row_id, coalesce(flag, false) AS flag,
       CAST(coalesce(tiny_val, 0) AS SMALLINT) AS tiny_val,
       coalesce(small_val, 0) AS small_val, coalesce(int_val, 0) AS int_val,
       coalesce(big_val, 0) AS big_val, coalesce(dbl_val, 0) AS dbl_val,
       coalesce(real_val, 0) AS real_val, CAST(dec_val AS DOUBLE) AS dec_val,
       strftime(day_val, '%Y-%m-%d') AS day_val,
       strftime(ts_val, '%Y-%m-%d %H:%M:%S') || '.' ||
         coalesce(nullif(rtrim(strftime(ts_val, '%f'), '0'), ''), '0') AS ts_val,
       char_val, text_val, xml_val
FROM typed_rows
"""
