"""Tables stored as parquet under one folder, read whole or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kbflow.session import is_directory, list_names, use_utc


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table by name; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def query_tables(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """The result of a SQL text that may name any table under ``tables_dir``.

    The text runs in a session of its own, so its table names neither meet nor
    replace views of the caller.  Only tables that it names are read.
    """
    session = spark.newSession()
    use_utc(session)
    for file in list_names(spark, tables_dir):
        name, dot, kind = file.rpartition(".")
        if dot and kind == "parquet" and name.lower() in sql.lower():
            read_table(session, tables_dir, name).createOrReplaceTempView(name)
    return session.sql(sql)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A folder is watched as is.  A single file becomes a one-file glob (the
    stream source needs a folder or a pattern).
    """
    if is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A parquet table read as a stream of arriving files, at most ``max_files_per_trigger`` per batch."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
