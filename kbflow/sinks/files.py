"""Text-line files: snapshots, appends to rolling part files, versioned tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.session import list_names, move_folder, path_exists

_VERSION_PREFIX = "version-"


def write_lines(lines: DataFrame, path: str, mode: str = "replace",
                max_records_per_file: int | None = None) -> None:
    """Write one text line per row of a single string column.

    ``replace`` puts the new lines in place of the folder's content (see
    :func:`replace_folder`), ``append`` adds new part files beside existing
    ones and ``errorifexists`` refuses an existing folder.  ``max_records_per_file`` bounds each part file.
    """
    if len(lines.columns) != 1:
        raise ValueError("write_lines takes a DataFrame of one text column")
    if mode not in ("replace", "append", "errorifexists"):
        raise ValueError(f"unsupported mode {mode!r}: use replace, append or errorifexists")
    if mode == "replace":
        replace_folder(lines, path, fmt="text", max_records_per_file=max_records_per_file)
        return
    writer = lines.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(path)


def _beside(path: str) -> str:
    """Start of names next to ``path`` that Spark's readers skip."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}"


def put_in_place(spark: SparkSession, new: str, path: str) -> str | None:
    """Give the folder ``new`` the place of ``path``; what was there is moved aside, and its new path returned.

    Nothing is deleted.  If the move fails, the old folder is put back.
    """
    old = f"{_beside(path)}-replaced-{time.time_ns()}" if path_exists(spark, path) else None
    if old:
        move_folder(spark, path, old)
    try:
        move_folder(spark, new, path)
    except OSError:
        if old:
            move_folder(spark, old, path)
        raise
    return old


def replace_folder(table: DataFrame, path: str, fmt: str = "parquet", max_records_per_file: int | None = None,
                   partition_by: list[str] | None = None) -> str | None:
    """Replace the content of ``path``, so that any reader of the folder finds the new rows only.

    The rows are written beside the folder first and take its place once they
    are complete (see :func:`put_in_place`); a failed write leaves the old
    content untouched.  ``table`` may read from ``path``.  One writer at a time.
    """
    new = f"{_beside(path)}-new-{time.time_ns()}"
    writer = table.write.mode("errorifexists").format(fmt)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(new)
    return put_in_place(table.sparkSession, new, path.rstrip("/"))


def stream_lines(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 max_records_per_file: int | None = None):
    """Append streamed lines to part files; the file sink commits each batch exactly once."""
    writer = (lines.writeStream.format("text").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def write_table_version(table: DataFrame, base: str, fmt: str = "parquet",
                        max_records_per_file: int | None = None) -> str:
    """Write ``table`` as a new version folder under ``base``; returns its path.

    Versions are named by write time and become current when Spark commits
    them (the ``_SUCCESS`` marker, on unless the cluster sets
    ``mapreduce.fileoutputcommitter.marksuccessfuljobs`` to false), so a
    failed write leaves the previous version current.  Earlier versions are
    kept, never deleted.
    """
    version = f"{base}/{_VERSION_PREFIX}{time.time_ns()}"
    writer = table.write.mode("errorifexists").format(fmt)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(version)
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest completely written version under ``base``, if any."""
    names = [n for n in list_names(spark, base) if n.startswith(_VERSION_PREFIX)]
    for name in sorted(names, key=lambda n: int(n[len(_VERSION_PREFIX):]), reverse=True):
        if "_SUCCESS" in list_names(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def read_current_version(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """The current version written by :func:`write_table_version`."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no complete table version under {base}")
    return spark.read.format(fmt).load(version)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a folder."""
    return spark.read.text(path).select(F.col("value"))
