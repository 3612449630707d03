"""Text files read by line, once or as new files arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """``(path, value)``: every line of the text files under ``path``."""
    return spark.read.text(path).select(F.input_file_name().alias("path"), "value")


def watch_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     latest_first: bool = False) -> DataFrame:
    """Lines of each new file in ``folder``; files already seen are not read again."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.option("latestFirst", str(latest_first).lower())
    return reader.load(folder).select(F.input_file_name().alias("path"), "value")
