"""Title lists of collections in the KBART exchange format, as libraries and link resolvers load them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.operators.sequence import number_within_groups
from kbflow.sinks.files import replace_folder

#: KBART fields in file order, and the catalogue columns they take their value from (the first that is not NULL).
KBART_FIELDS = {
    "publication_title": ["title"],
    "print_identifier": ["issn", "isbn"],
    "online_identifier": ["eissn"],
    "date_first_issue_online": ["coverage_start"],
    "num_first_vol_online": ["volume_start"],
    "num_first_issue_online": ["issue_start"],
    "date_last_issue_online": ["coverage_end"],
    "num_last_vol_online": ["volume_end"],
    "num_last_issue_online": ["issue_end"],
    "title_url": ["url"],
    "first_author": ["author"],
    "title_id": ["id"],
    "embargo_info": [],
    "coverage_depth": ["content"],
    "coverage_notes": ["coverage_note"],
    "publisher_name": ["publisher"],
}


def _field(columns: list[str]) -> Column:
    """A value that cannot break its line: tabs and line breaks become spaces, NULL becomes empty."""
    text = F.coalesce(*[F.col(c).cast("string") for c in columns], F.lit(""))
    return F.translate(text, "\t\r\n", "   ")


def title_list_lines(entries: DataFrame) -> DataFrame:
    """``collection_uid``, ``line_no`` and the KBART fields of every entry in a collection.

    Lines are numbered from 1 per collection, by title and then entry id.  Large
    collections are numbered by many tasks.
    """
    lines = entries.where("collection_uid IS NOT NULL").select(
        "collection_uid", F.col("id").alias("_id"), *[_field(c).alias(n) for n, c in KBART_FIELDS.items()])
    numbered = number_within_groups(lines, ["collection_uid"], ["publication_title", "_id"], name="line_no")
    return numbered.select("collection_uid", "line_no", *KBART_FIELDS)


def write_title_lists(lines: DataFrame, folder: str) -> None:
    """Write one tab-separated UTF-8 file per collection, with a header line, in place of the lists there.

    The file of a collection lies in the folder ``collection_uid=<uid>``.  As a file has
    one writer, each collection is written by one task, which sorts on disk.
    """
    text = lines.select("collection_uid", "line_no", F.concat_ws("\t", *KBART_FIELDS).alias("value"))
    headers = lines.select("collection_uid").distinct().select(
        "collection_uid", F.lit(0).cast("bigint").alias("line_no"), F.lit("\t".join(KBART_FIELDS)).alias("value"))
    # Opening files takes longer than filling them, so small lists are spread over tasks all the same.
    writers = int(text.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = (text.unionByName(headers).repartition(writers, "collection_uid")
             .sortWithinPartitions("collection_uid", "line_no").select("collection_uid", "value"))
    replace_folder(files, folder, fmt="text", partition_by=["collection_uid"])


def read_title_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all title lists in ``folder`` without their headers: ``collection_uid`` and the KBART fields."""
    lines = spark.read.schema("value string, collection_uid string").text(folder)
    fields = F.split("value", "\t", -1)
    # Spark names the folder of an empty text as it does that of NULL, which no list has.
    return lines.where(F.col("value") != "\t".join(KBART_FIELDS)).select(
        F.coalesce("collection_uid", F.lit("")).alias("collection_uid"),
        *[fields[i].alias(n) for i, n in enumerate(KBART_FIELDS)])
