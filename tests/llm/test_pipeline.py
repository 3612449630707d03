"""The chain from documents to packed sequences, over rows made up for the test."""

import random

from pyspark.sql import functions as F
from kbflow.llm.queries import good_documents

SYLLABLES = "ba do ki lu me no pa ri ta se vi zo mu ne lo ra".split()
SCHEMA = "doc_id bigint, text string, lang string, source string"


def _say(rng, n):
    return " ".join(rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(n))


def _write(spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.filter("doc_id is not null").select(
        "doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).distinct().write.parquet(f"{folder}/labels.parquet")


def test_all_labelled_good_documents_count(spark, scratch):
    _write(spark, scratch, [(i, "ba", "en", "s0") for i in range(50)])
    assert good_documents(spark, scratch).count() == 50
