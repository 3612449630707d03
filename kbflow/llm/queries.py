"""The corpus operators with production settings, each over the tables of one folder.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns
one row per input row (or per piece, call or vector), without texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.llm.contamination import find_contamination
from kbflow.llm.curriculum import plan_mix
from kbflow.llm.embedding_duplicates import near_duplicate_vectors
from kbflow.llm.fill_in_middle import fill_in_middle, original_text
from kbflow.llm.languages import detect_languages, fit_languages
from kbflow.llm.near_duplicates import near_duplicates
from kbflow.llm.packed_ids import read_packed_documents, write_packed_ids
from kbflow.llm.packing import pack_documents
from kbflow.llm.repeated_passages import remove_repeated_passages
from kbflow.llm.toxicity import fit_toxicity, score_toxicity
from kbflow.llm.words import slices
from kbflow.sources.tables import read_table


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 5-word shingles, similarity 0.75 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words cut from each document because a passage of 50 words stands in an earlier one."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"), min_words=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=0, capacity=2048)


def document_packed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the packed token files written from the table."""
    files = write_packed_ids(read_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=2)
    return read_packed_documents(files)


#: Weights of the sources over training progress, with integrals 5, 2 and 1:
#: large weights fade, small ones grow.
SOURCE_SCHEDULES = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, in training order."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"), SOURCE_SCHEDULES, max_repeats=3)
    # The keys spread the documents that are never taken over the sort.
    return (plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "row_key", "row_number")
            .select("doc_id", "size", "source_size", "target", "taken", "positions"))


#: Shares of the good documents that the perplexity bands may leave out.
QUALITY_BOUNDS = {"max_below": 0.002, "max_above": 0.01}


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents labelled good."""
    return read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.filter(_remainder(5) != 0).join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    filters = fit_languages(docs.filter(_remainder(4) != 2).select("text", "lang"))
    return detect_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), similarity=0.95)


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its SHA-256 and that of the text it was made from."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for batch in slices(batches, "text"):
        texts, forms = batch.column("text").to_pylist(), batch.column("form").to_pylist()
        others = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in others), pa.array(map(digest, texts), pa.string()),
             pa.array(map(digest, map(original_text, texts, forms)), pa.string())],
            names=[*others, "output_sha256", "restored_sha256"])


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-middle form of every document, with checksums of the new text and of the one restored from it."""
    changed = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "text").mapInArrow(
        _restored, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                   "output_sha256 string, restored_sha256 string")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
