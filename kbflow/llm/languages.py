"""Language identification with n-gram filters that answer with a set of languages.

One Bloom filter per language would mean one lookup per language.  Here the
filters are bit-sliced: a slot holds one bit per language, so a few lookups
and their bitwise AND give all languages that contain an n-gram.  The n-grams
of a text are counted per language, the counts are corrected by each
language's rate of false positives, and the largest one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbflow.llm.ngrams import count_ngrams, language_code, packed_ngrams
from kbflow.llm.shared import keep
from kbflow.llm.words import mix, slices
from kbflow.session import ship_package

#: Slots of the filter (one integer each) and slots set for each n-gram.
FILTER_SLOTS, PROBES = 1 << 22, 3
#: Languages that one integer of a slot has bits for.
SLOT_BITS = 63
UNKNOWN = "und"
_BYTES = np.uint64((1 << 40) - 1)


@dataclass
class LanguageFilters:
    """``languages`` are sorted by falling frequency.

    ``masks`` holds an array of slots for every :data:`SLOT_BITS` languages, with one bit for each.
    """

    languages: list[str]
    masks: list[np.ndarray]
    false_rates: np.ndarray


def _probe_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    hashed = mix(ngrams & _BYTES)
    return [((hashed >> np.uint64(20 * i)) & np.uint64(FILTER_SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.asarray(batch.column("ngram")).view(np.uint64)
        for slots in _probe_slots(found):
            yield pa.RecordBatch.from_arrays([batch.column("table"), pa.array(slots), batch.column("mask")],
                                             names=["table", "slot", "mask"])


def fit_languages(labelled: DataFrame, share: float = 0.1, max_ngrams: int = 500_000) -> LanguageFilters:
    """Build the filters from all rows of ``labelled`` (``text, lang``) that have a language.

    A language contains an n-gram if it uses it at least ``share`` times as
    often, per n-gram, as the language that uses it most, and more than once.
    Of each language the ``max_ngrams`` most frequent ones count, so that the filter,
    which has a fixed size per 63 languages, stays mostly empty however large the input.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.filter("lang is not null").select(F.col("text").cast("string").alias("text"), "lang")
    known = labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()
    languages = [row["lang"] for row in known]
    bits = spark.createDataFrame([(name, i // SLOT_BITS, 1 << i % SLOT_BITS) for i, name in enumerate(languages)],
                                 "lang string, table int, bit bigint") \
        .select(language_code(F.col("lang")).alias("code"), "table", "bit")
    counts = keep(labelled.select("text", language_code(F.col("lang")).alias("code"))
                  .mapInArrow(count_ngrams, "ngram bigint, slot int, count bigint")
                  .groupBy("ngram").agg(F.sum("count").alias("count"))
                  .select(F.shiftright("ngram", 40).alias("code"),
                          F.col("ngram").bitwiseAND(F.lit(int(_BYTES))).alias("ngram"), "count"), "language-ngrams")
    totals = counts.groupBy("code").agg(F.sum("count").alias("total")).join(bits, "code")
    rates = counts.filter("count > 1").join(totals, "code").withColumn("rate", F.col("count") / F.col("total"))
    most = rates.groupBy("ngram").agg(F.max("rate").alias("most"))
    # Spark keeps the first rows of each language per task before it shuffles them.
    frequent = Window.partitionBy("code").orderBy(F.desc("count"), "ngram")
    masks = (rates.join(most, "ngram").filter(F.col("rate") >= share * F.col("most"))
             .withColumn("place", F.row_number().over(frequent)).filter(F.col("place") <= max_ngrams)
             .groupBy("table", "ngram").agg(F.bit_or("bit").alias("mask"))
             .mapInArrow(_spread, "table int, slot bigint, mask bigint")
             .groupBy("table", "slot").agg(F.bit_or("mask").alias("mask")).toArrow())
    table, slot, mask = (np.asarray(masks[n].combine_chunks()) for n in ("table", "slot", "mask"))
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                if np.dtype(t).itemsize * 8 >= min(len(languages), SLOT_BITS))
    tables = []
    for i in range(-(-len(languages) // SLOT_BITS)):
        tables.append(np.zeros(FILTER_SLOTS, kind))
        tables[i][slot[table == i]] = mask[table == i].astype(kind)
    filled = np.array([np.count_nonzero(tables[i // SLOT_BITS] & kind(1 << i % SLOT_BITS))
                       for i in range(len(languages))]) / FILTER_SLOTS
    return LanguageFilters(languages, tables, filled ** PROBES)


def _detect(model: Broadcast):
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageFilters = model.value
        count = len(known.languages)
        for batch in slices(batches, "text"):
            keys, row = packed_ngrams(batch)
            probes = _probe_slots(keys)
            hits = [np.bitwise_and.reduce([masks[slots] for slots in probes]) for masks in known.masks]
            rows = batch.num_rows
            number = np.bincount(row, minlength=rows)
            votes = np.zeros((rows, max(count, 1)))
            for i in range(count):
                found = hits[i // SLOT_BITS]
                seen = np.bincount(row[(found & found.dtype.type(1 << i % SLOT_BITS)) != 0], minlength=rows)
                rate = known.false_rates[i]
                votes[:, i] = np.maximum(seen - number * rate, 0) / (1 - min(rate, 0.99))
            best = votes.argmax(axis=1)  # the more frequent language on a tie
            total = votes.sum(axis=1)
            score = np.where(total > 0, votes[np.arange(rows), best] / np.maximum(total, 1e-9), 0.0)
            lettered = batch.column("lettered").to_pylist()
            names = [known.languages[b] if has and count else UNKNOWN for b, has in zip(best.tolist(), lettered)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])
    return detect


def detect_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Language of each text: ``doc_id, lang_pred, score`` (its share of the votes, 0 to 1).

    Texts that are null or have no letter are ``und``.  A text too short for
    an n-gram, or with none known, gets the most frequent language with score
    0.  If no language was learned, all texts are ``und``.
    """
    ship_package(docs.sparkSession)
    text = F.col("text").cast("string")
    return docs.select("doc_id", F.concat(F.lit(" "), text, F.lit(" ")).alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")).mapInArrow(
        _detect(docs.sparkSession.sparkContext.broadcast(filters)), "doc_id bigint, lang_pred string, score double")
