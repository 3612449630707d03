"""Benchmark passages in documents, found by a prefix-filtered set join.

Every run of ``window`` words of a benchmark item is a set of shingles (runs of
three words) at known places.  A document that holds the run holds all of its
shingles, so looking up a single one is enough, and the rarest costs least:

1. Documents are searched for shingles that any item has, and all finds are
   counted.  Runs with a shingle that no document has are done.
2. Every other run is joined on its rarest shingle only.
3. The places of the shingle in the run and in the document say where the run
   would begin and end; finds that leave the document are dropped.
4. The words of the document at that place are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.llm.shared import keep, split_by_ids
from kbflow.llm.words import find_words, slices, windows
from kbflow.session import ship_package

SHINGLE = 3
#: Bits of the filter that tasks hold: 8 MB, however large the benchmark is.
FILTER_BITS = 1 << 26

#: Bytes between words: all of ASCII but digits and letters.
_GAPS = np.ones(256, bool)
_GAPS[0x30:0x3A] = _GAPS[0x41:0x5B] = _GAPS[0x61:0x7B] = _GAPS[0x80:] = False


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, different for each size."""
    return windows(hashes, size) + np.uint64(size)


def _item_windows(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True, gaps=_GAPS)
            row, found, length, shingles = [], [], [], []
            for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                if a == b:
                    continue
                k = min(size, b - a)
                parts = _runs(words.hashes[a:b], min(k, SHINGLE)).view(np.int64)
                for place, window in enumerate(_runs(words.hashes[a:b], k).view(np.int64).tolist()):
                    row.append(i)
                    found.append(window)
                    length.append(k)
                    shingles.append(parts[place:place + k - min(k, SHINGLE) + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(row, pa.int64())), pa.array(found, pa.int64()),
                 pa.array(length, pa.int32()), pa.array(shingles, pa.list_(pa.int64()))],
                names=["item_id", "window", "length", "shingles"])
    return cut


def _find_shingles(bits, sizes: list[int]):
    """Places of the shingles that pass the filter, one row per text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True, gaps=_GAPS)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            rows, places, shingles = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for size in sizes:
                runs = _runs(words.hashes, size)
                slot = runs % np.uint64(FILTER_BITS)
                listed = (bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
                at = np.flatnonzero(listed)
                at = at[row[at] == row[at + size - 1]]
                rows.append(row[at])
                places.append(at - words.bounds[row[at]])
                shingles.append(runs[at])
            found = np.concatenate(rows)
            order = np.argsort(found, kind="stable")
            ends = pa.array(np.searchsorted(found[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(np.diff(words.bounds).astype(np.int64)),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(shingles)[order].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(places)[order].astype(np.int32)))],
                names=["doc_id", "text_id", "n_words", "shingles", "places"])
    return find


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole runs; count the words they cover."""
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), lower=True, gaps=_GAPS)
        hits, found = [], []
        for i, wanted in enumerate(batch.column("wanted")):
            own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
            start, length, window = (np.asarray(wanted.values.field(f)) for f in ("start", "length", "window"))
            edge, there = np.zeros(len(own) + 1, np.int64), []
            for size in np.unique(length):
                chosen = length == size
                at, expected = start[chosen], window[chosen]
                equal = _runs(own, int(size)).view(np.int64)[at] == expected
                np.add.at(edge, at[equal], 1)
                np.add.at(edge, at[equal] + size, -1)
                there.append(expected[equal])
            hits.append(int((np.cumsum(edge) > 0).sum()))
            found.append(np.unique(np.concatenate(there)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_id"), pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
            names=["text_id", "n_hit", "windows"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that repeat ``window`` words in a row of a benchmark item.

    ``docs`` needs ``doc_id`` (bigint) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored.  Words are runs of
    digits, letters and characters beyond ASCII, and A-Z counts as a-z.  An item
    of fewer words is looked for as a whole.  Returns one row per input row:
    ``doc_id, n_words, n_hit`` (words inside any passage found) and ``items``
    (the ids of the items they come from, as sorted strings).

    Null and empty texts have no words, on both sides.  Rows that repeat a
    ``doc_id`` are judged by their own text.  An item without an id hits words
    but is not listed.  Empty tables give no hits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("text", F.length("text")))
    items = keep(benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
                 .mapInArrow(_item_windows(window), "item_id string, window bigint, length int, shingles array<bigint>"), "items")
    needed = items.dropDuplicates(["window"]).select("window", "length", F.posexplode("shingles").alias("place", "shingle"))

    slot = F.col("shingle").bitwiseAND(F.lit(FILTER_BITS - 1))
    marks = (needed.select(slot.alias("slot"))
             .groupBy(F.shiftright("slot", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767)))
                                                                  .alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for mark in marks:
        bits[mark.part * 4096:(mark.part + 1) * 4096] = np.frombuffer(mark.bits, np.uint8)
    sizes = [r[0] for r in items.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    scanned = keep(docs.mapInArrow(_find_shingles(spark.sparkContext.broadcast(bits), sorted(sizes)),
                                   "doc_id bigint, text_id bigint, n_words bigint, shingles array<bigint>, places array<int>"),
                   "shingles")

    finds = scanned.filter(F.size("shingles") > 0).select(
        "text_id", "n_words", F.explode(F.arrays_zip("shingles", "places")).alias("find")).select(
        "text_id", "n_words", F.col("find.shingles").alias("shingle"), F.col("find.places").alias("found"))
    counts = finds.groupBy("shingle").agg(F.count("*").alias("count"))
    rarest = keep(needed.join(counts, "shingle", "left").groupBy("window", "length")
                  .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "shingle")).alias("least"))
                  .filter("least.count > 0").select("window", "length", "least.place", "least.shingle"), "rarest")
    start = (F.col("found") - F.col("place")).alias("start")
    wanted = keep(finds.join(rarest, "shingle").select("text_id", "n_words", start, "length", "window")
                  .filter("start >= 0 and start + length <= n_words")
                  .groupBy("text_id").agg(F.collect_set(F.struct("start", "length", "window")).alias("wanted")), "wanted")
    # Copies of a text are compared once.
    texts = (split_by_ids(docs.select("text_id", "text"), wanted, "text_id")[0]
             .groupBy("text_id").agg(F.first("text").alias("text")))
    found = keep(texts.join(wanted, "text_id").select("text_id", "text", "wanted")
                 .mapInArrow(_verify, "text_id bigint, n_hit bigint, windows array<bigint>").filter("n_hit > 0"), "found")
    named = (found.select("text_id", F.explode("windows").alias("window")).join(items.select("window", "item_id"), "window")
             .groupBy("text_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    results = keep(found.select("text_id", "n_hit").join(named, "text_id"), "results")
    return (scanned.select("doc_id", "text_id", "n_words").join(results, "text_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
