"""Near-duplicate documents: MinHash buckets, odd sketches, exact check.

Two documents are linked if the Jaccard similarity of their sets of word
shingles reaches a threshold.  The steps:

1. Each document's shingles give ``BANDS * ROWS`` MinHash samples.  Groups of
   samples (bands) are bucket keys; all samples together are folded into an
   odd sketch, a bitmap whose bit is the parity of the samples that fall on
   it.  The number of bits in which two sketches differ estimates how many
   samples differ, most precisely when few do.
2. Documents with equal sets are one class, represented by its smallest id,
   so large groups of copies cost one row each from here on.
3. Each bucket has a center, the class that meets the most others.  Each class
   is compared with the center whose sketch is nearest.  Pairs whose sketches are too far apart
   are dropped; the others are confirmed on their full shingle sets.
4. Buckets that still hold several components are searched for further links,
   only between components, again by sketch and then by full sets.

At similarity 0.75 two documents share no bucket with probability 2e-5, at
0.8 with less than 1e-7.  The sketch bound lies over five standard
deviations beyond the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbflow.llm.shared import connected_components, keep, split_by_ids
from kbflow.llm.words import find_words, mix, slices, windows
from kbflow.session import ship_package

BANDS, ROWS = 40, 5
SKETCH_BITS = 1024

_rng = np.random.Generator(np.random.PCG64(11))
_FACTORS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_BAND_SALTS = _rng.integers(0, 2**63, BANDS, dtype=np.uint64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text of fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words = find_words(column, lower=True)
    grams = windows(words.hashes, size)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(grams[a:b - size + 1])
        elif b > a:
            yield windows(words.hashes[a:b], b - a) + np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """One minimum per hash function over a non-empty shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        block = low[at:at + 256, None] * _FACTORS
        block += _SHIFTS
        np.minimum(best, block.min(axis=0), out=best)
    return best


def odd_sketch(items: np.ndarray) -> np.ndarray:
    """Parity bitmap of a set of 64-bit items, as 64-bit words."""
    bits = mix(items) % np.uint64(SKETCH_BITS)
    parity = (np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.int64)


def sketch_limit(threshold: float) -> int:
    """Most differing sketch bits of a pair that may reach ``threshold``."""
    k = BANDS * ROWS
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * k * (1 - threshold)))
    sampling = 2 * math.sqrt(k * threshold * (1 - threshold))
    return math.ceil(expected + 5 * math.hypot(sampling, math.sqrt(expected / 3)))


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, firsts, seconds, bands, sketches, parities = [], [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                if not len(shingles):
                    for column in (firsts, seconds, bands, sketches, parities):
                        column.append(None)
                    continue
                firsts.append(int(shingles.sum().view(np.int64)))
                seconds.append(int(mix(shingles).sum().view(np.int64)))
                samples = minhashes(shingles)
                rows = samples.reshape(BANDS, ROWS).astype(np.uint64)
                key = _BAND_SALTS.copy()
                for r in range(ROWS):
                    key = mix(key ^ rows[:, r])
                bands.append(key.view(np.int64))
                sketches.append(odd_sketch(samples.astype(np.uint64) ^ _PLACES))
                parities.append(odd_sketch(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(firsts, pa.int64()),
                 pa.array(seconds, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch", "parity"])
    return sign


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            keepers = []
            for x, y in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keepers.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keepers, pa.bool_()))
    return confirm


def _distance(x: str, y: str, sketch: str = "sketch") -> Column:
    """Number of bits in which two sketches differ."""
    total = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        total = total + F.bit_count(F.col(f"{x}.{sketch}")[i].bitwiseXOR(F.col(f"{y}.{sketch}")[i]))
    return total


def _may_link(x: str, y: str, percent: int) -> Column:
    """False only for pairs below the similarity, up to the sketch's five standard deviations.

    The parity bitmaps of the full sets differ in no more bits than the sets
    differ in shingles, so too many differing bits rule a link out for sure;
    this decides nearly all pairs of short texts.
    """
    together = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
    return ((_distance(x, y, "parity") * (100 + percent) <= together * (100 - percent))
            & (_distance(x, y) <= sketch_limit(percent / 100)))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are
    ignored.  One row comes back per input row.  ``component_id`` is the
    smallest id reachable over links of at least ``percent`` per cent
    similarity, and ``kept`` marks the document that bears it.

    Null texts and texts without words have no shingles and link with
    nothing.  Rows that repeat a ``doc_id`` count as one document and share a
    component.  A row without a ``doc_id`` joins the group of documents with
    an equal set, or has a null component and is kept.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = keep(docs.mapInArrow(
        _signatures(shingle_words), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                                    "bands array<bigint>, sketch array<bigint>, parity array<bigint>"), "signatures")
    classes = keep(signed.filter("n_shingles > 0").groupBy("set_a", "set_b")
                   .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"),
                        F.first(F.struct("n_shingles", "sketch", "parity")).alias("sketch")).filter("rep is not null"), "classes")

    # Buckets with at least two classes.
    entries = classes.select("rep", F.explode("bands").alias("bucket"))
    shared = keep(entries.groupBy("bucket").agg(F.count("rep").alias("size")).filter("size > 1"), "buckets")
    members = keep(split_by_ids(entries, shared, "bucket")[0].join(shared, "bucket"), "members")
    # Each bucket's center is the class that meets the most others over all its
    # buckets: the text that a group of edited copies has in common.
    meetings = members.groupBy("rep").agg(F.sum("size").alias("met"))
    centers = (members.join(meetings, "rep").groupBy("bucket")
               .agg(F.max(F.struct("met", "rep")).alias("most"))
               .select("bucket", F.col("most.rep").alias("center")))
    members = keep(members.join(centers, "bucket").select("bucket", "rep", "center"), "members")
    sketches = classes.select("rep", "sketch")
    texts = keep(split_by_ids(docs, members.select(F.col("rep").alias("doc_id")), "doc_id")[0]
                 .filter("doc_id is not null"), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
        return both.select("a", "b", "text_a", "text_b").mapInArrow(
            _confirm(shingle_words, percent), "a bigint, b bigint")

    nearest = (members.filter("rep != center").select(F.col("rep").alias("a"), F.col("center").alias("b")).distinct()
               .join(sketches.select(F.col("rep").alias("a"), F.col("sketch").alias("x")), "a")
               .join(sketches.select(F.col("rep").alias("b"), F.col("sketch").alias("y")), "b")
               .filter(_may_link("x", "y", percent)).select("a", "b", _distance("x", "y").alias("d"))
               .groupBy("a").agg(F.min(F.struct("d", "b")).alias("best"))
               .select("a", F.col("best.b").alias("b")))
    nearest = keep(nearest, "nearest")
    links = keep(confirmed(nearest), "confirmed")
    labels = connected_components(links, "a", "b")

    # What is left: links between different components of one bucket.
    labelled = keep(members.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
                    .select("bucket", "rep", F.coalesce("component", "rep").alias("component")), "labelled")
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("other"))
             .filter("main < other").select("bucket", "main"))
    open_rows = keep(labelled.join(mixed, "bucket")
                     .join(sketches, "rep"), "open")
    left = open_rows.filter("component > main").select(
        "bucket", F.col("rep").alias("a"), F.col("component").alias("ca"), F.col("sketch").alias("x"))
    right = open_rows.select(
        "bucket", F.col("rep").alias("b"), F.col("component").alias("cb"), F.col("sketch").alias("y"))
    across = (left.join(right, (left["bucket"] == right["bucket"]) & (F.col("cb") < F.col("ca"))
                        & _may_link("x", "y", percent))
              .select("a", "b").distinct())
    more = keep(confirmed(across.join(nearest, ["a", "b"], "left_anti")), "confirmed")
    grouped = keep(signed.select("doc_id", "n_shingles", "set_a", "set_b")
                   .join(classes.select("set_a", "set_b", "rep"), ["set_a", "set_b"], "left")
                   .select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")), "grouped")
    # Different texts under one id are one document.
    repeated = (grouped.filter("doc_id is not null").groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("z"))
                .filter("a < z").join(grouped.select("doc_id", F.col("rep").alias("b")), "doc_id").select("a", "b"))
    labels = connected_components(links.union(more).union(repeated), "a", "b")

    return (grouped.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
