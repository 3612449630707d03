"""Removing passages that repeat across documents, found by difference-cover anchors.

A passage of ``min_words`` words repeats if the same words in a row also stand
in a document with a smaller id.  Hashing every window of every document
would shuffle one row per word.  Instead only short windows (anchors) at
certain word positions are hashed: those that lie in a difference cover when
taken modulo its period.  For any two positions such a cover has a common
shift, shorter than the period, that moves both into it, so two equal
passages always share an anchor at the same place within them.  Around shared
anchors the full windows are then hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kbflow.llm.shared import keep, split_by_ids
from kbflow.llm.words import find_words, slices, windows
from kbflow.session import bound_batches, ship_package

#: Period: positions whose differences give every remainder of the period.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}

#: A window in more places than this meets its first document in several tasks.
CROWDED, PARTS = 10_000, 64


def cover_for(min_words: int) -> tuple[int, tuple[int, ...]]:
    """The sparsest cover that leaves anchors of at least two fifths of the passage."""
    period = max(p for p in COVERS if min_words - p + 1 >= 0.4 * min_words)
    return period, COVERS[period]


def _cover_positions(n: int, period: int, cover: tuple[int, ...]) -> np.ndarray:
    return np.flatnonzero(np.isin(np.arange(n) % period, cover))


def _anchors(min_words: int, with_places: bool):
    period, cover = cover_for(min_words)
    length = min_words - period + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            grams = windows(words.hashes, length)
            rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                if b - a >= min_words:
                    at = _cover_positions(b - a - length + 1, period, cover)
                    rows.append(np.full(len(at), i))
                    places.append(at)
            row, place = np.concatenate(rows), np.concatenate(places)
            found = pa.array(grams[words.bounds[row] + place].view(np.int64))
            doc = batch.column("doc_id").take(pa.array(row))
            if with_places:
                yield pa.RecordBatch.from_arrays(
                    [found, doc, batch.column("text_id").take(pa.array(row)), pa.array(place.astype(np.int32))],
                    names=["anchor", "doc_id", "text_id", "place"])
            else:
                yield pa.RecordBatch.from_arrays([found, doc], names=["anchor", "doc_id"])
    return find


def _full_windows(min_words: int):
    period, _ = cover_for(min_words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            grams = windows(words.hashes, min_words)
            rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, anchors in enumerate(batch.column("places")):
                a, b = int(words.bounds[i]), int(words.bounds[i + 1])
                # A window holds an anchor that starts up to a period after it.
                edge = np.zeros(b - a + 1, np.int32)
                at = np.asarray(anchors.values)
                np.add.at(edge, np.maximum(at - period + 1, 0), 1)
                np.add.at(edge, at + 1, -1)
                near = np.flatnonzero(np.cumsum(edge[:b - a - min_words + 1]) > 0)
                rows.append(np.full(len(near), i))
                places.append(near)
            row, place = np.concatenate(rows), np.concatenate(places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[words.bounds[row] + place].view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                 batch.column("text_id").take(pa.array(row)), pa.array(place.astype(np.int32))],
                names=["window", "doc_id", "text_id", "place"])
    return find


def _cut(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            data = words.data.tobytes()
            texts, counts, removed = [], np.diff(words.bounds), []
            for i, places in enumerate(batch.column("places")):
                a, b = int(words.bounds[i]), int(words.bounds[i + 1])
                if not places.is_valid or not len(places):
                    texts.append(batch.column("text")[i].as_py())
                    removed.append(0)
                    continue
                edge = np.zeros(b - a + 1, np.int32)
                at = np.asarray(places.values)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + min_words, -1)
                kept = np.concatenate(([False], np.cumsum(edge[:-1]) == 0, [False]))
                first = np.flatnonzero(kept[1:-1] & ~kept[:-2]) + a
                last = np.flatnonzero(kept[1:-1] & ~kept[2:]) + a
                texts.append(b"\n".join(data[s:e] for s, e in zip(
                    words.starts[first].tolist(), words.ends[last].tolist())).decode())
                removed.append(b - a - int(kept.sum()))
            names = [n for n in batch.schema.names if n not in ("text", "places")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names]
                + [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=[*names, "text", "n_words", "n_removed"])
    return cut


def _with_first(full: DataFrame, firsts: DataFrame) -> DataFrame:
    """Join the places of windows with the first document of each window that repeats.

    Each place meets one row.  The places of crowded windows are dealt over
    :data:`PARTS` parts, each of which gets a copy of their first documents.
    """
    crowded = firsts.filter(F.col("places") > CROWDED)
    many, few = split_by_ids(full, crowded, "window")
    of_many, of_few = split_by_ids(firsts, crowded, "window")
    part = F.pmod(F.xxhash64("doc_id", "place"), F.lit(PARTS)).cast("int")
    places = many.withColumn("part", part).unionByName(few.withColumn("part", F.lit(0)))
    copies = of_many.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).unionByName(
        of_few.withColumn("part", F.lit(0)))
    return places.join(copies, ["window", "part"]).drop("part")


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut out of each text the words of passages that a document with a smaller id also holds.

    ``docs`` needs ``doc_id`` (bigint) and ``text``.  Returns its columns with
    the cut ``text``, and ``n_words`` (before) and ``n_removed``, which replace
    columns of these names, one row per input row.
    Passages are judged on the input, not on what other cuts leave.  What is
    kept stands as it was, with a line feed where something was cut out; a
    text without cuts is unchanged.

    Null texts stay null and have no words.  Rows that repeat a ``doc_id``
    are compared with smaller ids only, never with each other, and a row
    without a ``doc_id`` is neither cut nor a reason to cut.
    """
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.struct(*[c for c in columns if c != "text"]).alias("others"))
    known = docs.select("doc_id", "text").filter("doc_id is not null and text is not null").withColumn("text_id", F.xxhash64("text"))
    shared = keep(known.select("doc_id", "text").mapInArrow(_anchors(min_words, False), "anchor bigint, doc_id bigint")
                  .groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .filter("first < last").select("anchor"), "anchors")
    placed = known.mapInArrow(_anchors(min_words, True), "anchor bigint, doc_id bigint, text_id bigint, place int")
    places = keep(split_by_ids(placed, shared, "anchor")[0].join(shared, "anchor", "left_semi")
                  .groupBy("doc_id", "text_id").agg(F.collect_set("place").alias("places")), "places")
    full = keep(split_by_ids(known, places, "doc_id")[0].join(places, ["doc_id", "text_id"])
                .mapInArrow(_full_windows(min_words), "window bigint, doc_id bigint, text_id bigint, place int"),
                "windows")
    firsts = keep(full.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                             F.count("*").alias("places"))
                  .filter("first < last").select("window", "first", "places"), "firsts")
    cuts = keep(_with_first(full, firsts).filter("first < doc_id")
                .groupBy("doc_id", "text_id").agg(F.collect_set("place").alias("places")), "cuts")

    touched, rest = split_by_ids(docs.withColumn("text_id", F.xxhash64("text")), cuts, "doc_id")
    marked = touched.join(cuts, ["doc_id", "text_id"], "left").select("others", "text", "places")
    untouched = rest.select("others", "text", F.lit(None).cast("array<int>").alias("places"))
    schema = (StructType([docs.schema["others"]]).add("text", "string").add("n_words", "long")
              .add("n_removed", "long"))
    return marked.unionByName(untouched).mapInArrow(_cut(min_words), schema).select(
        *["text" if c == "text" else f"others.{c}" for c in columns], "n_words", "n_removed")
