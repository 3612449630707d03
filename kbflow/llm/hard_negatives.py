"""Hard negatives: vectors of other labels that score nearly as high as a positive.

1. Vectors are sorted by label and along a Hilbert curve and written in blocks,
   one Parquet row each, with the smallest and largest value of every dimension
   (a zone map).
2. The inner product of an anchor with any vector of a block lies between two
   sums over the zone map.  These bounds decide which blocks an anchor must
   read: first those that may hold one of its best positives, then those that
   may hold a negative within the window below one of them.
3. Anchors are read against blocks in groups.  Each pair of them gives the best
   few rows only, of which the best over all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kbflow.llm.shared import keep
from kbflow.session import ship_package

#: Vectors in a block, anchors in a group, zone maps looked through at once.
BLOCK, GROUP, ZONES = 1024, 256, 256
#: The Hilbert curve runs through this many projections, cut into 2**BITS steps each.
AXES, BITS = 8, 7
_LOWEST = np.iinfo(np.int64).min


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (one row of coordinates below ``2**bits``) along a Hilbert curve."""
    axes = [a.astype(np.int64) for a in cells.T]
    for bit in range(bits - 1, 0, -1):  # turn each half back into the standard direction
        below = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flip) >> bit) & 1)
    return index


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all rows of ``b``."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:  # exact in double precision
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of each anchor with anything inside each zone map."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _products(up, low) + _products(down, high), _products(up, high) + _products(down, low)


def _matrix(data: bytes | list[bytes], rows: int) -> np.ndarray:
    joined = data if isinstance(data, bytes) else b"".join(data)
    return np.frombuffer(joined, np.int32).reshape(rows, -1).astype(np.int64)


def _place(scale: float):
    """Whole-number vectors with their place on the curve."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.diff(np.asarray(column.offsets))
            for size in np.unique(sizes):
                chosen = pa.array(np.flatnonzero(sizes == size))
                rows = np.asarray(column.take(chosen).flatten()).reshape(len(chosen), size)
                whole = np.clip(np.floor(rows * scale), -2**31 + 1, 2**31 - 1).astype(np.int32)
                directions = np.random.Generator(np.random.PCG64(int(size))).standard_normal((size, AXES))
                length = np.maximum(np.linalg.norm(whole.astype(np.float64), axis=1, keepdims=True), 1)
                cells = np.clip((whole / length @ directions + 4) * 2**BITS / 8, 0, 2**BITS - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), size, np.int32)), batch.column("label").take(chosen),
                     pa.array(hilbert_index(cells, BITS)), batch.column("vec_id").take(chosen),
                     batch.column("anchor").take(chosen), pa.array([r.tobytes() for r in whole], pa.binary())],
                    names=["size", "label", "curve", "vec_id", "anchor", "vector"])
    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of sorted vectors of equal length, with their zone maps."""
    from pyspark import TaskContext
    number = TaskContext.get().partitionId() << 32
    held: list[pa.RecordBatch] = []

    def cut(rows: pa.Table) -> pa.RecordBatch:
        nonlocal number
        vectors = rows["vector"].to_pylist()
        matrix = _matrix(vectors, len(vectors))
        labels = rows["label"].to_pylist()
        number += 1
        return pa.RecordBatch.from_pylist([{
            "block": number, "size": matrix.shape[1], "first_label": labels[0], "last_label": labels[-1],
            "low": matrix.min(axis=0).astype(np.int32).tobytes(), "high": matrix.max(axis=0).astype(np.int32).tobytes(),
            "ids": rows["vec_id"].to_pylist(), "labels": labels, "anchors": rows["anchor"].to_pylist(),
            "vectors": b"".join(vectors)}], schema=_BLOCK)

    def blocks(rows: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        at = 0
        size = np.asarray(rows["size"].combine_chunks())
        while at < len(size):
            stop = min(at + BLOCK, int(np.searchsorted(size, size[at], "right")))
            if not last and stop == len(size):
                break
            yield cut(rows.slice(at, stop - at))
            at = stop
        held[:] = rows.slice(at).to_batches()

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > BLOCK:
            yield from blocks(pa.Table.from_batches(held), False)
    if held:
        yield from blocks(pa.Table.from_batches(held), True)


_BLOCK = pa.schema([("block", pa.int64()), ("size", pa.int32()), ("first_label", pa.int64()), ("last_label", pa.int64()),
                    ("low", pa.binary()), ("high", pa.binary()), ("ids", pa.list_(pa.int64())),
                    ("labels", pa.list_(pa.int64())), ("anchors", pa.list_(pa.bool_())), ("vectors", pa.binary())])
_BLOCK_SQL = ("block bigint, size int, first_label bigint, last_label bigint, low binary, high binary, "
              "ids array<bigint>, labels array<bigint>, anchors array<boolean>, vectors binary")


def _groups(positives: int):
    """Anchors of neighbouring blocks, each with a score that its last positive reaches at least."""
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def made() -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids, labels, floors, vectors = zip(*held)
            return pa.RecordBatch.from_pylist([{
                "group": number, "group_size": len(vectors[0]) // 4, "anchor_ids": ids, "anchor_labels": labels,
                "floors": floors, "anchor_vectors": b"".join(vectors)}], schema=_GROUP)

        for batch in batches:
            for block in batch.to_pylist():
                matrix = _matrix(block["vectors"], len(block["ids"]))
                ids, labels = np.array(block["ids"]), np.array(block["labels"])
                at = np.flatnonzero(block["anchors"])
                scores = _products(matrix[at], matrix)
                for place, own in zip(at, scores):
                    if held and len(held[0][3]) != 4 * block["size"] or len(held) == GROUP:
                        yield made()
                        held = []
                    same = own[(labels == labels[place]) & (ids != ids[place])]
                    floor = int(np.partition(same, -positives)[-positives]) if len(same) >= positives else _LOWEST
                    held.append((int(ids[place]), int(labels[place]), floor, matrix[place].astype(np.int32).tobytes()))
        if held:
            yield made()
    return group


_GROUP = pa.schema([("group", pa.int64()), ("group_size", pa.int32()), ("anchor_ids", pa.list_(pa.int64())),
                    ("anchor_labels", pa.list_(pa.int64())), ("floors", pa.list_(pa.int64())),
                    ("anchor_vectors", pa.binary())])
_GROUP_SQL = ("group bigint, group_size int, anchor_ids array<bigint>, anchor_labels array<bigint>, "
              "floors array<bigint>, anchor_vectors binary")


def _windows(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, positive and score of every window of a group."""
    parts = np.array([(p["anchor"], p["positive_id"], p["positive_score"]) for p in row["positives"]], np.int64).reshape(-1, 3)
    return parts[:, 0], parts[:, 1], parts[:, 2]


def _inside(scores: np.ndarray, positive: np.ndarray, percent: int) -> np.ndarray:
    return (100 * scores >= percent * positive) & (scores <= positive)


def _choose(percent: int | None):
    """The anchors of each group that must read each block."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                anchors = _matrix(row["anchor_vectors"], len(row["anchor_ids"]))
                zones = [z for z in row["zones"] if z["size"] == row["group_size"]]
                if not zones:
                    continue
                low, high = (_matrix([z[name] for z in zones], len(zones)) for name in ("low", "high"))
                first, last = (np.array([z[name] for z in zones]) for name in ("first_label", "last_label"))
                least, greatest = _bounds(anchors, low, high)
                label = np.array(row["anchor_labels"])[:, None]
                if percent is None:
                    needed = (first <= label) & (label <= last) & (greatest >= np.array(row["floors"])[:, None])
                else:
                    anchor, _, score = _windows(row)
                    meets = ((100 * greatest[anchor] >= percent * score[:, None]) & (least[anchor] <= score[:, None])
                             & ~((first == last) & (first == label[anchor])))
                    needed = np.zeros(least.shape, bool)
                    np.logical_or.at(needed, anchor, meets)
                for at in np.flatnonzero(needed.any(axis=0)):
                    found.append({"group": row["group"], "block": zones[at]["block"],
                                  "readers": np.flatnonzero(needed[:, at]).tolist()})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
                [("group", pa.int64()), ("block", pa.int64()), ("readers", pa.list_(pa.int32()))]))
    return choose


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest allowed scores, smaller ids first among equals."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def _read(count: int, percent: int | None):
    """The best rows of a block for each of its readers: positives, or negatives per window."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                readers = np.array(row["readers"])
                anchors = _matrix(row["anchor_vectors"], len(row["anchor_ids"]))[readers]
                ids, labels = np.array(row["ids"]), np.array(row["labels"])
                scores = dict(zip(readers.tolist(), _products(anchors, _matrix(row["vectors"], len(ids)))))
                if percent is None:
                    for anchor, own in scores.items():
                        allowed = (labels == row["anchor_labels"][anchor]) & (ids != row["anchor_ids"][anchor])
                        found += [(row["group"], anchor, 0, 0, int(ids[i]), int(own[i])) for i in _best(own, ids, allowed, count)]
                else:
                    for anchor, positive, score in zip(*(w.tolist() for w in _windows(row))):
                        if anchor in scores:
                            own = scores[anchor]
                            allowed = (labels != row["anchor_labels"][anchor]) & _inside(own, score, percent)
                            found += [(row["group"], anchor, positive, score, int(ids[i]), int(own[i]))
                                      for i in _best(own, ids, allowed, count)]
            columns = np.array(found, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_FOUND)
    return read


_FOUND = ["group", "anchor", "positive_id", "positive_score", "id", "score"]


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: float = 256) -> DataFrame:
    """For every anchor and positive, the vectors of other labels that score next below the positive.

    ``vectors`` needs ``vec_id``, ``label`` (whole numbers) and ``embedding``
    (array of numbers); ``anchors`` is a condition on its columns.  Components
    become ``floor(scale * x)``, and a score is the inner product of two such
    vectors.  Higher scores come first, then smaller ids.  An anchor's positives
    are its first ``positives`` other rows of its label.  Returns, for each of
    them, the first ``negatives`` rows of other labels that score at most as
    much and at least ``percent`` per cent of it: ``anchor_id, positive_id,
    rank`` (from 1), ``negative_id, positive_score, negative_score``.

    Rows without an id or a label take no part, nor do vectors that are null,
    empty or hold null or non-finite components.  Vectors of different length
    have no score.  Rows that repeat an id are rows of their own, but never
    positives of an anchor with that id, and equal result rows appear once.
    Whole components are limited to 32 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce((F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    order = ["size", "label", "curve", "vec_id"]
    blocks = keep(rows.filter(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                  .mapInArrow(_place(scale), "size int, label bigint, curve bigint, vec_id bigint, anchor boolean, vector binary")
                  .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, _BLOCK_SQL), "vector-blocks")
    groups = keep(blocks.mapInArrow(_groups(positives), _GROUP_SQL), "anchors")

    # Every group of anchors looks through all zone maps, a bounded number at once.
    parts = max(1, -(-blocks.count() // ZONES))
    zones = (blocks.select(F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"),
                           F.struct("block", "size", "first_label", "last_label", "low", "high").alias("zone"))
             .groupBy("part").agg(F.collect_list("zone").alias("zones")))

    def reading(groups: DataFrame, percent: int | None, count: int, label: str) -> DataFrame:
        chosen = keep(groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(zones, "part")
                      .mapInArrow(_choose(percent), "group bigint, block bigint, readers array<int>"), "readers")
        best = Window.partitionBy("group", "anchor", "positive_id").orderBy(F.desc("score"), "id")
        return keep(chosen.join(groups, "group").join(blocks.select("block", "ids", "labels", "vectors"), "block")
                    .mapInArrow(_read(count, percent), ", ".join(f"{n} bigint" for n in _FOUND))
                    .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count), label)

    found = reading(groups, None, positives, "positives")
    named = found.groupBy("group").agg(F.collect_set(F.struct(
        F.col("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives"))
    result = reading(groups.join(named, "group"), percent, negatives, "negatives")
    anchor = F.col("anchor_ids")[F.col("anchor").cast("int")]
    return (result.join(groups.select("group", "anchor_ids"), "group")
            .select(anchor.alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")).distinct())
