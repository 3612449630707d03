"""Near-duplicate vectors, found by refining a neighbour graph (NN-descent).

1. Equal vectors are one class.
2. The first neighbour lists come from sorting the vectors by the signs of
   random projections, several times over, and comparing those that stand
   close together.
3. Each round joins the neighbours of every vector, in both directions, with
   each other: a neighbour's neighbour is likely a neighbour.  Lists full of
   links are allowed to grow.  Each round also sorts the vectors anew by other
   projections, which finds pairs that no list leads to.
4. An audit compares a fixed number of vectors with all others.  Its links tell
   the recall: the share of them that lie within one group of the links found.
   Rounds go on until the recall is met and the groups no longer change.
5. The links are counted exactly within each connected component, in blocks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.llm.shared import connected_components, keep
from kbflow.session import ship_package

TREES, SIGNS = 8, 24
WINDOW = 512
BLOCK = 128
AUDITED = 512


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of unit length, in double precision."""
    flat = np.asarray(column.flatten()).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_size(ids: np.ndarray, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors, apart for each number of dimensions."""
    sizes = np.diff(np.asarray(vectors.offsets))
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        yield ids[chosen], _matrix(vectors.take(pa.array(chosen)))


def _pairs(ids: np.ndarray, unit: np.ndarray, neighbours: int, link: float) -> list[np.ndarray]:
    """Each vector's nearest others, and the smallest id it links to."""
    near = unit @ unit.T
    near[ids[:, None] == ids[None, :]] = -1
    found = []
    count = min(neighbours, len(ids) - 1)
    if count > 0:
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        row = np.repeat(np.arange(len(ids)), count)
        column = best.ravel()
        good = near[row, column] > -1  # not the vector itself under the same id
        found.append(np.column_stack((row[good], column[good])))
        linked = near >= link
        first = np.where(linked, ids[None, :], np.iinfo(np.int64).max).argmin(axis=1)
        row = np.flatnonzero(linked.any(axis=1))
        found.append(np.column_stack((row, first[row])))
    if not found:
        return [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    pairs = np.unique(np.concatenate(found), axis=0)
    return [ids[pairs[:, 0]], ids[pairs[:, 1]], near[pairs[:, 0], pairs[:, 1]]]


def _pair_batch(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    a, b, near = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near)], names=["a", "b", "near"])


def _signs(seed: int):
    """One row per vector and tree with the signs of its projections, most significant first."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("rep"))
            for own, unit in _by_size(ids, batch.column("embedding")):
                planes = np.random.Generator(np.random.PCG64([seed, unit.shape[1]])).standard_normal(
                    (unit.shape[1], TREES * SIGNS))
                bits = (unit @ planes > 0).reshape(len(own), TREES, SIGNS)
                codes = bits @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
                vectors = pa.array(list(unit.astype(np.float32)), pa.list_(pa.float32()))
                for tree in range(TREES):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), tree, np.int32)), pa.array(codes[:, tree]), pa.array(own), vectors],
                        names=["tree", "code", "rep", "embedding"])
    return sign


def _sorted_neighbours(neighbours: int, link: float, size: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), None

        def window(stop: int) -> pa.RecordBatch:
            return _pair_batch([_pairs(i, u, neighbours, link)
                                for i, u in _by_size(ids[:stop], vectors.slice(0, stop).take(pa.array(range(stop))))])

        for batch in batches:
            column = batch.column("embedding")
            ids = np.concatenate((ids, np.asarray(batch.column("rep"))))
            vectors = column if vectors is None else pa.concat_arrays([vectors, column])
            while len(ids) >= size:
                yield window(size)
                ids = ids[size // 2:]
                vectors = vectors.slice(size // 2)
        if len(ids):
            yield window(len(ids))
    return compare


def _joined_neighbours(neighbours: int, link: float):
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        vectors = group["embedding"].combine_chunks()
        ids, first = np.unique(np.asarray(group["member"]), return_index=True)
        parts = [_pairs(i, u, neighbours, link)
                 for i, u in _by_size(ids, vectors.take(pa.array(first)))]
        return pa.Table.from_batches([_pair_batch(parts)])
    return compare


def _audit(queries: pa.Table, link: float):
    ids = np.asarray(queries["rep"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = list(_by_size(ids, queries["embedding"].combine_chunks()))
        for batch in batches:
            parts = []
            for own, unit in _by_size(np.asarray(batch.column("rep")), batch.column("embedding")):
                for query, vectors in asked:
                    if vectors.shape[1] == unit.shape[1]:
                        near = vectors @ unit.T
                        row, column = np.nonzero((near >= link) & (query[:, None] != own[None, :]))
                        parts.append([query[row], own[column], near[row, column]])
            yield _pair_batch(parts)
    return compare


def _count_links(link: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = batch.column("left")[i].values, batch.column("right")[i].values
                copies = np.asarray(right.field("copies")).astype(np.int64)
                ids = np.asarray(left.field("rep"))
                total = np.zeros(len(ids), np.int64)
                for own, a in _by_size(np.arange(len(ids)), left.field("embedding")):
                    for other, b in _by_size(np.arange(len(right)), right.field("embedding")):
                        if a.shape[1] == b.shape[1]:
                            linked = (a @ b.T >= link) | (
                                ids[own][:, None] == np.asarray(right.field("rep"))[other][None, :])
                            total[own] += linked @ copies[other]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["rep", "links"])
    return count


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, neighbours: int = 10,
                           max_rounds: int = 12, recall: float = 0.99, window: int = WINDOW) -> DataFrame:
    """Link vectors by cosine similarity: ``vec_id, n_links, component_id, kept``.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (array of
    numbers).  ``n_links`` counts the other vectors with at least
    ``similarity``, ``component_id`` is the smallest id reachable over links.
    One row comes back per input row.

    Rounds stop when the audit measures at least ``recall`` and the groups no
    longer change, after ``max_rounds`` at the latest; the recall is logged, as a
    warning if it was not met.  ``window`` is the number of neighbours in a
    sorted order that are compared with each other.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, and vectors of different length not with each other.
    Rows that repeat a ``vec_id`` count as vectors of their own but share a
    component.  A row without a ``vec_id`` has no component and is kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    keyed = rows.withColumn("usable", usable).withColumn(
        "key", F.when(F.col("usable"), F.sha2(F.to_json("embedding"), 256)))
    classes = keep(keyed.filter("usable").groupBy("key")
                   .agg(F.min("vec_id").alias("first_id"), F.max("vec_id").alias("last_id"), F.count("*").alias("copies"),
                        F.first("embedding").alias("embedding"))
                   .withColumn("rep", F.xxhash64("key")), "vector-classes")
    points = classes.select("rep", "embedding")
    near = 1e-6  # lists hold single precision; links are counted in double precision below

    def sorted_pairs(seed: int) -> DataFrame:
        signed = points.mapInArrow(_signs(seed), "tree int, code bigint, rep bigint, embedding array<float>")
        return (signed.repartitionByRange("tree", "code", "rep").sortWithinPartitions("tree", "code", "rep")
                .mapInArrow(_sorted_neighbours(neighbours, similarity - near, window), "a bigint, b bigint, near double"))

    found = keep(sorted_pairs(0).groupBy("a", "b").agg(F.max("near").alias("near")), "neighbours")
    queries = points.orderBy(F.xxhash64("rep")).limit(AUDITED).toArrow()
    truth = keep(points.mapInArrow(_audit(queries, similarity), "a bigint, b bigint, near double"), "audit")
    known = truth.count()

    def grouped(found: DataFrame) -> tuple[DataFrame, tuple, float]:
        """Components over the links found so far, a checksum of them, and the share of audited links inside them."""
        components = keep(connected_components(found.filter(F.col("near") >= similarity + near), "a", "b"), "components")
        ends = components.select(F.col("node").alias("a"), F.col("component").alias("of_a")).join(
            truth, "a", "right").join(components.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b", "left")
        inside = ends.filter("of_a = of_b").count()
        return components, tuple(components.agg(
            F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()), inside / max(known, 1)

    length = neighbours
    _, before, reached = grouped(found)
    for number in range(1, max_rounds + 1):
        # Neighbour lists: the nearest ones; a list that is all links may hold twice as many.
        ranked = F.sort_array(F.collect_set(F.struct("near", "b")), asc=False)
        lists = found.groupBy("a").agg(ranked.alias("all")).withColumn("all", F.when(
            F.get("all", F.lit(length - 1))["near"] >= similarity, F.slice("all", 1, 2 * length))
            .otherwise(F.slice("all", 1, neighbours)))
        edges = lists.select("a", F.explode("all.b").alias("b"))
        around = keep(edges.union(edges.select("b", "a")).distinct(), "around")
        # A vector that is near to very many others has its neighbours dealt out to several groups.
        groups = around.groupBy("a").agg(F.ceil(F.count("*") / 128).alias("groups"))
        members = (around.join(groups, "a")
                   .select(F.col("a").alias("center"), F.pmod(F.xxhash64("b"), F.col("groups")).alias("part"),
                           F.col("b").alias("member"))
                   .join(points.select(F.col("rep").alias("member"),
                                       F.col("embedding").cast("array<float>").alias("embedding")), "member"))
        new = members.groupBy("center", "part").applyInArrow(
            _joined_neighbours(neighbours, similarity - near), "a bigint, b bigint, near double")
        found = keep(found.union(new).union(sorted_pairs(number)).groupBy("a", "b").agg(F.max("near").alias("near")),
                     "neighbours")
        _, after, reached = grouped(found)
        if after == before and (reached >= recall or not known):
            break
        before, length = after, 2 * length
    logging.getLogger(__name__).log(
        logging.INFO if reached >= recall or not known else logging.WARNING,
        "%d rounds found %.4f of %d audited links", number, reached, known)

    # Audited links count too, and so do rows under one id.
    named = classes.filter("first_id = last_id").select(F.col("first_id").alias("vec_id"), "rep").union(
        keyed.filter("usable").join(classes.filter("first_id < last_id").select("key", "rep"), "key").select("vec_id", "rep"))
    shared = named.groupBy("vec_id").agg(F.min("rep").alias("a"), F.max("rep").alias("z")).filter("a < z")
    same = shared.join(named.withColumnRenamed("rep", "b"), "vec_id").select("a", "b").filter("a != b")
    links = found.filter(F.col("near") >= similarity + near).select("a", "b").union(truth.select("a", "b")).union(same)
    components = keep(connected_components(links, "a", "b"), "components")

    sized = keep(classes.select("rep", "copies", "embedding")
                 .join(components.withColumnRenamed("node", "rep"), "rep"), "members")
    parts = sized.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = keep(sized.join(parts, "component")
                  .groupBy("component", F.pmod(F.xxhash64("rep"), F.col("parts")).alias("part"))
                  .agg(F.collect_list(F.struct("rep", "copies", "embedding")).alias("block")), "blocks")
    counted = (blocks.select("component", F.col("block").alias("left"))
               .join(blocks.select("component", F.col("block").alias("right")), "component")
               .select("left", "right").mapInArrow(_count_links(similarity), "rep bigint, links bigint")
               .groupBy("rep").agg(F.sum("links").alias("links")))
    labelled = classes.select("key", "rep", "copies", "first_id").join(
        components.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = (labelled.join(counted, "rep", "left").join(smallest, "component")
               .select("key", (F.coalesce("links", "copies") - 1).alias("n_links"), "component_id"))
    return (keyed.select("vec_id", "key").join(members, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
