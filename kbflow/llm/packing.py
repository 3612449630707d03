"""Packing documents into sequences of bounded length with few gaps.

Documents become token pieces of at most one sequence.  The pieces are packed
in rounds.  In each round every task packs its share by best fit: longest
first, each into the fullest sequence that still has room.  Sequences that are
full or nearly so are final.  The others move on as items of the next round,
which has fewer tasks, until one task has seen all that is left or a round no
longer joins anything.  No task takes more than a set number of items.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.llm.shared import keep
from kbflow.llm.tokens import text_values, worker_tokenizer
from kbflow.llm.words import slices
from kbflow.session import ship_package

_MEMBER = "struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint, offset: bigint>"
_BIN = f"sequence_id bigint, length bigint, done boolean, members array<{_MEMBER}>"


def _pieces(tokenizer: str, end_id: int, capacity: int):
    job = uuid.uuid4().hex

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer, job)
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(text_values(batch.column("text")))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row), pieces.append(piece), starts.append(at // 4)
                    lengths.append(len(part) // 4), sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number of each item, and the filled length of each sequence.

    Longest items first, each into the sequence with the least room that
    still takes it; ties go to the one opened last.
    """
    chosen = np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room for exactly r more
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(filled)
            filled.append(0)
        chosen[item] = sequence
        filled[sequence] += length
        room -= length
        if not by_room[room]:
            rooms |= 1 << room
        by_room[room].append(sequence)
    return chosen, np.array(filled, np.int64)


def _pack(capacity: int, slack: int, level: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        first = (level << 56) + (TaskContext.get().partitionId() << 32)
        members = [b.column("members") for b in batches if b.num_rows]
        if not members:
            return
        lists = pa.concat_arrays(members)
        sizes = np.diff(np.asarray(lists.offsets)).astype(np.int64)
        values = lists.flatten()
        ends = np.cumsum(sizes)
        parts = np.asarray(values.field("length")).astype(np.int64)
        total = np.concatenate(([0], np.cumsum(parts)))
        chosen, filled = best_fit(total[ends] - total[ends - sizes], capacity)
        owner = np.repeat(chosen, sizes)
        order = np.argsort(owner, kind="stable")
        owner, parts = owner[order], parts[order]
        begins = np.searchsorted(owner, np.arange(len(filled) + 1))
        before = np.cumsum(parts) - parts
        offsets = before - before[begins[owner]]
        moved = values.take(pa.array(order))
        names = [f.name for f in moved.type]
        fields = [pa.array(offsets) if n == "offset" else moved.field(n) for n in names]
        for at in range(0, len(filled), 5000):  # a batch of sequences at a time
            stop = min(at + 5000, len(filled))
            a, b = int(begins[at]), int(begins[stop])
            packed = pa.ListArray.from_arrays(pa.array((begins[at:stop + 1] - a).astype(np.int32)),
                                              pa.StructArray.from_arrays([f.slice(a, b - a) for f in fields], names))
            yield pa.RecordBatch.from_arrays(
                [pa.array(first + np.arange(at, stop)), pa.array(filled[at:stop]),
                 pa.array(filled[at:stop] >= capacity - slack), packed],
                names=["sequence_id", "length", "done", "members"])
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                   items_per_task: int = 100_000) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; ``tokenizer`` is a
    ``tokenizers`` file every executor can read.  ``end_id`` is appended to
    each document.  Only documents longer than a sequence are cut.  Returns
    one row per piece: ``doc_id, piece, start`` (ids of the document before
    it), ``length, ids_crc32, sequence_id, offset`` (ids of the sequence
    before it).

    A null or empty text is a piece of one token.  Rows that repeat a
    ``doc_id`` are packed each for itself, as are rows without one.
    """
    ship_package(docs.sparkSession)
    pieces = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_pieces(tokenizer, end_id, capacity),
                    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    single = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("bigint").alias("offset"))
    items = keep(pieces.select(F.array(single).cast(f"array<{_MEMBER}>").alias("members")), "pieces")
    packed = None
    count, level = items.count(), 0
    while count:
        tasks = -(-count // items_per_task)
        last = tasks == 1
        bins = keep(items.select("members").repartition(tasks)
                    .mapInArrow(_pack(capacity, 0 if last else capacity // 64, level), _BIN), "sequences")
        left = 0 if last else bins.filter("not done").count()
        final = bins if left == 0 or left > 0.98 * count else bins.filter("done")
        packed = final if packed is None else packed.union(final)
        if final is bins:
            break
        items, count, level = bins.filter("not done"), left, level + 1
    if packed is None:
        packed = docs.sparkSession.createDataFrame([], _BIN)
    return packed.select("sequence_id", F.explode("members").alias("m")).select(
        "m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset")
