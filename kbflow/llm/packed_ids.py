"""Token ids in files, each stored in as few bits as the vocabulary needs.

A file holds blocks of whole documents, then an index, then its length:

    block ...   the ids of some documents, id i in bits [i * width, (i + 1) * width),
                lowest bit first, padded to whole bytes
    index       Arrow IPC stream of one row per document: doc_id, block (byte
                offset of its block), first (its first id within the block),
                n_tokens; the schema's metadata names the width in bits
    length      of the index, 8 bytes, little-endian

As every id takes the same number of bits, any range of ids is found without
reading those before it and unpacked at once with numpy.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbflow.llm.shared import keep
from kbflow.llm.tokens import text_values, worker_tokenizer
from kbflow.llm.words import slices
from kbflow.session import new_run_folder, ship_package

#: Ids gathered before a block is written.
BLOCK_IDS = 1 << 19


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Store unsigned 32-bit ids in ``width`` bits each."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count - 1`` of packed ``data`` as unsigned 32-bit integers."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count, first * width // 8).astype("<u4")
    at = (np.arange(first, first + count, dtype=np.int64)) * width
    padded = np.concatenate((np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)))
    value = np.zeros(count, np.uint64)
    for i in range((width + 14) // 8):
        value |= padded[(at >> 3) + i].astype(np.uint64) << np.uint64(8 * i)
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/", 1)[0] else (fs.LocalFileSystem(), path)


class PackedIds:
    """Random access to the documents of one file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        file.seek(size - 8)
        length = int.from_bytes(file.read(8), "little")
        file.seek(size - 8 - length)
        self.index = pa.ipc.open_stream(file.read(length)).read_all().combine_chunks()
        self.width = int(self.index.schema.metadata[b"width"])
        self._block: tuple[int, bytes] = (-1, b"")
        self._offsets = np.append(np.unique(np.asarray(self.index["block"])), size - 8 - length)

    def __len__(self) -> int:
        return self.index.num_rows

    def document(self, row: int) -> np.ndarray:
        """All ids of the document in row ``row`` of the index."""
        block, first, count = (self.index[c][row].as_py() for c in ("block", "first", "n_tokens"))
        if self._block[0] != block:
            self._file.seek(block)
            stop = int(self._offsets[np.searchsorted(self._offsets, block, "right")])
            self._block = (block, self._file.read(stop - block))
        return unpack_bits(self._block[1], self.width, first, count)


def write_packed(file: BinaryIO, documents: Iterator[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs in order, ids as unsigned 32-bit integers; returns documents and ids written."""
    rows: dict[str, list] = {"doc_id": [], "block": [], "first": [], "n_tokens": []}
    waiting, held, at = [], 0, 0

    def flush() -> int:
        data = pack_bits(np.frombuffer(b"".join(waiting), "<u4"), width)
        file.write(data)
        waiting.clear()
        return len(data)

    for doc_id, ids in documents:
        for name, value in zip(rows, (doc_id, at, held, len(ids) // 4)):
            rows[name].append(value)
        waiting.append(ids)
        held += len(ids) // 4
        if held >= BLOCK_IDS:
            at, held = at + flush(), 0
    flush()
    index = pa.table({n: pa.array(v, pa.int64()) for n, v in rows.items()}).replace_schema_metadata(
        {"width": str(width)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as writer:
        writer.write_table(index)
    data = sink.getvalue().to_pybytes()
    file.write(data + len(data).to_bytes(8, "little"))
    return len(rows["doc_id"]), sum(rows["n_tokens"])


def _write_files(folder: str, tokenizer: str, end_id: int):
    job = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        encoder = worker_tokenizer(tokenizer, job)
        width = max(encoder.vocabulary_size - 1, end_id, 1).bit_length()
        end = np.array([end_id], "<u4").tobytes()

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in slices(batches, "text"):
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                       encoder.encode(text_values(batch.column("text")))):
                    yield doc_id, ids + end

        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        # Every attempt of a task writes its own file; the table of files names the one that counts.
        name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
        with system.open_output_stream(f"{root}/{name}") as file:
            count, ids = write_packed(file, documents(), width)
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{folder}/{name}"], "n_documents": [count],
                                          "n_tokens": [ids]})
    return write


def write_packed_ids(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all documents into packed files, in ascending order of ``doc_id`` over all of them.

    ``docs`` needs ``doc_id`` (bigint) and ``text``.  Returns the table of
    files: ``part`` (their order), ``file, n_documents, n_tokens`` and
    ``start``, the number of ids in the files before.  The default folder is
    a new one in the shared folder of ``spark.checkpoint.dir``.

    A null text holds only the end id.  Rows without a ``doc_id`` come first;
    rows that repeat one follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_run_folder(spark, "packed-ids")
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = keep(ordered.mapInArrow(_write_files(folder, tokenizer, end_id),
                                    "part bigint, file string, n_documents bigint, n_tokens bigint")
                 .filter("n_documents > 0"), "files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            system, path = _file_system(row["file"])
            with system.open_input_file(path) as file:
                packed = PackedIds(file, file.size())
                counts = np.asarray(packed.index["n_tokens"])
                starts = row["start"] + np.cumsum(counts) - counts
                sums = [zlib.crc32(packed.document(i).tobytes()) for i in range(len(packed))]
            yield pa.RecordBatch.from_arrays(
                [packed.index["doc_id"].combine_chunks(), pa.array(starts), pa.array(counts),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_packed_documents(files: DataFrame) -> DataFrame:
    """Read packed files back: ``doc_id, start, n_tokens, ids_crc32`` of every document.

    ``files`` is the table that :func:`write_packed_ids` returns.  One task
    reads one file at a time, block by block.
    """
    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(
        _read_files, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
