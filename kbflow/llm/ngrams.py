"""Byte n-grams of whole texts, packed into integers and counted with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kbflow.llm.words import mix, slices, text_bytes

ORDER = 5
#: Bits of a hash slot.  They bound a table of n-grams at 2**24 slots, whatever the corpus.
SLOT_BITS = 24

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def language_code(lang: Column) -> Column:
    """23 bits that stand for a language in n-gram keys; null has its own."""
    return F.coalesce(F.crc32(lang) % (1 << 23), F.lit(0)).cast("bigint")


def packed_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of all texts, under the language ``code`` if there is one, and the row of each one's text."""
    data, offsets = text_bytes(batch.column("text"))
    if len(data) < ORDER:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    folded = _FOLD[data].astype(np.uint64)
    count = len(data) - ORDER + 1
    keys = folded[:count].copy()
    for i in range(1, ORDER):
        keys <<= np.uint64(8)
        keys |= folded[i:count + i]
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    inside = row[:count] == row[ORDER - 1:]
    keys, row = keys[inside], row[:count][inside]
    if "code" in batch.schema.names:
        keys |= np.asarray(batch.column("code")).astype(np.uint64)[row] << np.uint64(8 * ORDER)
    return keys, row


def hash_slots(keys: np.ndarray) -> np.ndarray:
    """The hash slot of each n-gram, below ``2 ** SLOT_BITS``."""
    return (mix(keys) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of a task's texts with their counts, merged while they are few."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(hash_slots(keys)), pa.array(counts)],
                                          names=["ngram", "slot", "count"])

    for batch in slices(batches, "text"):
        found, times = np.unique(packed_ngrams(batch)[0], return_counts=True)
        merged, place = np.unique(np.concatenate((keys, found)), return_inverse=True)
        counts = np.bincount(place, np.concatenate((counts, times)), len(merged)).astype(np.int64)
        keys = merged
        if len(keys) > 2_000_000:
            yield result()
            keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    yield result()
