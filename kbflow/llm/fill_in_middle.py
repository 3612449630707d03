"""Fill-in-middle training texts: a text cut in three and put in another order.

Texts are cut between code points but kept as UTF-8 bytes.  A sparse index
turns one into the other: it holds only the characters of several bytes, with
their positions and the bytes they take beyond one.  The byte of a cut is its
code point plus the excess of the characters before it, found by binary search;
stretches of ASCII need no entry and plain arithmetic does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kbflow.llm.words import slices, text_bytes
from kbflow.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

_EXCESS = np.zeros(256, np.int64)
_EXCESS[0xC0:0xE0], _EXCESS[0xE0:0xF0], _EXCESS[0xF0:] = 1, 2, 3


class CutIndex:
    """Byte places of code points for consecutive texts in one buffer."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        at = np.flatnonzero(data >= 0xC0)
        self.offsets = offsets
        self.bytes = at
        #: Bytes beyond one of all characters before each entry, and of all.
        self.excess = np.concatenate(([0], np.cumsum(_EXCESS[data[at]])))
        self.points = at - self.excess[:-1]
        self.first = np.searchsorted(at, offsets)

    def length(self, text: int) -> int:
        """Code points of a text."""
        a, b = self.first[text], self.first[text + 1]
        return int(self.offsets[text + 1] - self.offsets[text] - (self.excess[b] - self.excess[a]))

    def byte(self, text: int, point: int) -> int:
        """Bytes of a text before its code point number ``point``."""
        a, b = self.first[text], self.first[text + 1]
        start = self.offsets[text] - self.excess[a]
        return int(point + self.excess[a + np.searchsorted(self.points[a:b], start + point)] - self.excess[a])


def _draws(seed: str, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that only the seed and the id decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def _transform(seed: str, percent: int, suffix_first_percent: int):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            index, raw = CutIndex(data, offsets), data.tobytes()
            lengths, forms, prefixes, middles, texts = [], [], [], [], []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text, n = raw[offsets[i]:offsets[i + 1]], index.length(i)
                one, other, share, order = _draws(seed, doc_id)
                lengths.append(n)
                if not n or share % 100 >= percent or any(m in text for m in _MARKS):
                    forms.append("plain")
                    prefixes.append(None)
                    middles.append(None)
                    texts.append(text.decode())
                    continue
                start, end = sorted((one % (n + 1), other % (n + 1)))
                a, b = index.byte(i, start), index.byte(i, end)
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                p, s, m = _MARKS
                spm = order % 100 < suffix_first_percent
                forms.append("spm" if spm else "psm")
                texts.append((s + suffix + p + prefix + m + middle if spm
                              else p + prefix + s + suffix + m + middle).decode())
                prefixes.append(start)
                middles.append(end - start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), pa.array(texts, pa.string()), pa.array(lengths, pa.int64()),
                 pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())],
                names=["others", "text", "n", "form", "prefix_chars", "middle_chars"])
    return transform


def original_text(text: str, form: str) -> str:
    """The text that :func:`fill_in_middle` made ``text`` from."""
    if form == "plain":
        return text
    head, middle = text.split(MIDDLE, 1)
    if form == "spm":
        suffix, prefix = head[len(SUFFIX):].split(PREFIX, 1)
    else:
        prefix, suffix = head[len(PREFIX):].split(SUFFIX, 1)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, seed: str = "1", percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Reorder about ``percent`` per cent of the texts for fill-in-middle training.

    ``docs`` needs ``doc_id`` (bigint) and ``text``.  Returns its columns, one
    row per input row, with the new ``text`` and ``n`` (code points before),
    ``form``, ``prefix_chars`` and ``middle_chars``, which replace columns of
    these names.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first; ``suffix_first_percent`` of the reordered texts) or ``plain``.  Cuts
    depend on ``seed`` and ``doc_id`` alone, so rows that repeat an id draw the
    same numbers, as do all rows without one.

    Empty texts and texts that contain a marker stay plain; null texts become
    empty.  :func:`original_text` undoes the change.
    """
    ship_package(docs.sparkSession)
    made = ("n", "form", "prefix_chars", "middle_chars")
    columns = [c for c in docs.columns if c not in made]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.struct(*[c for c in columns if c != "text"]).alias("others"))
    schema = (StructType([rows.schema["others"]]).add("text", "string").add("n", "long").add("form", "string")
              .add("prefix_chars", "long").add("middle_chars", "long"))
    return rows.mapInArrow(_transform(seed, percent, suffix_first_percent), schema).select(
        *["text" if c == "text" else f"others.{c}" for c in columns], *made)
