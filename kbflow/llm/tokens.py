"""Token ids of whole texts, with each distinct word encoded once per Python worker and job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words a worker remembers before it starts over; bounds the cache to about 250 MB.
CACHED_WORDS = 1_500_000

_SIGNS = b".,!?;:*#$%&|"


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file, word by word where that gives the same ids.

    Tokenizers that drop white space never join two words in one token, so a
    text's ids are those of its words in order.  Most words of a corpus
    repeat; looking them up is many times faster than encoding them again.
    Others are applied to whole texts.
    """

    def __init__(self, path: str):
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]

        def splits(text: str, *parts: str) -> bool:
            return self._encode([text])[0] == b"".join(self._encode(list(parts)))

        self._by_word = splits("a  b\n\tc", "a", "b", "c")
        self._ignores_case = splits("AbÉ", "abÉ")
        self._cuts_ends = all(splits(f"ab{end}", "ab", end) for end in (".", ",", "!?", "***"))

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size(with_added_tokens=True)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        for text in texts:
            if not text:
                yield b""
            elif not self._by_word:
                yield self._encode([text])[0]
            else:
                data = text.encode()
                if self._special and any(token in data.lower() for token in self._special):
                    yield self._encode([text])[0]
                else:
                    yield self._encode_words((data.lower() if self._ignores_case else data).split())

    def _encode_words(self, words: list[bytes]) -> bytes:
        known = self._known
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + 2 * len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(words))
            # Words that differ in signs at their end share the ids before them.
            ends = {w: len(w.rstrip(_SIGNS)) for w in new} if self._cuts_ends else {}
            parts = {w: (w[:n], w[n:]) for w, n in ends.items() if 0 < n < len(w) and w[n - 1:n].isalnum()}
            single = {p for pair in parts.values() for p in pair}.union(w for w in new if w not in parts)
            single = [w for w in single if w not in known]
            known.update(zip(single, self._encode([w.decode() for w in single])))
            known.update((w, known[a] + known[b]) for w, (a, b) in parts.items())
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def worker_tokenizer(path: str, job: str) -> WordTokenizer:
    """The tokenizer that the tasks of ``job`` share within this process.

    Spark reuses its Python workers, so a task finds the words that earlier
    tasks of the same job have encoded there.  Another job starts afresh: its
    cost does not depend on what ran before.
    """
    return WordTokenizer(path)


def text_values(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column one at a time."""
    return (value.as_py() for value in column)
