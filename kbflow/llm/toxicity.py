"""Toxicity scores from a support vector machine over character subsequences.

Two words are alike if they share subsequences of four characters, each at
most one other character apart, where every gap costs; so an insult still
matches with characters inserted or left out.  A word is described by this
kernel's values against some landmark words (the Nyström method), and a
linear support vector machine separates words that mark toxic texts from all
others.  As the kernel is a sum over subsequences, landmarks, whitening and
weights fold into one table with a weight per subsequence, which scores a
whole corpus with a few lookups per character.  A text is as toxic as its
worst words.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.llm.shared import keep
from kbflow.llm.words import slices, text_bytes
from kbflow.session import ship_package

LENGTH, DECAY = 4, 0.6
_STEPS = list(itertools.product((1, 2), repeat=LENGTH - 1))

# 32 symbols: letters, start of a word, digits, other signs, and two for bytes of other letters.
_SYMBOLS = np.full(256, 29, np.int32)
_SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[48:58] = 28
_SYMBOLS[128:192] = 30 + np.arange(64) % 2
_SYMBOLS[[9, 10, 11, 12, 13, 32]] = 27


def _subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Codes of subsequences, the positions they start at, and their kernel weight, per pattern of gaps."""
    symbols = _SYMBOLS[data]
    word = np.cumsum(symbols == 27)
    for steps in _STEPS:
        span = sum(steps)
        n = len(data) - span
        if n <= 0:
            continue
        code, at = symbols[:n].copy(), 0
        for step in steps:
            at += step
            code <<= 5
            code |= symbols[at:at + n]
        inside = np.flatnonzero(word[:n] == word[span:])
        yield code[inside], inside, DECAY ** (span - LENGTH + 1)


def _norm(lengths: np.ndarray) -> np.ndarray:
    """Scale that keeps long words from matching everything."""
    return np.sqrt(np.maximum(lengths, 1))


@dataclass
class ToxicityModel:
    """``weights`` per subsequence code; a text's logit is ``slope * worst + more * others + shift``."""

    weights: np.ndarray
    bias: float
    logit: np.ndarray


def _join_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as bytes, each after a space, without lead bytes, and the number of each byte's word."""
    data = np.frombuffer(b"".join(b" " + w.encode() for w in words), np.uint8)
    data = data[data < 0xC0]
    return data, np.cumsum(data == 32) - 1


def _kernel(words: list[str], codes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark; ``landmarks`` has their values per sorted code."""
    result = np.zeros((len(words), landmarks.shape[1]))
    for first in range(0, len(words), 2000):
        data, word = _join_words(words[first:first + 2000])
        part = result[first:first + 2000]
        for code, at, weight in _subsequences(data):
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            hit = codes[place] == code
            np.add.at(part, word[at[hit]], weight * landmarks[place[hit]])
        part /= _norm(np.bincount(word, minlength=len(part)))[:, None]
    return result


def _landmark_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, word = _join_words(words)
    parts = [(code, word[at], np.full(len(code), weight)) for code, at, weight in _subsequences(data)]
    code, owner, weight = (np.concatenate(x) for x in zip(*parts))
    codes, place = np.unique(code, return_inverse=True)
    table = np.zeros((len(codes), len(words)))
    np.add.at(table, (place, owner), weight)
    return codes, table / _norm(np.bincount(word, minlength=len(words)))


def _fit_linear(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the squared hinge loss with Newton steps; the last weight is the bias."""
    x = np.hstack((x, np.ones((len(x), 1))))
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        short = np.maximum(0, 1 - y * (x @ w))
        active = short > 0
        a, s = x[active], importance[active]
        step = np.linalg.solve(ridge + a.T @ (a * s[:, None]), ridge @ w - a.T @ (s * y[active] * short[active]))
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _word_scores(data: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Margin of each word of a text that starts with a space, and the position where the word starts."""
    word = np.cumsum(_SYMBOLS[data] == 27) - 1
    total = np.zeros(int(word[-1]) + 1)
    for code, at, weight in _subsequences(data):
        total += weight * np.bincount(word[at], model.weights[code], len(total))
    lengths = np.bincount(word)
    return total / _norm(lengths) + model.bias, np.cumsum(lengths) - lengths


def _features(model: Broadcast, columns: list[str]):
    """Margins per text: the worst word's, and the summed excess of all words over -1."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            data = np.insert(data, offsets[:-1], 32)
            owner = np.insert(owner, offsets[:-1], np.arange(batch.num_rows))
            whole = data < 0xC0
            data, owner = data[whole], owner[whole]
            margins, starts = _word_scores(data, model.value)
            first = np.searchsorted(owner[starts], np.arange(batch.num_rows))
            worst = np.maximum.reduceat(margins, first)
            excess = np.add.reduceat(np.clip(margins + 0.5, 0, 2), first)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(worst), pa.array(np.log1p(excess))],
                names=[*columns, "worst", "excess"])
    return measure


def fit_toxicity(labelled: DataFrame, max_texts: int = 20_000, landmarks: int = 300,
                 rounds: int = 3) -> ToxicityModel | None:
    """Learn from ``labelled`` (``doc_id, text, toxic``), at most about ``max_texts`` of its rows.

    The rows are chosen by a hash of their id.  Words seen in too many toxic
    texts to be chance, and in hardly any other, are the positive examples;
    negative ones are common words of other texts, joined in each round by
    those that the last round took for insults.  Returns None if the labels do
    not tell two classes apart.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.filter("toxic is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    part = min(1.0, max_texts / max(1, labelled.count()))
    texts = keep(labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)), "labelled")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}\p{M}]*[ \t-\r]+[^\p{L}\p{N}\p{M}]*"))
    table = keep(texts.select(F.explode(words).alias("word"), "toxic").filter("length(word) between 2 and 40")
                 .groupBy("word").agg(F.sum(F.col("toxic").cast("int")).alias("toxic"),
                                      F.sum(1 - F.col("toxic").cast("int")).alias("clean")), "words")
    share = texts.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not share or share == 1:
        return None
    rare = max(3, math.ceil(math.log(max(2, table.count())) / -math.log(share)))
    found = (table.filter((F.col("toxic") >= rare) & (F.col("clean") <= 0.05 * F.col("toxic")))
             .orderBy(F.desc("toxic"), "word").limit(4000).collect())
    marks, seen_in = [r["word"] for r in found], np.array([r["toxic"] for r in found], float)
    if not marks:
        return None
    others = table.filter("clean > toxic")
    clean = [r["word"] for r in others.orderBy(F.desc("clean"), "word").limit(4000).collect()]
    clean += [r["word"] for r in others.orderBy(F.xxhash64("word")).limit(8000).collect()]

    model = None
    for _ in range(rounds):
        chosen = marks[:: max(1, len(marks) // (landmarks // 2))] + clean[-1:: -max(1, len(clean) // (landmarks // 2))]
        codes, values = _landmark_table(chosen)
        gram = values.T @ values
        size, turn = np.linalg.eigh(gram)
        strong = size > 1e-6 * size.max()
        whiten = turn[:, strong] / np.sqrt(size[strong])
        examples = marks + clean
        y = np.where(np.arange(len(examples)) < len(marks), 1.0, -1.0)
        importance = np.concatenate((seen_in / seen_in.sum(), np.full(len(clean), 1 / len(clean)))) * len(y) / 2
        w = _fit_linear(_kernel(examples, codes, values) @ whiten, y, importance, penalty=1.0)
        weights = np.zeros(32 ** LENGTH, np.float32)
        weights[codes] = values @ (whiten @ w[:-1])
        model = ToxicityModel(weights, float(w[-1]), np.zeros(3))
        wrong = (others.select("word", F.col("word").alias("text"))
                 .mapInArrow(_features(spark.sparkContext.broadcast(model), ["word"]),
                             "word string, worst double, excess double")
                 .filter("worst > -0.9").orderBy(F.desc("worst"), "word").limit(4000).collect())
        known = set(clean)
        clean += [r["word"] for r in wrong if r["word"] not in known]

    seen = texts.select("toxic", "text").mapInArrow(
        _features(spark.sparkContext.broadcast(model), ["toxic"]), "toxic int, worst double, excess double").toArrow()
    x = np.column_stack([seen["worst"], seen["excess"], np.ones(seen.num_rows)])
    y = np.asarray(seen["toxic"].combine_chunks()).astype(float)
    logit = np.zeros(3)
    for _ in range(50):  # logistic regression, lightly shrunk
        p = 1 / (1 + np.exp(-np.clip(x @ logit, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * logit
        logit -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    model.logit = logit
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Probability that each text is toxic: ``doc_id, score``.

    Null texts count as empty; empty texts get the score of a text without
    suspicious words.  Without a model every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    spark = docs.sparkSession
    ship_package(spark)
    a, b, c = (float(v) for v in model.logit)
    return (docs.mapInArrow(_features(spark.sparkContext.broadcast(model), ["doc_id"]),
                            "doc_id bigint, worst double, excess double")
            .select("doc_id", (1 / (1 + F.exp(-(F.col("worst") * a + F.col("excess") * b + c)))).alias("score")))
