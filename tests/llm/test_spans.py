"""Benchmark passages and fill-in-middle texts against plain Python. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from kbflow.llm import queries
from kbflow.llm.contamination import find_contamination
from kbflow.llm.fill_in_middle import fill_in_middle, original_text

SCHEMA = "doc_id bigint, text string, form string, n int, items string"
SIGNS = ["a", "b", " ", "\n", "é", "ß", "漢", "€", "😀", "é", "<", ">", "P"]


def test_texts_are_cut_between_characters_and_restored(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.choice((1, 2, 7, 300)))) for _ in range(150)]
    texts += [None, "", "x<M>y", "<P>", "é", "a" * 200_000 + "é" + "b" * 100_000]
    rows = [(i, t, "old", 1, "kept") for i, t in enumerate(texts)] + [(None, "no id", "old", 1, "kept"), (3, texts[3], "old", 1, "kept")]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["doc_id", "text", "items", "n", "form", "prefix_chars", "middle_chars"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        n = len(text)
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", text, None, None)
        elif h[3] % 100 < 20:
            expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a)
        else:
            expected = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a)
        assert (row.form, row.text, row.prefix_chars, row.middle_chars) == expected
        assert row.n == n and row["items"] == "kept" and original_text(row.text, row.form) == text
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def _contamination(docs, items, window):
    """Every window of every item against every place of every document."""
    wanted = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            wanted.setdefault(tuple(words[i:i + window]), set()).add(item_id)
    for doc_id, text in docs:
        words, hit, names = _words(text), set(), set()
        for run, ids in wanted.items():
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    names |= ids
        yield doc_id, len(words), len(hit), sorted(str(n) for n in names if n is not None)


@pytest.mark.parametrize("window", [10, 4])
def test_passages_match_all_windows(spark, window):
    rng = random.Random(window)
    say = lambda n: " ".join(rng.choice(("the", "of", "añb", "x1", "漢字", "dog", "Cat", "runs")) for _ in range(n))
    items = [(i, say(rng.choice((12, 15, 30)))) for i in range(20)]
    items += [(20, "Seldom seen"), (21, "dog"), (22, "one two, THREE"), (23, None), (24, " -- "), (None, "nameless item"),
              (25, items[0][1]), (0, items[0][1]), (100, items[4][1])]
    docs = [(i, say(rng.choice((0, 3, 60)))) for i in range(30)]
    for i in range(30, 60):
        words = items[i % 20][1].split()
        a = rng.randrange(len(words))
        docs.append((i, f"{say(8)}, {'; '.join(words[a:a + rng.randint(3, 30)]).upper()} - {say(5)}"))
    docs += [(60, None), (61, ""), (62, "seldom SEEN/one-two.three nameless item"), (63, "xdog seldom"), (None, items[1][1]),
             docs[40], docs[40], (31, items[2][1]), (64, "of " * 30_000 + items[3][1])]
    table = spark.createDataFrame([(*d, "old", 1, "old") for d in docs], SCHEMA).repartition(3)
    bench = spark.createDataFrame([(*b, 1) for b in items], "item_id bigint, text string, length int")
    found = find_contamination(table, bench, window).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found], key=key) == sorted(
        _contamination(docs, items, window), key=key)
    assert find_contamination(table, bench.limit(0)).filter("n_hit > 0").count() == 0
    assert find_contamination(table.limit(0), bench).count() == 0


def test_queries_restore_texts_and_find_planted_items(spark, odd):
    texts = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest()
             for r in spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"]).collect()}
    found = queries.document_fill_in_middle(spark, odd).collect()
    assert sum(texts[r.doc_id] == r.restored_sha256 for r in found) >= len(texts)
    assert queries.document_contamination(spark, odd).count() == len(found)
