"""Each operator against a plain computation over small tables that the tests build.

All texts are made up for the tests.
"""

import hashlib
import io
import json
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kbflow.llm import packed_ids, queries, repeated_passages
from kbflow.llm.curriculum import mix_documents, plan_mix
from kbflow.llm.embedding_duplicates import near_duplicate_vectors
from kbflow.llm.languages import detect_languages, fit_languages
from kbflow.llm.near_duplicates import near_duplicates
from kbflow.llm.packing import pack_documents
from kbflow.llm.repeated_passages import COVERS, remove_repeated_passages
from kbflow.llm.tokens import WordTokenizer
from kbflow.llm.tool_calls import link_tool_calls
from kbflow.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, _row string, places int"
WORDS = [a + b for a in "ba do ki lu me no pa ri".split() for b in "ta se vi zo mu ne lo ra".split()]


def _documents() -> list[tuple]:
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, base = say(60), say(200).split()
    rows = [(i, say(rng.choice((0, 1, 4, 80, 150))), "en", f"s{i % 4}") for i in range(40)]
    rows += [(40 + i, f"{say(30)}\n{passage}\t{say(20)}", "fr", "s0") for i in range(8)]
    for i in range(12):  # copies with some words changed
        words = base.copy()
        for _ in range(i // 2):
            words[rng.randrange(200)] = "Other"
        rows.append((60 + i, " ".join(words), "en", None))
    rows += [(80, None, None, "s1"), (81, "", "en", "s1"), (82, " \n ", None, None), (83, "é 漢字 ñ", "fr", "s2"),
             (84, say(6000), "en", "s3"), (85, "x" * 50_000, "en", "s3"), (None, say(90), "en", "s3")]
    rows += [rows[5], rows[5], (86, "a # b\n<x> 5%\na # b\n\n \na # b", "en", "s3")]
    return [(*row, "extra", 1) for row in rows]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(documents, nothing):
    def shingles(text):
        words = [w.lower() for w in _words(text)]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {row[0]: shingles(row[1]) for row in _documents() if row[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_duplicates(documents).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.component_id, row.n_shingles) == (group[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates(nothing).count() == 0


def test_texts_under_one_id_share_a_component(spark):
    a, b = " ".join(WORDS[:30]), " ".join(WORDS[30:60])
    table = spark.createDataFrame([(1, a), (5, a), (5, b), (9, b), (9, ""), (7, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(table).collect()) == [
        (1, 1), (5, 1), (5, 1), (7, 7), (9, 1), (9, 1)]


def test_covers_hold_all_differences():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 3])
def test_repeated_passages_match_all_windows(documents, nothing, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    first = {}
    rows = _documents()
    for row in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = _words(row[1])
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), row[0])
    found = remove_repeated_passages(documents)
    assert found.columns == [*documents.columns, "n_words", "n_removed"]
    texts = {row[0]: row[1] for row in rows}
    removed = 0
    for row in found.collect():
        words = _words(texts[row.doc_id])
        cut = np.zeros(len(words), bool)
        for i in range(len(words) - 49):
            if row.doc_id is not None and first[tuple(words[i:i + 50])] < row.doc_id:
                cut[i:i + 50] = True
        assert _words(row.text) == [w for w, c in zip(words, cut) if not c]
        assert (row.n_words, row.n_removed) == (len(words), cut.sum())
        if not cut.any():
            assert row.text == texts[row.doc_id]
        removed += cut.sum()
    assert removed > 400
    assert remove_repeated_passages(nothing).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    remove_repeated_passages(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"))
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000


def test_mix_fills_sources_with_a_very_long_document(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["ba"] * (1500 if i < 12 else rng.randint(5, 40))), f"s{i % 12:02}") for i in range(1800)]
    plan = plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"),
                    queries.SOURCE_SCHEDULES).collect()
    for source in range(12):
        own = [r for r in plan if r.doc_id % 12 == source]
        missing = own[0].target - sum(r.taken for r in own)
        rounds = int(own[0].target / own[0].source_size + 1e-9)
        assert missing > -1e-6 and all(r.size > missing for r in own if r.copies == rounds)
        last = [r.positions[-1] for r in own if r.copies > rounds]
        assert len(set(last)) == len(last)  # what fills a source is spread over training


def test_mix_meets_targets(documents, nothing):
    plan = plan_mix(documents, queries.SOURCE_SCHEDULES).collect()
    assert len(plan) == documents.count()
    texts = {row[0]: row[1] for row in _documents()}
    for row in plan:
        assert row.size == len(_words(texts[row.doc_id]))
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert len(row.positions) == row.copies and list(row.positions) == sorted(row.positions)
        assert all(0 <= p <= 1 for p in row.positions)
    total = sum(row.size for row in plan)
    assert sum({row.source_size: row.target for row in plan}.values()) == pytest.approx(total)
    again = plan_mix(documents.repartition(5), queries.SOURCE_SCHEDULES).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    mixed = mix_documents(documents, queries.SOURCE_SCHEDULES)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(
        {i: n for i, n in Counter(r.doc_id for r in plan for _ in range(r.copies)).items()})
    assert plan_mix(nothing, queries.SOURCE_SCHEDULES).count() == 0


def test_word_cache_gives_the_same_ids():
    tokenizer = WordTokenizer(queries.tokenizer_file())
    texts = [row[1] for row in _documents()] + [
        "It's A'LL ÉCOLE. don't...", "áb ́c", "x<|endoftext|>y", "<|ENDOFTEXT|>", "İstanbul ΑΣ. 12,5% ab..,c!"]
    assert list(tokenizer.encode(texts)) == tokenizer._encode([t or "" for t in texts])


def test_packing_is_whole_and_tight(documents, nothing):
    tokenizer = WordTokenizer(queries.tokenizer_file())
    packed = pack_documents(documents, queries.tokenizer_file(), capacity=128, items_per_task=30).collect()
    expected = Counter()
    for row, ids in zip(_documents(), tokenizer.encode(r[1] for r in _documents())):
        ids += bytes(4)
        for piece, at in enumerate(range(0, len(ids), 512)):
            expected[(row[0], piece, zlib.crc32(ids[at:at + 512]))] += 1
    assert Counter((r.doc_id, r.piece, r.ids_crc32) for r in packed) == expected
    sequences = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 128
    assert len(sequences) <= 1.03 * sum(sequences.values()) / 128 + 1
    assert pack_documents(nothing, queries.tokenizer_file()).count() == 0


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 25, 32])
def test_bit_packing_round_trip(width):
    rng = np.random.default_rng(width)
    parts = [rng.integers(0, 2**width, n, dtype=np.uint64).astype("<u4") for n in (0, 1, 5, 1000)]
    file = io.BytesIO()
    packed_ids.write_packed(file, ((i, p.tobytes()) for i, p in enumerate(parts)), width)
    packed = packed_ids.PackedIds(file, len(file.getvalue()))
    for i in (3, 1, 0, 2):
        assert (packed.document(i) == parts[i]).all()


def test_packed_files_follow_doc_id(documents, nothing):
    files = packed_ids.write_packed_ids(documents, queries.tokenizer_file(), end_id=2)
    found = sorted(packed_ids.read_packed_documents(files).collect(), key=lambda r: r.start)
    rows = sorted(_documents(), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, source, ids in zip(found, rows, WordTokenizer(queries.tokenizer_file()).encode(r[1] for r in rows)):
        ids += (2).to_bytes(4, "little")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (source[0], start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(found) == len(rows)
    assert packed_ids.read_packed_documents(packed_ids.write_packed_ids(nothing, queries.tokenizer_file(), 2)).count() == 0


def test_languages(spark, nothing):
    rng = random.Random(2)
    parts = {"aa": "the and ing tion wh", "bb": "der ung sch ein ich", "cc": "que ción el los ñar"}
    rows = [(i, " ".join(rng.choice(parts[lang].split()) + rng.choice(parts[lang].split()) for _ in range(40)), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = fit_languages(table.filter("doc_id < 60"))
    found = detect_languages(table, filters).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "q")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in detect_languages(odd, filters).collect()} == {1: "und", 2: "und", 3: "aa"}
    assert detect_languages(odd, fit_languages(nothing)).filter("lang_pred != 'und'").count() == 0


def test_many_languages(spark):
    """70 made-up languages, more than one integer of a slot has bits for."""
    rng = random.Random(4)
    parts = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(6)] for _ in range(70)]
    rows = [(i, " ".join(rng.choice(parts[i % 70]) + rng.choice(parts[i % 70]) for _ in range(60)), f"l{i % 70}")
            for i in range(280)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = detect_languages(table, fit_languages(table.filter("doc_id < 210"))).collect()
    assert len(found) == 280 and all(r.lang_pred == rows[r.doc_id][2] for r in found)


def test_toxicity_generalises_to_spaced_out_insults(spark):
    rng = random.Random(3)
    insults = ["grumblor", "snorfwit", "blatherkin"]  # invented insults
    rows = []
    for i in range(600):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    tests = ["bata dose grumblor", "bata dose gr-umblor", "BATA snorf.wit dose", "bata dose kivi", "", None]
    scores = {r.doc_id: r.score for r in score_toxicity(
        spark.createDataFrame(list(enumerate(tests)), "doc_id bigint, text string"), model).collect()}
    assert min(scores[0], scores[1], scores[2]) > 0.5 > max(scores[3], scores[4], scores[5])


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    group = base[0] + 0.12 * rng.standard_normal((150, 16))
    rows = [(int(i), v.tolist()) for i, v in enumerate(np.vstack((base, group)))]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]
    bad = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] * 16)]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.array([i for i, _ in rows])
    for _ in rows:
        label = np.where(linked, label[None, :], 10**9).min(axis=1)
    expected = {i: (int(n) - 1, int(c)) for (i, _), n, c in zip(rows, linked.sum(axis=1), label)}
    expected |= {i: (0, i) for i, _ in bad}
    table = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_match_all_pairs_with_small_windows(spark):
    """Isolated pairs and chains among many vectors, where one comparison sees few of them."""
    rng = np.random.default_rng(8)
    base = rng.standard_normal((900, 12))
    twins = base[:200] + 0.2 * rng.standard_normal((200, 12))
    matrix = np.vstack((base, twins, base[0] + 0.15 * rng.standard_normal((60, 12))))
    order = rng.permutation(len(matrix))
    rows = [(int(i), matrix[k].tolist()) for i, k in enumerate(order)]
    unit = matrix[order] / np.linalg.norm(matrix[order], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert 250 < linked.sum() - len(rows) and (linked.sum(axis=1) == 2).sum() > 150
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.where(linked, label[None, :], 10**9).min(axis=1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), window=24).collect()}
    assert found == {i: (int(n) - 1, int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), label))}


def test_vectors_under_one_id_share_a_component(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    table = spark.createDataFrame([(1, a), (5, a), (5, b), (9, b), (7, [0.0, 0.0, 1.0])], "vec_id bigint, embedding array<double>")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect())
    assert found == [(1, 1, 1), (5, 1, 1), (5, 1, 1), (7, 0, 7), (9, 1, 1)]


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', None), (1, 2, "b", "add", '{"x": "1"}', ["a"]),
        (1, 3, "c", "add", "{broken", ["b", "a"]), (1, 4, "d", "paint", "{}", ["e"]), (1, 5, "e", "add", None, ["d"]),
        (2, 1, "a", "add", '{"x": 1.5, "y": 1, "z": 0}', ["zzz"]), (2, 9, "a", "add", "{}", None)],
        "conv_id bigint, turn int, call_id string, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 3, "q", "lost")],
                                    "conv_id bigint, turn int, call_id string, content string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)],
                                  "tool string, parameter string, type string, required boolean")
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: r.level for k, r in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (1, "q"): None, (2, "a"): 0}
    assert found[1, "a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert found[1, "a"].problems == [] and found[1, "a"].status == "linked"
    assert found[1, "b"].problems == ["missing parameter y", "wrong type of x"]
    assert found[1, "c"].problems == ["arguments are no JSON object"] == found[1, "e"].problems
    assert found[1, "d"].problems == ["unknown tool"] and found[1, "q"].status == "no call"
    assert found[2, "a"].problems == ["unknown parameter z", "wrong type of x"] and found[2, "a"].n_calls == 2
    assert all(json.loads(r.json) for r in found.values())


def test_queries_cover_the_whole_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    found = queries.document_repeated_passages(spark, odd)
    assert found.count() == table.count()
    untouched = found.filter("n_removed = 0").join(table.dropDuplicates(["doc_id"]), "doc_id").limit(20).collect()
    for row in untouched:
        assert row.kept_sha256 == hashlib.sha256(b" ".join(_words(row.text))).hexdigest()
