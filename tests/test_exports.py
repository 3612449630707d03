import json

import pytest

from kbflow.plans import exports, text
from tests import brute


def _expected(tables):
    return {r["id"]: brute.entry_json_object(r) for r in brute.table(tables, "kb_entries")}


@pytest.mark.parametrize("job", [exports.entry_snapshot_to_json_files,
                                 exports.entry_append_to_rolling_files,
                                 exports.prefix_sharded_entries_to_files])
def test_json_files_hold_every_entry(spark, odd, job):
    rows = job(spark, odd).collect()
    want = _expected(odd)
    got = {}
    for r in rows:
        obj = json.loads(r["json"])
        assert obj["id"] == r["id"]
        assert r["id"] not in got
        got[r["id"]] = obj
    assert got == want


@pytest.mark.parametrize("job", [exports.entry_table_to_topic, exports.prefix_sharded_entries_to_topic])
def test_topic_holds_every_entry(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert all(r["key"] is None for r in rows)
    got = [json.loads(bytes(r["value"]).decode("utf-8")) for r in rows]
    assert sorted(got, key=lambda o: o["id"]) == sorted(_expected(sf001).values(), key=lambda o: o["id"])


def test_index_requests_are_bounded(spark, sf001):
    rows = exports.index_request_batches(spark, sf001, batch_size=300).collect()
    assert rows and all(0 < r["doc_count"] <= 300 for r in rows)
    assert sum(r["doc_count"] for r in rows) == len(brute.table(sf001, "kb_entries"))


def test_new_files_publish_every_line(spark, sf001):
    rows = text.new_files_to_topic(spark, sf001).collect()
    assert all(r["key"] is None for r in rows)
    want = sorted(r["value"].encode("utf-8") for r in brute.table(sf001, "text_lines"))
    assert sorted(bytes(r["value"]) for r in rows) == want


def test_word_count_refuses_existing_folder(spark, scratch):
    from kbflow.operators.words import key_value_lines
    from kbflow.sinks.files import write_lines
    pairs = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count bigint")
    write_lines(key_value_lines(pairs), f"{scratch}/out", mode="errorifexists")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect()) == ["a : 2", "b : 1"]
    with pytest.raises(Exception):
        write_lines(key_value_lines(pairs), f"{scratch}/out", mode="errorifexists")


def test_empty_query_result_writes_an_empty_folder(spark, scratch):
    from kbflow.functions.records import named_fields_json
    from kbflow.operators.exports import export_json_lines
    rows = spark.createDataFrame([], "row_id bigint, text_val string")
    assert export_json_lines(named_fields_json(rows, " id , label "), f"{scratch}/out") == 0
    assert spark.read.text(f"{scratch}/out").count() == 0


def test_named_fields_keep_trailing_spaces_and_omit_nulls(spark):
    from kbflow.functions.records import named_fields_json
    # Made-up rows: a label with trailing spaces and a NULL label.
    rows = spark.createDataFrame([(1, "a  "), (2, None)], "row_id bigint, text_val string")
    got = sorted(json.loads(r["json"])["id"] for r in named_fields_json(rows, " id , label ").collect())
    objs = {json.loads(r["json"])["id"]: json.loads(r["json"]) for r in named_fields_json(rows, "id,label").collect()}
    assert got == [1, 2] and objs == {1: {"id": 1, "label": "a  "}, 2: {"id": 2}}


def test_title_lists_are_one_file_each(spark, odd, scratch):
    from collections import defaultdict
    from pathlib import Path

    from kbflow.operators.title_lists import KBART_FIELDS, read_title_lists, title_list_lines, write_title_lists
    entries = spark.read.parquet(f"{odd}/kb_entries.parquet")
    # Made-up collections: one without a name, and a large one with line breaks in its titles.
    more = entries.limit(1).crossJoin(spark.range(3000).withColumnRenamed("id", "n")).selectExpr(
        *[c for c in entries.columns if c not in ("id", "title", "collection_uid")], "concat('x', n) AS id",
        "concat('a\\tb\\n', n % 50) AS title", "if(n = 7, '', 'a/b=c %') AS collection_uid")
    write_title_lists(title_list_lines(entries), f"{scratch}/lists")
    lines = title_list_lines(entries.unionByName(more))
    write_title_lists(lines, f"{scratch}/lists")
    want = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: (r["collection_uid"], r["line_no"])):
        want[r["collection_uid"]].append("\t".join(r[n] for n in KBART_FIELDS))
    files = [f.read_bytes().decode().split("\n") for f in Path(f"{scratch}/lists").glob("*/*.txt")]
    header = "\t".join(KBART_FIELDS)
    assert sorted(files) == sorted([header, *own, ""] for own in want.values())
    assert len(want["a/b=c %"]) == 2999 and want[""][0].startswith("a b 7\t")
    back = read_title_lists(spark, f"{scratch}/lists")
    assert sorted(back.collect()) == sorted(lines.select(back.columns).collect())
