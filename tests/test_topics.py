import collections
import datetime as dt

import pytest

from kbflow.plans import topics
from tests import brute


def _messages(tables, topic="kb-entries"):
    return [r for r in brute.table(tables, "topic_records") if r["topic"] == topic]


def _utc(value):
    if value is None:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_python_parse(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r["partition"], r["offset"]): (r["status"], r["id"])
           for r in topics.topic_entry_validation(spark, tables).collect()}
    want = {}
    for m in _messages(tables):
        e = brute.entry_message(m["value"])
        want[(m["partition"], m["offset"])] = ("ok", e["id"]) if e else ("malformed", None)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_documents_of_valid_messages(spark, request, which):
    tables = request.getfixturevalue(which)
    docs = {(r["partition"], r["offset"]): r for r in topics.topic_search_documents(spark, tables).collect()}
    valid = {(m["partition"], m["offset"]): brute.entry_message(m["value"]) for m in _messages(tables)}
    valid = {k: v for k, v in valid.items() if v}
    assert docs.keys() == valid.keys()
    for k, e in valid.items():
        d = docs[k]
        assert d["no"] == e["id"] and d["ta"] == e.get("title") and d["pa"] == "kb"
        assert d["e5"] == e.get("volumeStart") and d["x0"] == e.get("ownerInstitution")
        assert _utc(d["cd"]) == e.get("createdDate")
        ext = e.get("ext")
        if ext is None:
            assert d["ep"] is None
        else:
            import re
            m = re.search(r"kb\.coll_type=([^\r\n]*)", ext)
            assert d["ep"] == (m.group(1) if m else "")


def _latest_valid(tables):
    latest = {}
    for m in _messages(tables):
        e = brute.entry_message(m["value"])
        if not e:
            continue
        order = (_utc(m["timestamp"]), m["partition"], m["offset"])
        if e["id"] not in latest or latest[e["id"]][0] < order:
            latest[e["id"]] = (order, e)
    return {k: v[1] for k, v in latest.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merge_applies_latest_message(spark, request, which):
    tables = request.getfixturevalue(which)
    merged = {r["id"]: r for r in topics.entry_change_merge(spark, tables).collect()}
    base = {r["id"]: r for r in brute.table(tables, "kb_entries")}
    latest = _latest_valid(tables)
    assert merged.keys() == base.keys() | latest.keys()
    for i, row in merged.items():
        if i in latest:
            e = latest[i]
            assert row["title"] == e.get("title") and row["volume_start"] == e.get("volumeStart")
            assert _utc(row["updated_date"]) == e.get("updatedDate")
        else:
            assert row["title"] == base[i]["title"] and row["volume_start"] == base[i]["volume_start"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_keeps_latest_document_per_id(spark, request, which):
    sf001 = request.getfixturevalue(which)
    contents = {r["no"]: r for r in topics.topic_entries_to_search_index(spark, sf001).collect()}
    latest = _latest_valid(sf001)
    assert contents.keys() == latest.keys()
    for i, e in latest.items():
        assert contents[i]["ta"] == e.get("title") and contents[i]["e6"] == e.get("volumeEnd")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collection_windows(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r["window_start"]: (r["doc_count"], list(r["ids"]))
           for r in topics.collection_window_batches(spark, sf001).collect()}
    want = collections.defaultdict(list)
    for m in _messages(sf001):
        e = brute.entry_message(m["value"])
        if e:
            ts = _utc(m["timestamp"]).replace(microsecond=0)
            want[ts].append(e["id"])
    assert {_utc(k): v for k, v in got.items()} == {k: (len(v), sorted(v)) for k, v in want.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_and_stage_copy_hold_every_value(spark, request, which):
    sf001 = request.getfixturevalue(which)
    values = [m["value"] for m in _messages(sf001) if m["value"] is not None]
    archived = sorted(r["line"] for r in topics.topic_archive_to_files(spark, sf001).collect())
    assert archived == sorted(v.decode("utf-8", "replace") for v in values)
    staged = topics.topic_to_stage_topic(spark, sf001).collect()
    assert all(r["key"] is None for r in staged)
    assert sorted(bytes(r["value"]) for r in staged) == sorted(
        v.decode("utf-8", "replace").encode("utf-8") for v in values)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_topic_word_count(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r["word"]: r["count"] for r in topics.topic_line_word_count(spark, sf001).collect()}
    want = collections.Counter()
    for m in _messages(sf001, "kb-lines"):
        if m["value"] is not None:
            want.update(brute.words(m["value"].decode("utf-8", "replace")))
    assert got == dict(want)


def _reason(value):
    import json
    import re
    if value is None:
        return "null value"
    text = value.decode("utf-8", "replace")
    if text.strip() == "":
        return "empty value"
    try:
        obj = json.loads(text)
    except ValueError:
        return "unreadable json"
    if not isinstance(obj, dict):
        return "unreadable json"
    if obj.get("id") is None:
        return "missing id"
    for k in brute.LONGS & obj.keys():
        v = obj[k]
        if v is not None and not (isinstance(v, int) or (isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v))):
            return "bad long field"
    return "bad date field"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_summary_counts_reasons(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r["partition"], r["reason"]): r["messages"] for r in topics.quarantine_summary(spark, tables).collect()}
    want = collections.Counter()
    for m in _messages(tables):
        if brute.entry_message(m["value"]) is None:
            want[(m["partition"], _reason(m["value"]))] += 1
    assert got == dict(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_audit(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["id"]: (r["changes"], r["retries"], _utc(r["first_change"]), _utc(r["last_change"]))
           for r in topics.entry_change_audit(spark, tables).collect()}
    seen = collections.defaultdict(list)
    for m in _messages(tables):
        e = brute.entry_message(m["value"])
        if e:
            seen[e["id"]].append((m["value"], _utc(m["timestamp"])))
    want = {i: (len(v), len(v) - len({x for x, _ in v}), min(t for _, t in v), max(t for _, t in v))
            for i, v in seen.items()}
    assert got == want


@pytest.mark.parametrize("value, status", [  # messages made up for the test
    ('{"id":"a"}', "ok"), (' {"id":"a"} ', "ok"), ('{"id":5}', "malformed"), ('{"id":true}', "malformed"),
    ('{"id":{"x":1}}', "malformed"), ('{"id":"a"} trailing', "malformed"), ('{"id":"a"}{"id":"b"}', "malformed"),
    ('{"id":"a"}]', "malformed"), ('{"id":"a"}] trailing', "malformed"), ('{"id":"a"}][{"id":"b"}', "malformed"),
    ('{"id":"a"},', "malformed"), ('{"id":"a","title":"]"}', "ok"), ("{'id':'a'}", "malformed"), ('{"id":"a"},{"id":"b"}', "malformed"), ("", "malformed"), ("{}", "malformed"),
])
def test_only_one_object_with_a_string_id_is_valid(spark, value, status):
    from kbflow.operators.messages import parse_entry_messages
    parsed = parse_entry_messages(spark.createDataFrame([(bytearray(value.encode()),)], "value binary"))
    assert parsed.first()["status"] == status


def test_filters_do_not_repeat_the_parse(spark, sf001):
    plan = topics.topic_search_documents(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_folder_topic_offsets_stay_unique(spark, scratch):
    from kbflow.sources.topics import FolderTopic, keyless_utf8
    topic = FolderTopic(f"{scratch}/topic", "t")
    for _ in range(2):
        topic.write(keyless_utf8(spark.createDataFrame([("x",), ("y",)], "value string")))
    assert topic.read(spark).select("partition", "offset").distinct().count() == 4


def test_batches_follow_the_messages_a_folder_topic_holds(spark, scratch):
    from kbflow.sources.topics import FolderTopic, keyless_utf8

    def lines(*values):
        return keyless_utf8(spark.createDataFrame([(v,) for v in values], "value string").coalesce(1))

    FolderTopic(f"{scratch}/topic", "t").write(lines("a", "b"))
    stream = FolderTopic(f"{scratch}/topic", "t")
    stream.write_batch(lines("c", "d"), 0)
    stream.write_batch(lines("e"), 1)
    restarted = FolderTopic(f"{scratch}/topic", "t")
    restarted.write_batch(lines("f"), 2)
    restarted.write(lines("g"))
    restarted.write_batch(lines("h"), 3)
    rows = restarted.read(spark).orderBy("offset").collect()
    assert [r.value.decode() for r in rows] == list("abcdefgh")
    assert len({r.offset for r in rows}) == 8


def test_nested_prefixes_are_covered_once():
    from kbflow.streaming.fetch import covering_prefixes
    assert list(covering_prefixes(["a", "ab", "b", "b1", "c1", "c2"])) == ["a", "b", "c1", "c2"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_relay_totals_match_reference_sql(spark, request, which):
    from tests.oracle import assert_matches
    tables = request.getfixturevalue(which)
    assert_matches(topics.topic_relay_totals(spark, tables), tables, topics.TOPIC_RELAY_TOTALS_SQL)
