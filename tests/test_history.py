"""Version histories against a plain replay of all messages."""

import collections
import datetime
import json

import pytest
from pyspark.sql import functions as F

from kbflow.operators.history import version_history
from kbflow.operators.messages import parse_entry_messages
from kbflow.plans import topics
from kbflow.schemas import ENTRY_COLUMNS, camel_case
from tests import brute
from tests.test_topics import _messages, _utc


def _replay(base, messages):
    """Versions of every entry, one message at a time."""
    versions = collections.defaultdict(list)
    for row in base:
        versions[row["id"]].append([tuple(_utc(row[n]) if t == "timestamp" else row[n] for n, t in ENTRY_COLUMNS), None, None])
    current = {i: v[0] for i, v in versions.items()}
    for m in sorted(messages, key=lambda m: (_utc(m["timestamp"]), m["partition"], m["offset"])):
        at = _utc(m["timestamp"])
        if m["value"] is None and m["key"] is not None:
            gone = current.pop(m["key"].decode("utf-8", "replace"), None)
            if gone:
                gone[2] = at
        entry = brute.entry_message(m["value"])
        if not entry:
            continue
        row = tuple(entry.get(camel_case(n)) for n, _ in ENTRY_COLUMNS)
        now = current.get(entry["id"])
        if now and now[0] == row:
            continue
        if now:
            now[2] = at
        current[entry["id"]] = [row, at, None]
        versions[entry["id"]].append(current[entry["id"]])
    return {(i, k + 1): tuple(v) for i, own in versions.items() for k, v in enumerate(own)}


def _found(history):
    names = [n for n, _ in ENTRY_COLUMNS]
    return {(r["id"], r["version_no"]): (tuple(_utc(r[n]) if t == "timestamp" else r[n] for n, t in ENTRY_COLUMNS),
                                         _utc(r["valid_from"]), _utc(r["valid_to"]))
            for r in history.select(*names, "version_no", "valid_from", "valid_to").collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_a_replay(spark, request, which):
    tables = request.getfixturevalue(which)
    history = topics.entry_version_history(spark, tables)
    expected = _replay(brute.table(tables, "kb_entries"), _messages(tables))
    assert history.count() == len(expected) and _found(history) == expected
    merged = topics.entry_change_merge(spark, tables).select("id").collect()
    assert {r["id"] for r in history.where("valid_to IS NULL").collect()} <= {r["id"] for r in merged}


def test_entry_that_changes_all_the_time(spark):
    """One entry with most messages, over many partitions: changes, repeats and deletions, made up for the test."""
    rows = []
    for i in range(400):
        title = None if i % 50 == 49 else f"title {i // 3}"
        value = None if title is None else bytearray(json.dumps({"id": "hot", "title": title}).encode())
        rows.append(("kb-entries", i % 3, i, bytearray(b"hot"), value, i // 2))
    rows += [("kb-entries", 0, 1000 + i, bytearray(f"cold{i}".encode()), None, i) for i in range(3)]
    messages = (spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, s bigint")
                .withColumn("timestamp", F.timestamp_seconds("s")).drop("s"))
    base = spark.createDataFrame([("cold1", "kept"), ("still", "kept")], "id string, title string").select(
        *[F.col(n) if n in ("id", "title") else F.lit(None).cast(t).alias(n) for n, t in ENTRY_COLUMNS])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small range partitions apart
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        parsed = parse_entry_messages(messages)
        history = version_history(base, parsed)
        assert _found(history) == _replay([r.asDict() for r in base.collect()], [r.asDict() for r in messages.collect()])
        assert _found(version_history(base, parsed.limit(0))).keys() == {("cold1", 1), ("still", 1)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_digest_compares_the_catalogue_day_by_day(spark, request, which):
    tables = request.getfixturevalue(which)
    holders = collections.defaultdict(set)
    for r in brute.table(tables, "holdings"):
        if r["institution_id"] is not None and r["entry_id"] is not None:
            holders[r["entry_id"]].add(int(r["institution_id"]))
    versions = collections.defaultdict(list)
    for (entry, _), version in sorted(_replay(brute.table(tables, "kb_entries"), _messages(tables)).items()):
        versions[entry].append(version)
    want = {}
    for entry, own in versions.items():
        at = lambda moment: next((row for row, start, end in own if (start is None or start < moment)
                                  and (end is None or end >= moment)), None)
        for day in {t.date() for _, *times in own for t in times if t}:
            midnight = _utc(datetime.datetime.combine(day, datetime.time(), datetime.timezone.utc))
            old, new = at(midnight), at(midnight + datetime.timedelta(days=1))
            if old != new:
                change = "added" if old is None else "removed" if new is None else "changed"
                names = sorted(n for (n, _), a, b in zip(ENTRY_COLUMNS, old, new) if a != b) if old and new else []
                want |= {(i, day, entry): (change, names) for i in holders[entry]}
    rows = topics.holder_change_digest(spark, tables).collect()
    got = {(r["institution_id"], r["day"], r["entry_id"]): (r["change"], r["changed_columns"]) for r in rows}
    assert want and len(rows) == len(want) and got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rebuilt_index_holds_the_current_catalogue(spark, request, which):
    from kbflow.operators.holdings import with_recomputed_holdings
    from kbflow.operators.records import search_documents
    from tests.oracle import spark_rows
    tables = request.getfixturevalue(which)
    live = topics.search_index_rebuild(spark, tables)
    current = topics.entry_version_history(spark, tables).where("valid_to IS NULL").drop("version_no", "valid_from", "valid_to")
    holdings = spark.read.parquet(f"{tables}/holdings.parquet")
    assert spark_rows(live) == spark_rows(search_documents(with_recomputed_holdings(current, holdings)))


def test_incomplete_collection_does_not_go_live(spark, scratch):
    from kbflow.sinks.collections import FolderCollections, rebuild_collection
    live = FolderCollections(spark, f"{scratch}/live")
    docs = spark.createDataFrame([("a",), ("b",)], "no string")
    assert rebuild_collection(docs, live) == 2 and live.documents({"folder": f"{scratch}/live"}) == 2

    class Losing(FolderCollections):
        def documents(self, options):
            return super().documents(options) - 1  # made-up loss of a document

    with pytest.raises(RuntimeError, match="holds 2 of 3"):
        rebuild_collection(docs.union(spark.createDataFrame([("c",)], "no string")), Losing(spark, live.path))
    assert live.documents({"folder": f"{scratch}/live"}) == 2
    assert rebuild_collection(docs.limit(1), live) == 1 and live.documents({"folder": f"{scratch}/live"}) == 1


def test_solr_collections_switch_an_alias(monkeypatch):
    import io

    from kbflow.sinks import collections as sink
    asked = []

    def answer(url, timeout):  # stands in for a server
        asked.append(url)
        return io.BytesIO(b'{"response": {"numFound": 7}}')

    monkeypatch.setattr(sink.urllib.request, "urlopen", answer)
    solr = sink.SolrCollections("http://index.example/solr/", "kb", numShards="2")
    options = solr.create()
    name = options["url"].rpartition("/")[2]
    assert solr.documents(options) == 7
    solr.make_live(options)
    assert f"action=CREATE&name={name}&numShards=2" in asked[0]
    assert f"action=CREATEALIAS&name=kb&collections={name}" in asked[-1]
