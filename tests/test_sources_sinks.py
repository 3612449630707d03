import json
import os
from unittest.mock import MagicMock, call

import pytest
from pyspark.sql import functions as F

from kbflow.sinks.files import read_current_version, write_table_version
from kbflow.sinks.search_index import send_documents
from kbflow.sources.jdbc import (JdbcTable, balanced_page_scan, conditional_query, conditional_scan,
                                 like_prefix, page_predicates, prefix_shard_predicates)


def test_prefix_predicates_cover_all_prefixes_and_the_rest():
    preds = prefix_shard_predicates("id")
    assert len(preds) == 257
    assert preds[0] == "id LIKE '00%'" and preds[255] == "id LIKE 'ff%'"
    assert "IS NULL" in preds[-1]
    assert len(prefix_shard_predicates("id", include_remainder=False)) == 256


def test_like_prefix_escapes_wildcards_and_quotes():
    assert like_prefix("id", "a_b%") == "id LIKE 'a!_b!%%' ESCAPE '!'"
    assert like_prefix("id", "o'n") == "id LIKE 'o''n%' ESCAPE '!'"


def test_page_predicates_and_conditions():
    assert page_predicates("id", ["c", "f"]) == ["(id < 'c' OR id IS NULL)", "id >= 'c' AND id < 'f'", "id >= 'f'"]
    assert page_predicates("n", [10, 20]) == ["(n < 10 OR n IS NULL)", "n >= 10 AND n < 20", "n >= 20"]
    assert page_predicates("n", []) == ["1 = 1"]
    assert conditional_query("t") == "SELECT * FROM t"
    assert conditional_query("t", "a > 0") == "SELECT * FROM t WHERE a > 0"


def _fake_session():
    """A stand-in for a session, as no database is at hand: it records what the reader is given."""
    session = MagicMock()
    reader = session.read.format.return_value
    reader.option.return_value = reader.options.return_value = reader
    return session, reader


def test_query_scan_takes_any_sql():
    session, reader = _fake_session()
    sql = "SELECT a, COUNT(*) AS n FROM t JOIN u USING (id) GROUP BY a"
    conditional_scan(session, JdbcTable("jdbc:x", "t"), query=sql)
    assert call("query", sql) in reader.option.call_args_list
    with pytest.raises(ValueError):
        conditional_scan(session, JdbcTable("jdbc:x", "t"), "a > 0", sql)


def test_pages_follow_the_order_of_the_database():
    session, reader = _fake_session()
    reader.load.return_value.collect.return_value = [(3, "B1"), (2, "a1")]  # a database that ignores case
    session.read.jdbc.return_value.rdd.getNumPartitions.return_value = 3
    balanced_page_scan(session, JdbcTable("jdbc:x", "t"), "id", 3)
    assert session.read.jdbc.call_args.kwargs["predicates"] == ["(id < 'a1' OR id IS NULL)", "id >= 'a1' AND id < 'B1'", "id >= 'B1'"]


def test_index_requests_of_bounded_size(spark, scratch):
    docs = spark.createDataFrame([(f"d{i}", i) for i in range(5)], "no string, n bigint").coalesce(1)
    folder = os.path.join(scratch, "index")
    send_documents(docs, {"transport": "folder", "folder": folder, "run": "t"}, batch_size=2)
    sizes = sorted(len(json.load(open(os.path.join(folder, f)))) for f in os.listdir(folder))
    assert sizes == [1, 2, 2]
    sent = sorted(d["no"] for f in os.listdir(folder) for d in json.load(open(os.path.join(folder, f))))
    assert sent == [f"d{i}" for i in range(5)]


def test_unreachable_index_fails_the_ping(monkeypatch):
    import pytest

    from kbflow.sinks import search_index

    def refuse(req, timeout):
        raise OSError("connection refused")

    monkeypatch.setattr(search_index.urllib.request, "urlopen", refuse)
    # Made-up endpoint; the stub refuses every connection.
    with pytest.raises(OSError):
        search_index.make_transport({"transport": "http", "url": "http://index.example/kb"}).ping()


def test_table_versions_switch_only_when_complete(spark, scratch):
    base = os.path.join(scratch, "table")
    first = spark.createDataFrame([(1,)], "a int")
    write_table_version(first, base)
    assert [r[0] for r in read_current_version(spark, base).collect()] == [1]
    write_table_version(spark.createDataFrame([(2,)], "a int"), base)
    assert [r[0] for r in read_current_version(spark, base).collect()] == [2]


def test_replaced_folder_holds_exactly_the_new_lines(spark, scratch):
    from kbflow.sinks.files import write_lines
    folder = os.path.join(scratch, "lines")
    old = os.path.join(scratch, "by_hand")
    os.makedirs(old)
    with open(os.path.join(old, "notes.txt"), "w") as f:
        f.write("written by another tool")
    for target in (folder, old):
        for lines in (["a", "b"], ["c"], [], ["d", ""]):
            write_lines(spark.createDataFrame([(x,) for x in lines], "value string"), target)
            assert sorted(r[0] for r in spark.read.text(target).collect()) == sorted(lines)
    rows = spark.read.text(folder)
    write_lines(rows.union(rows), folder)  # a folder may be rewritten from its own lines
    assert spark.read.text(folder).count() == 4
    broken = spark.createDataFrame([("x",)], "value string").select(F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        write_lines(broken, folder)
    assert spark.read.text(folder).count() == 4
    kept = [n for n in os.listdir(scratch) if n.startswith("_by_hand-replaced")]
    assert any("notes.txt" in os.listdir(os.path.join(scratch, n)) for n in kept)


def test_record_count_metric(spark):
    from kbflow.operators.metrics import counted
    df, obs = counted(spark.range(17).select(F.col("id").cast("string").alias("v")))
    df.write.format("noop").mode("overwrite").save()
    assert obs.get["recordCount"] == 17


class _Response:
    def __init__(self, status):
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_posts_json_and_retries(monkeypatch):
    from kbflow.sinks import search_index
    calls = []

    def fake_urlopen(req, timeout):
        url = req if isinstance(req, str) else req.full_url
        calls.append((url, getattr(req, "data", None), getattr(req, "method", "GET")))
        if len(calls) == 2:
            raise OSError("connection reset")
        return _Response(200)

    monkeypatch.setattr(search_index.urllib.request, "urlopen", fake_urlopen)
    # Made-up endpoint; the stub above answers instead of any server.
    transport = search_index.HttpTransport("http://index.example/solr/kb/", retries=3)
    transport.ping()
    transport.send(b'[{"no":"1"}]', "r1")
    assert calls[0][0] == "http://index.example/solr/kb/admin/ping"
    assert calls[1][0] == calls[2][0] == "http://index.example/solr/kb/update"
    assert calls[2][1] == b'[{"no":"1"}]' and calls[2][2] == "POST"


def test_failed_request_fails_the_batch(monkeypatch):
    import pyarrow as pa
    import pytest

    from kbflow.sinks import search_index
    monkeypatch.setattr(search_index.urllib.request, "urlopen",
                        lambda req, timeout: _Response(500))
    batches = [pa.record_batch([pa.array(['{"no":"1"}', '{"no":"2"}'])], names=["doc"])]
    with pytest.raises(RuntimeError):
        search_index._send_batches({"transport": "http", "url": "http://index.example/kb", "retries": "2",
                                    "batch_size": "1"}, iter(batches), "t")


def test_folder_batches_count_requests_and_documents(scratch):
    import pyarrow as pa

    from kbflow.sinks import search_index
    batches = [pa.record_batch([pa.array([f'{{"no":"{i}"}}' for i in range(5)])], names=["doc"]),
               pa.record_batch([pa.array(['{"no":"5"}'])], names=["doc"])]
    commit = search_index._send_batches({"transport": "folder", "folder": scratch, "batch_size": "4"},
                                        iter(batches), "t")
    assert (commit.requests, commit.documents) == (2, 6)


def test_kafka_client_options_are_prefixed():
    from kbflow.sources.topics import KafkaTopic
    # Made-up broker address and client settings.
    topic = KafkaTopic("broker-1:9092", "kb-entries", {"security.protocol": "SSL", "kafka.acks": "all"})
    assert topic._client_options() == {"kafka.bootstrap.servers": "broker-1:9092",
                                       "kafka.security.protocol": "SSL", "kafka.acks": "all"}


def test_keyless_messages_are_utf8(spark):
    from kbflow.sources.topics import keyless_utf8
    rows = keyless_utf8(spark.createDataFrame([("Été",), ("",)], "value string")).collect()
    assert [(r["key"], bytes(r["value"])) for r in rows] == [(None, "Été".encode()), (None, b"")]
