import collections
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from kbflow.sources.files import watch_text_files
from kbflow.sources.topics import FolderTopic
from kbflow.streaming.changelog import latest_rows, run_until_done
from kbflow.streaming.count_windows import count_window_stream
from kbflow.streaming.relays import archive_topic
from kbflow.streaming.word_counts import running_word_counts, windowed_space_token_counts

ONCE = {"availableNow": True}


def _drop_messages(folder, name, values, start_offset):
    os.makedirs(folder, exist_ok=True)
    n = len(values)
    table = pa.table({
        "topic": ["t"] * n, "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(start_offset, start_offset + n), pa.int64()),
        "key": pa.array([None] * n, pa.binary()), "value": pa.array(values, pa.binary()),
        "timestamp": pa.array([pd.Timestamp("2026-01-01", tz="UTC")] * n, pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_archive_resumes_without_loss_or_repeats(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    # Made-up message values, including an invalid UTF-8 byte, an empty value and a NULL.
    _drop_messages(topic_dir, "a.parquet", [b"one", b"bad\xff", b"", None], 0)
    topic = FolderTopic(topic_dir, "t")
    archive, ckpt = os.path.join(scratch, "archive"), os.path.join(scratch, "ckpt")
    run_until_done(archive_topic(topic.read_stream(spark), archive, ckpt, trigger=ONCE))
    _drop_messages(topic_dir, "b.parquet", [b"two", b"one"], 4)
    run_until_done(archive_topic(topic.read_stream(spark), archive, ckpt, trigger=ONCE))
    run_until_done(archive_topic(topic.read_stream(spark), archive, ckpt, trigger=ONCE))
    lines = sorted(r[0] for r in spark.read.text(archive).collect())
    assert lines == sorted(["one", "bad�", "", "two", "one"])


def test_running_counts_resume_after_stop(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("Été a_b, 9!\nthe The\n")
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    run_until_done(running_word_counts(watch_text_files(spark, folder), log, ckpt, trigger=ONCE))
    with open(os.path.join(folder, "b-copy.txt"), "w") as f:
        f.write("the end\n\n \n")
    run_until_done(running_word_counts(watch_text_files(spark, folder), log, ckpt, trigger=ONCE))
    got = {r["word"]: r["count"] for r in latest_rows(spark, log, ["word"]).collect()}
    assert got == {"t": 1, "a_b": 1, "9": 1, "the": 3, "end": 1}


def _stream_of_files(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_count_windows_span_micro_batches(spark, scratch):
    folder = os.path.join(scratch, "rows")
    os.makedirs(folder)
    batches = [[(1, 1, 1.0), (1, 2, 2.0)], [(1, 3, 3.0), (1, 4, None), (1, 5, 5.0), (1, 6, 6.0), (1, 7, 7.0)]]
    for i, rows in enumerate(batches):
        pd.DataFrame(rows, columns=["k", "t", "v"]).to_parquet(os.path.join(folder, f"{i}.parquet"))
    schema = spark.read.parquet(folder).schema
    out = count_window_stream(_stream_of_files(spark, folder, schema), "k", 3, order=["t"], value="v")
    query = (out.writeStream.format("memory").queryName("count_windows_test").outputMode("append")
             .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(**ONCE).start())
    run_until_done(query)
    got = sorted(tuple(r) for r in spark.table("count_windows_test").collect())
    assert got == [(1, 1, 3, 6.0), (1, 2, 3, 11.0)]


def test_watermark_drops_late_file(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    # Spark filters late rows with the watermark of the previous micro-batch,
    # so the late file comes two batches after the row that moves the watermark.
    frames = [
        [("2026-01-01 00:00:01", "a b")],
        [("2026-01-01 00:01:00", "c")],
        [("2026-01-01 00:01:01", "d")],
        [("2026-01-01 00:00:02", "late"), ("2026-01-01 00:00:59", "ok")],
    ]
    for i, rows in enumerate(frames):
        pdf = pd.DataFrame(rows, columns=["event_ts", "line"])
        pdf["event_ts"] = pd.to_datetime(pdf["event_ts"])
        pdf.to_parquet(os.path.join(folder, f"{i}.parquet"), coerce_timestamps="us")
    schema = spark.read.parquet(folder).schema
    counts = windowed_space_token_counts(_stream_of_files(spark, folder, schema), "event_ts", "5 seconds",
                                         watermark="12 seconds")
    log = os.path.join(scratch, "log")
    from kbflow.streaming.changelog import start_update_stream
    run_until_done(start_update_stream(counts, log, os.path.join(scratch, "ckpt"), ONCE))
    words = collections.Counter(r["word"] for r in spark.read.parquet(log).collect())
    assert "late" not in words and {"a", "b", "c", "d", "ok"} <= set(words)


def _entry_messages(folder, name, rows):
    # Made-up catalogue changes: (offset, timestamp, id, title) per message.
    os.makedirs(folder, exist_ok=True)
    import json
    n = len(rows)
    values = [json.dumps({"id": i, "title": t}).encode() if i is not None else b"{bad" for _, _, i, t in rows]
    table = pa.table({
        "topic": ["kb-entries"] * n, "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array([o for o, _, _, _ in rows], pa.int64()),
        "key": pa.array([None] * n, pa.binary()), "value": pa.array(values, pa.binary()),
        "timestamp": pa.array([pd.Timestamp(ts, tz="UTC") for _, ts, _, _ in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_index_resumes_and_keeps_newest_document(spark, scratch):
    from kbflow.plans.topics import index_latest_documents, read_index_contents
    topic_dir = os.path.join(scratch, "topic")
    topic = FolderTopic(topic_dir, "kb-entries")
    options = {"transport": "folder", "folder": os.path.join(scratch, "requests"), "run": "t"}
    ckpt = os.path.join(scratch, "ckpt")
    _entry_messages(topic_dir, "a.parquet", [(0, "2026-01-01 10:00", "e1", "first"),
                                             (1, "2026-01-01 10:00", "e2", "two"),
                                             (2, "2026-01-01 10:01", None, None)])
    query, sent = index_latest_documents(topic.read_stream(spark), options, ckpt, trigger=ONCE)
    run_until_done(query)
    _entry_messages(topic_dir, "b.parquet", [(3, "2026-01-01 09:00", "e1", "late and older"),
                                             (4, "2026-01-01 11:00", "e2", "newer"),
                                             (5, "2026-01-01 11:00", "e3", "new id")])
    query, _ = index_latest_documents(topic.read_stream(spark), options, ckpt, trigger=ONCE)
    run_until_done(query)
    got = {r["no"]: r["ta"] for r in read_index_contents(spark, options["folder"]).collect()}
    assert got == {"e1": "first", "e2": "newer", "e3": "new id"}
    assert sent["documents"] == 2
    assert not os.path.exists(os.path.join(ckpt, "state"))  # no document is remembered


def _relay(spark, folder, stage, ckpt):
    from kbflow.streaming.relays import relay_topics
    stream = FolderTopic(folder, "t").read_stream(spark, max_per_trigger=1)
    run_until_done(relay_topics(stream, stage, ckpt, trigger=ONCE))


def test_relay_totals_survive_stops_and_replays(spark, scratch):
    from kbflow.streaming.relays import relay_totals
    folder, ckpt = os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt")
    stage = FolderTopic(os.path.join(scratch, "stage"), "t-stage")

    class Failing(FolderTopic):
        def write_batch(self, messages, batch_id):
            super().write_batch(messages, batch_id)
            raise OSError("made-up failure after publishing")

    for i in range(3):
        _drop_messages(folder, f"{i}.parquet", [b"x", None, b""], 3 * i)
    _relay(spark, folder, stage, ckpt)
    assert relay_totals(spark, ckpt) == [
        {"topic": "t", "partition": 0, "messages_read": 9, "messages_copied": 6, "last_offset": 8}]
    _drop_messages(folder, "3.parquet", [b"y"], 9)
    import pytest
    from pyspark.errors import StreamingQueryException
    with pytest.raises(StreamingQueryException):
        _relay(spark, folder, Failing(stage.path, "t-stage"), ckpt)
    assert relay_totals(spark, ckpt)[0]["messages_read"] == 9
    _drop_messages(folder, "4.parquet", [None], 20)
    _relay(spark, folder, stage, ckpt)
    assert relay_totals(spark, ckpt) == [
        {"topic": "t", "partition": 0, "messages_read": 11, "messages_copied": 7, "last_offset": 20}]
    # A batch that was published and entered but not committed is left out when it runs again.
    last = max(os.listdir(os.path.join(ckpt, "commits")))
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    published = stage.read(spark).count()
    _relay(spark, folder, stage, ckpt)
    assert relay_totals(spark, ckpt)[0]["messages_read"] == 11 and stage.read(spark).count() == published


def test_merged_changelog_reads_the_same(spark, scratch):
    from kbflow.streaming.changelog import changelog_writer, compact
    log = os.path.join(scratch, "log")
    batch = lambda **counts: spark.createDataFrame(list(counts.items()), "word string, count bigint")
    read = lambda: {r["word"]: r["count"] for r in latest_rows(spark, log, ["word"]).collect()}
    write = changelog_writer(log, ["word"], compact_every=3)
    write(batch(a=1, b=1), 0)
    write(batch(a=2), 1)
    assert read() == {"a": 2, "b": 1} and not os.path.exists(os.path.join(log, "_bases"))
    write(batch(c=1), 2)  # merged
    assert len(os.listdir(os.path.join(log, "_bases"))) == 1 and read() == {"a": 2, "b": 1, "c": 1}
    write(batch(c=1), 2)  # replayed after a failure
    write(batch(a=3, d=1), 3)
    expected = {"a": 3, "b": 1, "c": 1, "d": 1}
    assert read() == expected
    open_batch = os.path.join(log, "batch=4")
    os.makedirs(open_batch)  # a batch that is just being written
    compact(spark, log, ["word"])
    assert read() == expected
    write(batch(b=5), 4)
    assert read() == expected | {"b": 5}


def test_cascade_of_windows_equals_the_batch_form(spark, scratch):
    import random

    from pyspark.sql import functions as F

    from kbflow.operators.windows import window_cascade, window_token_counts
    from kbflow.streaming.count_windows import start_closed_windows, window_cascade_stream
    rng = random.Random(4)
    folder = os.path.join(scratch, "tokens")
    os.makedirs(folder)
    for i in range(5):  # every file is a micro-batch, with rows out of order
        rows = [(pd.Timestamp("2026-01-01") + pd.Timedelta(milliseconds=20_000 * i + rng.randrange(20_000)), rng.choice("aab")) for _ in range(60)]
        pd.DataFrame(rows, columns=["at", "word"]).to_parquet(os.path.join(folder, f"{i}.parquet"), coerce_timestamps="us")
    # The last row moves the watermark past all others, the row after it makes Spark use it.
    for i in (5, 6):
        pd.DataFrame([(pd.Timestamp("2026-01-02"), "end")], columns=["at", "word"]).to_parquet(
            os.path.join(folder, f"{i}.parquet"), coerce_timestamps="us")
    table = spark.read.parquet(folder)
    closed = os.path.join(scratch, "closed")
    os.makedirs(closed)

    def run():
        run_until_done(start_closed_windows(_stream_of_files(spark, folder, table.schema), "at", "2 seconds", "25 seconds",
                                            closed, os.path.join(scratch, "ckpt-closed"), ONCE))
        run_until_done(window_cascade_stream(spark, closed, 4).writeStream.format("parquet").outputMode("append")
                       .option("path", os.path.join(scratch, "out")).option("checkpointLocation", os.path.join(scratch, "ckpt"))
                       .trigger(**ONCE).start())

    late = os.path.join(scratch, "late")
    os.makedirs(late)
    for i in (3, 4, 5, 6):  # arrive after a stop
        os.rename(os.path.join(folder, f"{i}.parquet"), os.path.join(late, f"{i}.parquet"))
    run()
    for i in (3, 4, 5, 6):
        os.rename(os.path.join(late, f"{i}.parquet"), os.path.join(folder, f"{i}.parquet"))
        os.utime(os.path.join(folder, f"{i}.parquet"), (2e9 + i, 2e9 + i))
    run()
    expected = window_cascade(window_token_counts(table, "at", "2 seconds"), 4)
    rows = lambda df: sorted(tuple(r) for r in df.select(
        "word", "group_no", "total", "first_window_start", "last_window_start").collect())
    assert len(rows(expected)) > 15 and rows(spark.read.parquet(os.path.join(scratch, "out"))) == rows(expected)


def test_database_fetches_answer_every_request_in_parts(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from kbflow.sources import jdbc
    from kbflow.streaming.fetch import fetch_stream_from_database
    keys = ["aa1", "ab1", "ab2", "b1", "c1", "c_1"]
    entries = spark.createDataFrame([(k,) for k in keys], "id string")
    asked = []

    def fetch(session, source, prefixes, key):  # stands in for a database
        asked.append(prefixes)
        return entries.where(F.exists(F.array(*map(F.lit, prefixes)), lambda p: F.startswith("id", p)))

    monkeypatch.setattr(jdbc, "prefix_fetch", fetch)
    folder = os.path.join(scratch, "requests")
    os.makedirs(folder)
    requests = [(1, "a"), (2, "ab"), (3, "b"), (4, "c_"), (5, "ab"), (6, "zz"), (7, None)]
    pd.DataFrame(requests, columns=["request_id", "id_prefix"]).to_parquet(os.path.join(folder, "0.parquet"))
    stream = _stream_of_files(spark, folder, "request_id bigint, id_prefix string")
    run_until_done(fetch_stream_from_database(spark, stream, None, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                                              trigger=ONCE, max_prefixes=2))
    assert asked == [["a", "b"], ["c_", "zz"]]
    found = sorted((r["request_id"], r["id"]) for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert found == sorted((i, k) for i, p in requests if p for k in keys if k.startswith(p))
