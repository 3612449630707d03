import os

from kbflow.plans import pipelines
from kbflow.sources.tables import read_table
from kbflow.sources.topics import FolderTopic
from kbflow.streaming.changelog import run_until_done
from tests import brute


def test_table_pipelines_round_trip(spark, sf001, scratch):
    entries = read_table(spark, sf001, "kb_entries")
    n = len(brute.table(sf001, "kb_entries"))
    assert pipelines.table_snapshot_to_files(entries, f"{scratch}/snap") == n
    assert pipelines.table_snapshot_to_files(entries, f"{scratch}/snap") == n
    from kbflow.sinks.files import read_lines
    assert read_lines(spark, f"{scratch}/snap").count() == n
    assert pipelines.table_append_to_files(entries, f"{scratch}/app") == n
    assert pipelines.table_append_to_files(entries, f"{scratch}/app") == n
    assert spark.read.text(f"{scratch}/app").count() == 2 * n
    topic = FolderTopic(f"{scratch}/topic", "out")
    assert pipelines.table_to_topic(entries, topic) == n
    assert topic.read(spark).count() == n


def test_file_and_topic_relays(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as f:
        f.write("one two\n\nthree\n")
    topic = FolderTopic(f"{scratch}/topic", "lines")
    run_until_done(pipelines.files_to_topic(spark, folder, topic, f"{scratch}/c1", {"availableNow": True}))
    assert sorted(bytes(r["value"]) for r in topic.read(spark).collect()) == [b"", b"one two", b"three"]
    stage = FolderTopic(f"{scratch}/stage", "stage")
    run_until_done(pipelines.topic_to_topic(spark, topic, stage, f"{scratch}/c2", {"availableNow": True}))
    assert stage.read(spark).count() == 3
    run_until_done(pipelines.topic_to_files(spark, stage, f"{scratch}/archive", f"{scratch}/c3",
                                            {"availableNow": True}))
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/archive").collect()) == ["", "one two", "three"]


def test_count_window_word_count_stream(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as f:
        f.write("a b a\nA c\n")
    run_until_done(pipelines.count_window_word_count(spark, folder, 2, f"{scratch}/out", f"{scratch}/ckpt",
                                                     {"availableNow": True}))
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect()) == ["a 1 2"]


def test_word_count_pipeline(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as f:
        f.write("Été a_b, 9!\nthe THE\n")
    pipelines.word_count(spark, folder, f"{scratch}/out")
    got = sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect())
    assert got == ["9 : 1", "a_b : 1", "t : 1", "the : 2"]


def test_command_line_runs_a_job(sf001, scratch, spark):
    from kbflow.cli import jobs, main
    assert "entry_search_documents" in jobs() and "_entries_table" not in jobs()
    assert main(["ext_collection_attributes", sf001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == len(brute.table(sf001, "kb_entries"))
