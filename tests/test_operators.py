import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kbflow.functions.attributes import attribute_value
from kbflow.functions.text import has_visible_character, space_tokens, word_tokens
from kbflow.operators.fetch import fetch_by_prefix
from kbflow.operators.holdings import holdings_set_strings
from kbflow.operators.sequence import number_within_groups, running_max
from kbflow.operators.shards import assign_prefix_shards, balanced_pages, hex_prefixes
from kbflow.operators.windows import count_windows, tumbling_sum


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_word_tokens(spark):
    df = _one_col(spark, ["Été a_b, 9!", "", ",,", "a,", ",a", None])
    got = [r[0] for r in df.select(word_tokens("v")).collect()]
    assert got == [["", "t", "a_b", "9"], [""], [], ["a"], ["", "a"], None]


def test_space_tokens(spark):
    df = _one_col(spark, ["a  b  ", " a", "", "  ", "a\tb c"])
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"]]


def test_blank_lines(spark):
    values = [None, "", "\t", " ", " ", "x", " \t  ", " ", "　"]
    got = [r[0] for r in _one_col(spark, values).where(has_visible_character("v")).collect()]
    assert got == [" ", "x", " "]


def test_attribute_values(spark):
    values = ["kb.coll_type=A\r\nx=1", "kb.coll_type=A\nkb.coll_type=B", "y=1\rkb.coll_type=A",
              "kb.Coll_Type=B", "kb.coll_type=", "kb.coll_type= sp \r", "other=1", None]
    got = [r[0] for r in _one_col(spark, values).select(attribute_value("v", "kb.coll_type")).collect()]
    assert got == ["A", "A", "A", "", "", " sp ", "", None]


def test_holder_sets_sort_as_text(spark):
    # Made-up holdings rows, with a repeat, a NULL holder and an entry with none.
    rows = [("e1", 9, 1), ("e1", 10, 2), ("e1", 9, 1), ("e1", None, None), ("e2", None, None)]
    df = spark.createDataFrame(rows, "entry_id string, institution_id bigint, registry_id bigint")
    got = {r[0]: (r[1], r[2]) for r in holdings_set_strings(df).collect()}
    assert got == {"e1": ("10 9", "1 2"), "e2": ("", "")}


def test_prefix_shards(spark):
    df = _one_col(spark, ["00a", "ffb", "zz", "a", None, "AB12", " 0a", "legacy-1", "0f"]).withColumnRenamed("v", "id")
    got = [r["shard"] for r in assign_prefix_shards(df).collect()]
    assert got == ["00", "ff", "rest", "rest", "rest", "rest", "rest", "rest", "0f"]
    assert len(hex_prefixes(2)) == 256 and hex_prefixes(1)[-1] == "f"


@pytest.mark.parametrize("n,sizes", [(10, [3, 3, 2, 2]), (2, [1, 1, 0, 0]), (0, [0, 0, 0, 0]), (9, [3, 2, 2, 2])])
def test_balanced_page_sizes(spark, n, sizes):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(n)], "id string")
    rows = balanced_pages(df, pages=4, partitions=3).collect()
    counts = [sum(1 for r in rows if r["page_no"] == p) for p in range(4)]
    assert counts == sizes
    ordered = sorted(rows, key=lambda r: r["id"])
    assert [r["page_no"] for r in ordered] == sorted(r["page_no"] for r in ordered)


def test_numbering_matches_row_number_with_hot_and_null_keys(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, i int")
    got = {r["i"]: r["seq"] for r in number_within_groups(df, ["k"], ["t", "i"], partitions=5).collect()}
    want = {r["i"]: r["rn"] for r in df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "i"))).collect()}
    assert got == want


def test_running_max_of_earlier_rows(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq int, v int")
    got = {r["seq"]: r["before"] for r in running_max(df, "v", ["seq"], "before", partitions=4).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best, seq
        if v is not None:
            best = v if best is None else max(best, v)


def test_count_windows_drop_the_tail(spark):
    rows = [(1, i, float(i)) for i in range(7)] + [(2, 0, None), (2, 1, None), (2, 2, 5.0), (None, 0, 1.0)]
    df = spark.createDataFrame(rows, "u bigint, t int, v double")
    got = sorted(tuple(r) for r in count_windows(df, "u", ["t"], 3, value="v").collect())
    assert got == [(1, 1, 3, 3.0), (1, 2, 3, 12.0), (2, 1, 3, 5.0)]


def test_tumbling_window_edges(spark):
    rows = [("k", "1970-01-01 00:00:04.999", 1), ("k", "1970-01-01 00:00:05.000", 2), ("k", None, 7)]
    df = spark.createDataFrame(rows, "key string, ts string, v bigint").withColumn("ts", F.col("ts").cast("timestamp"))
    got = sorted((r["window_start"].second, r["total"], r["n"]) for r in tumbling_sum(df, "ts", "key", "v", "5 seconds").collect())
    assert got == [(0, 1.0, 1), (5, 2.0, 1)]


def test_prefix_fetch_is_literal(spark):
    # Made-up keys and prefixes: wildcard characters and trailing spaces must match literally.
    entries = spark.createDataFrame([(k,) for k in ["ab_1", "abx1", "a%c", "abc", "ab ", "ab", "AB1"]], "id string")
    requests = spark.createDataFrame([(1, "ab_"), (2, "a%"), (3, "ab "), (4, "ab"), (5, "ab"), (6, "zz")],
                                     "request_id int, id_prefix string")
    got = sorted((r["request_id"], r["id"]) for r in fetch_by_prefix(requests, entries).collect())
    keys = [r["id"] for r in entries.collect()]
    want = sorted((rid, k) for rid, p in [(1, "ab_"), (2, "a%"), (3, "ab "), (4, "ab"), (5, "ab"), (6, "zz")]
                  for k in keys if k.startswith(p))
    assert got == want


def test_grouped_sum_and_document_batches(spark):
    from kbflow.operators.aggregates import counted_documents, grouped_sum
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), ("b", 4)], "k string, v int")
    assert sorted(tuple(r) for r in grouped_sum(rows, "k", "v").collect()) == [("a", 3), ("b", 4)]
    batches = spark.createDataFrame([(["x", "y"],), (["z"],), ([],)], "docs array<string>")
    counted, obs = counted_documents(batches)
    counted.write.format("noop").mode("overwrite").save()
    assert obs.get["documentCount"] == 3


def test_tumbling_batches_shard_a_hot_key(spark):
    from kbflow.operators.windows import tumbling_batches
    rows = spark.createDataFrame([("kb", f"2026-01-01 00:00:0{i % 2}", f"id{i}") for i in range(40)],
                                 "c string, ts string, id string")
    whole = tumbling_batches(rows, "ts", "c", "1 second", ["id"], order="id").collect()
    assert sorted(r["count"] for r in whole) == [20, 20]
    assert all([x["id"] for x in r["items"]] == sorted(x["id"] for x in r["items"]) for r in whole)
    sharded = tumbling_batches(rows, "ts", "c", "1 second", ["id"], shards=4).collect()
    assert sum(r["count"] for r in sharded) == 40 and len(sharded) > 2


def test_fetch_stream_answers_each_batch(spark, scratch):
    import os

    import pandas as pd

    from kbflow.streaming.changelog import run_until_done
    from kbflow.streaming.fetch import fetch_stream
    folder = os.path.join(scratch, "requests")
    os.makedirs(folder)
    pd.DataFrame({"request_id": [1, 2], "id_prefix": ["ab", "b"]}).to_parquet(os.path.join(folder, "r.parquet"))
    entries = spark.createDataFrame([("abc",), ("abd",), ("bcd",), ("cab",)], "id string")
    requests = spark.readStream.schema("request_id long, id_prefix string").parquet(folder)
    out = os.path.join(scratch, "answers")
    run_until_done(fetch_stream(requests, entries, out, os.path.join(scratch, "ckpt"),
                                trigger={"availableNow": True}))
    got = sorted((r["request_id"], r["id"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "abc"), (1, "abd"), (2, "bcd")]


def test_occurrence_windows_split_hot_keys_into_chunks(spark):
    from kbflow.operators.windows import occurrence_windows
    counts = spark.createDataFrame([("hot", 25), ("b", 3), ("c", 1)], "word string, count bigint")
    got = sorted(tuple(r) for r in occurrence_windows(counts, 2, chunk=4).collect())
    want = sorted([("hot", i, 2) for i in range(1, 13)] + [("b", 1, 2)])
    assert got == want


def test_tuple_lines(spark):
    from kbflow.operators.words import tuple_lines
    rows = spark.createDataFrame([("a", 1, 2000), ("b", None, 5)], "w string, n bigint, ms bigint")
    assert [r[0] for r in tuple_lines(rows, ["w", "n", "ms"]).collect()] == ["(a,1,2000)", "(b,,5)"]
