import os
import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kbflow.operators.shards import assign_prefix_shards
from kbflow.sources.jdbc import like_prefix, page_predicates, prefix_shard_predicates

KEY_CHARS = st.sampled_from(list("0123456789abcdefABCDEF _%!'-xyzé"))
KEYS = st.lists(st.one_of(st.none(), st.text(KEY_CHARS, max_size=5)), min_size=1, max_size=40)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(keys=KEYS)
def test_shard_predicates_are_disjoint_and_complete(spark, keys):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row int, id string")
    preds = prefix_shard_predicates("id")
    hits = df.select("row", *[F.coalesce(F.expr(p), F.lit(False)).cast("int").alias(f"p{i}")
                             for i, p in enumerate(preds)])
    sums = hits.select("row", sum(F.col(f"p{i}") for i in range(len(preds))).alias("n")).collect()
    assert all(r["n"] == 1 for r in sums)
    labels = {r["id"]: r["shard"] for r in assign_prefix_shards(df).collect()}
    for k in keys:
        expected = k[:2] if k is not None and len(k) >= 2 and all(c in "0123456789abcdef" for c in k[:2]) else "rest"
        assert labels[k] == expected


@SLOW
@given(keys=KEYS, prefix=st.text(KEY_CHARS, min_size=1, max_size=3))
def test_like_prefix_is_literal(spark, keys, prefix):
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    got = sorted(r["id"] for r in df.where(F.expr(like_prefix("id", prefix))).collect())
    assert got == sorted(k for k in keys if k is not None and k.startswith(prefix))


@SLOW
@given(keys=st.lists(st.text(KEY_CHARS, max_size=4), min_size=1, max_size=40, unique=True),
       cuts=st.lists(st.text(KEY_CHARS, min_size=1, max_size=3), max_size=4, unique=True))
def test_page_predicates_partition_the_keys(spark, keys, cuts):
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    preds = page_predicates("id", sorted(cuts))
    counts = [df.where(F.expr(p)).count() for p in preds]
    assert sum(counts) == len(keys)


def test_entry_json_round_trips_through_message_parsing(spark, sf001):
    from kbflow.functions.records import entry_json
    from kbflow.operators.messages import parse_entry_messages, valid_entries
    from kbflow.schemas import ENTRY_COLUMNS, LONG_COLUMNS, TIMESTAMP_COLUMNS
    from kbflow.sources.tables import read_table
    entries = read_table(spark, sf001, "kb_entries")
    messages = entries.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              F.lit(None).cast("binary").alias("key"),
                              F.encode(entry_json(), "UTF-8").alias("value"),
                              F.current_timestamp().alias("timestamp"))
    parsed = parse_entry_messages(messages)
    assert parsed.where("status != 'ok'").count() == 0
    back = {r["id"]: r for r in valid_entries(parsed).collect()}
    for row in entries.collect():
        got = back[row["id"]]
        for name, _ in ENTRY_COLUMNS:
            want = row[name]
            if name in LONG_COLUMNS and want is None:
                want = 0
            if name in TIMESTAMP_COLUMNS and want is not None:
                want = want.replace(microsecond=0)
            assert got[name] == want, (row["id"], name)


def test_stream_and_batch_count_windows_agree(spark, scratch):
    from kbflow.operators.windows import count_windows
    from kbflow.streaming.changelog import run_until_done
    from kbflow.streaming.count_windows import count_window_stream
    rnd = random.Random(11)
    rows = [(rnd.choice([1, 2, 3]), i, rnd.choice([None, float(rnd.randint(0, 9))])) for i in range(120)]
    folder = os.path.join(scratch, "rows")
    os.makedirs(folder)
    for part in range(4):
        chunk = rows[part * 30:(part + 1) * 30]
        pd.DataFrame(chunk, columns=["k", "t", "v"]).to_parquet(os.path.join(folder, f"{part:02d}.parquet"))
    batch = spark.read.parquet(folder)
    want = sorted(tuple(r) for r in count_windows(batch, "k", ["t"], 4, value="v").collect())
    stream = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = count_window_stream(stream, "k", 4, order=["t"], value="v")
    query = (out.writeStream.format("memory").queryName("agree_test").outputMode("append")
             .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    run_until_done(query)
    got = sorted(tuple(r) for r in spark.table("agree_test").collect())
    assert got == want
