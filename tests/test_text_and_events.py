import pytest

from kbflow.plans import events, text
from tests.oracle import assert_matches

CASES = [
    (text.drop_blank_lines_job, text.DROP_BLANK_LINES_SQL),
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (text.space_split_tokens, text.SPACE_SPLIT_TOKENS_SQL),
    (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    (text.document_word_count, text.DOCUMENT_WORD_COUNT_SQL),
    (text.count_window_word_count, text.COUNT_WINDOW_WORD_COUNT_SQL),
    (text.streaming_file_word_count, text.BATCH_WORD_COUNT_SQL),
    (text.windowed_word_count, text.WINDOWED_WORD_COUNT_SQL),
    (text.tumbling_count_with_span, text.TUMBLING_COUNT_WITH_SPAN_SQL),
    (text.window_cascade_sums, text.WINDOW_CASCADE_SUMS_SQL),
    (text.late_row_watermark_word_count, text.LATE_ROW_WATERMARK_WORD_COUNT_SQL),
    (events.event_tumbling_sums, events.EVENT_TUMBLING_SUMS_SQL),
    (events.event_count_windows, events.EVENT_COUNT_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def test_document_word_count_totals(spark, sf001):
    from pyspark.sql import functions as F
    counts = text.document_word_count(spark, sf001)
    row = counts.agg(F.sum("count").alias("words"), F.count("*").alias("distinct")).first()
    assert (row["words"], row["distinct"]) == (401751, 54083)


def test_window_cascade_emits_complete_groups(spark, sf001):
    # Smaller groups than the job's 2000 so that the test data fills some.
    from kbflow.operators.windows import window_cascade
    counts = text.tumbling_count_with_span(spark, sf001)
    rows = window_cascade(counts, 3).collect()
    assert rows
    by_word = {}
    for r in counts.collect():
        by_word.setdefault(r["word"], []).append((r["window_start"], r["count"]))
    for r in rows:
        windows = sorted(by_word[r["word"]])
        group = windows[(r["group_no"] - 1) * 3:r["group_no"] * 3]
        assert len(group) == 3
        assert r["total"] == sum(c for _, c in group)
        assert r["first_window_start"] == group[0][0] and r["last_window_start"] == group[-1][0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_arrival_windows_hold_every_word_of_the_feed(spark, request, which):
    from datetime import timedelta

    from pyspark.sql import functions as F
    tables = request.getfixturevalue(which)
    counts = text.processing_time_word_count(spark, tables).cache()
    assert all(r["window_end"] - r["window_start"] == timedelta(seconds=5) and r["window_start"].second % 5 == 0
               for r in counts.select("window_start", "window_end").distinct().collect())
    assert_matches(counts.groupBy("word").agg(F.sum("count").alias("count")), tables, f"""
        SELECT word, CAST(sum(count) AS BIGINT) AS count FROM ({text.WINDOWED_WORD_COUNT_SQL}) GROUP BY word""")
