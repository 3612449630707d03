import json
import math

import pytest

from kbflow.plans import typed
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("job,sql", [(typed.conditional_row_scan, typed.CONDITIONAL_ROW_SCAN_SQL),
                                     (typed.normalize_sql_types_job, typed.NORMALIZE_SQL_TYPES_SQL)],
                         ids=["conditional_row_scan", "normalize_sql_types"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_json_holds_normalized_values(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r["row_id"]: json.loads(r["json"]) for r in typed.typed_table_snapshot_to_json_files(spark, sf001).collect()}
    con = duck(sf001)
    cur = con.execute(typed.NORMALIZE_SQL_TYPES_SQL)
    names = [d[0] for d in cur.description]
    want = {}
    for rec in cur.fetchall():
        row = dict(zip(names, rec))
        want[row["row_id"]] = {k: v for k, v in row.items() if v is not None}
    assert got.keys() == want.keys()
    for rid, w in want.items():
        g = got[rid]
        assert g.keys() == w.keys(), rid
        for k, v in w.items():
            if isinstance(v, float):
                if k == "real_val":
                    import struct
                    v32 = struct.unpack("f", struct.pack("f", v))[0]
                    assert struct.unpack("f", struct.pack("f", g[k]))[0] == v32
                else:
                    assert math.isclose(g[k], v, rel_tol=1e-15, abs_tol=0.0) or g[k] == v
            else:
                assert g[k] == v, (rid, k)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_fields_json_uses_given_names(spark, request, which):
    sf001 = request.getfixturevalue(which)
    lines = [json.loads(r["json"]) for r in typed.query_fields_to_json_files(spark, sf001).collect()]
    con = duck(sf001)
    want = sorted(((rid, txt) for rid, txt in con.execute("SELECT row_id, text_val FROM typed_rows").fetchall()),
                  key=repr)
    got = sorted(((d["id"], d.get("label")) for d in lines), key=repr)
    assert got == want
    assert all(set(d) <= {"id", "label"} for d in lines)


def test_null_decimal_fails_the_job(spark):
    from decimal import Decimal

    from pyspark.errors import PySparkException

    from kbflow.functions.records import normalize_sql_types
    df = spark.createDataFrame([(1, Decimal("1.50")), (2, None)], "id bigint, d decimal(12,2)")
    with pytest.raises(PySparkException):
        normalize_sql_types(df).collect()
    nulls = spark.createDataFrame([(None, None, None)], "i int, b boolean, t tinyint")
    assert normalize_sql_types(nulls).collect()[0] == (0, False, 0)


def test_time_of_day_becomes_epoch_millis(spark):
    from pyspark.sql import functions as F

    from kbflow.functions.records import normalize_sql_types
    df = spark.createDataFrame([("1970-01-01 03:04:05.5",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert normalize_sql_types(df, {"t": "TIME"}).collect()[0][0] == ((3 * 60 + 4) * 60 + 5) * 1000 + 500
