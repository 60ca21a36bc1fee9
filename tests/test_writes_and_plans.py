"""Writes that must leave other partitions alone, text round trips, the SQL-callable
rate, profile estimates, and plan shapes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_helpers import data_folder
from starload.operators import profile
from starload.plans import escalation_queries as eq
from starload.plans import finance_queries as fq
from starload.plans.finance import distinct_lines
from starload.sources.tables import Tables
from starload.sources.writers import overwrite_dynamic, overwrite_static
from starload.streaming.decode import decode_messages


def _files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.path.getmtime(p)
    return out


def test_dynamic_overwrite_keeps_absent_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dyn-", dir=tempfile.gettempdir()), "t")
    df = spark.createDataFrame([("A", 1, "x"), ("B", 1, "y"), ("B", 2, "z")], "src string, yr int, v string")
    df.write.partitionBy("src", "yr").parquet(path)
    before = {p: m for p, m in _files(path).items() if "src=A" in p}
    back = overwrite_dynamic(spark.createDataFrame([("B", 1, "new")], df.schema), path, ["src", "yr"])
    got = sorted(tuple(r) for r in back.select("src", "yr", "v").collect())
    assert got == [("A", 1, "x"), ("B", 1, "new"), ("B", 2, "z")]
    assert {p: m for p, m in _files(path).items() if "src=A" in p} == before
    assert dict(back.dtypes)["src"] == "string"


def test_static_overwrite_replaces_one_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="static-", dir=tempfile.gettempdir()), "t")
    df = spark.createDataFrame([("A", "x"), ("B", "y")], "src string, v string")
    df.write.partitionBy("src").parquet(path)
    new = spark.createDataFrame([("B", "n1"), ("B", "n2"), ("A", "ignored")], df.schema)
    got = sorted(tuple(r) for r in overwrite_static(new, path, {"src": "B"}).select("src", "v").collect())
    assert got == [("A", "x"), ("B", "n1"), ("B", "n2")]


def test_rate_function_from_sql_equals_dataframe_result(spark):
    folder = data_folder("sf0.01")
    df = fq.rate_on_date(spark, folder)
    df.createOrReplaceTempView("rate_probes")
    via_sql = spark.sql("SELECT from_ccy, to_ccy, on_date, rate_on(from_ccy, to_ccy, on_date) AS rate FROM rate_probes")
    assert sorted(map(tuple, via_sql.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_distinct_estimates_within_ten_percent_and_exact_when_small(spark):
    items = Tables(spark, data_folder("sf0.1")).ledger_items
    exact = {r.column_name: r.distinct_count - (1 if r.null_count else 0)
             for r in profile.distinct_value_counts(items).collect()}
    for r in profile.distinct_value_estimates(items).collect():
        e = exact[r.column_name]
        if e < 100:
            assert r.estimate == e, r.column_name
        else:
            assert abs(r.estimate - e) <= 0.1 * e, r.column_name


def test_snapshot_round_trip(spark):
    folder = data_folder("odd")
    back = eq.snapshot_write(spark, folder)
    devices = eq.device_dimension(spark, folder)
    cols = eq.SNAPSHOT_COLUMNS
    text = devices.select(*[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c == "modified_ts"
                            else F.col(c).cast("string").alias(c) for c in cols])
    flat = text.select(*[F.regexp_replace(c, "[\\x1f\\n\\r]", " ").alias(c) for c in cols])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)


def test_publish_then_decode_loses_nothing(spark):
    folder = data_folder("sf0.01")
    messages = eq.change_publish(spark, folder)
    import datetime as dt

    m = messages.select(F.monotonically_increasing_id().alias("msg_offset"), "topic",
                        F.lit(0).alias("partition_no"), "msg_key", "value",
                        F.lit(dt.datetime(2016, 1, 1)).cast("timestamp").alias("published_ts"))
    rows, rejects = decode_messages(m)
    assert rejects.count() == 0
    events = eq.event_dimension(spark, folder)
    fields = eq.EVENT_FIELDS
    expected = events.select(F.array(*[
        F.date_format(c, "yyyy-MM-dd HH:mm:ss") if c in ("event_ts", "modified_ts") else F.col(c).cast("string")
        for c in fields]).alias("fields"))
    got = sorted((tuple(r.fields) for r in rows.collect()), key=repr)
    want = sorted((tuple(r.fields) for r in expected.collect()), key=repr)
    assert got == want
    assert {r.msg_key: r.row_count for r in messages.collect()} == {
        r.escalation_id: r["count"] for r in events.groupBy("escalation_id").count().collect()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_prune_columns_and_avoid_products(spark):
    folder = data_folder("sf0.01")
    plan = _plan(fq.ledger_balances(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = [line for line in plan.splitlines() if "ledger_items" in line and "ReadSchema" in line][0]
    assert "item_text" not in scan and "local_amt" in scan
    for q in (fq.payables_payments, fq.currency_conversion, eq.escalation_dimension, eq.problem_item_bridge):
        p = _plan(q(spark, folder))
        assert "CartesianProduct" not in p, q.__name__
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, q.__name__


def test_lines_are_deduplicated_on_the_line_key(spark):
    items = Tables(spark, data_folder("odd")).ledger_items
    lines = distinct_lines(items)
    assert lines.count() == items.select("company", "doc_no", "fiscal_year", "line_no").distinct().count()
