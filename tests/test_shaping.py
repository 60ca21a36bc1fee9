"""Partition scans, SQL jobs, keyed lookups, spec coercion, audit columns and
unknown members on small built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from starload.operators.conform import add_unknown_member, audit_columns, conform_to_spec
from starload.sources.tables import run_sql, scan_partition
from starload.sources.writers import materialize_lookup


def test_scan_partition_reads_one_source(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="scan-", dir=tempfile.gettempdir()), "t")
    spark.createDataFrame([("A", 1), ("B", 2)], "source_system string, v int").write.partitionBy(
        "source_system").parquet(path)
    df = scan_partition(spark, path, "B")
    assert [r.v for r in df.collect()] == [2]
    assert "PartitionFilters: [isnotnull(source_system" in df._jdf.queryExecution().executedPlan().toString()


def test_sql_job_with_parameters(spark):
    df = spark.createDataFrame([("1010", 5), ("1020", 7)], "company string, n int")
    out = run_sql(spark, "SELECT company FROM items WHERE n > :limit", {"items": df}, {"limit": 6})
    assert [r.company for r in out.collect()] == ["1020"]


def test_materialized_lookup_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lookup-", dir=tempfile.gettempdir()), "t")
    df = spark.createDataFrame([("b", 2), ("a", 1)], "k string, v int")
    assert sorted(map(tuple, materialize_lookup(df, ["k"], path).collect())) == [("a", 1), ("b", 2)]


def test_conform_to_spec(spark):
    df = spark.createDataFrame([("12.5", "x", "2016-03-01 10:00:00", "2016-03-01 10:00:00"),
                                ("NULL", "NULL", "bad", None)], "a string, b string, c string, d string")
    out = conform_to_spec(df, [("a", "number"), ("b", "char"), ("c", "date"), ("d", "day")]).collect()
    assert out[0].a == Decimal("12.5") and out[0].b == "x" and out[0].c == dt.datetime(2016, 3, 1, 10)
    assert out[0].d == 20160301
    assert (out[1].a, out[1].b, out[1].c, out[1].d) == (None, None, None, None)


def test_audit_columns_pin_run_time(spark):
    df = audit_columns(spark.createDataFrame([(1,)], "x int"), "stream", "job1", "2016-12-31 00:00:00")
    r = df.collect()[0]
    assert (r.source_name, r.job_id, r.deleted, r.created_ts) == ("stream", "job1", "n", dt.datetime(2016, 12, 31))


def test_unknown_member_per_source(spark):
    dim = spark.createDataFrame([(220410100000000001, "A1", "Name", "2204101"), (220410200000000001, "A2", None, "2204102")],
                                "k long, code string, label string, source_system string")
    out = add_unknown_member(dim, "k", "source_system", ["code"], ["label"])
    unknown = sorted(tuple(r) for r in out.where("k < 0").collect())
    assert unknown == [(-2204102, "?", "NO VALUE", "2204102"), (-2204101, "?", "NO VALUE", "2204101")]
