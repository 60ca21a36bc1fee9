"""Operators against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from starload.operators.lookups import lookup_key
from starload.operators.numbering import dense_number
from starload.operators.quality import reconcile
from starload.operators.temporal import asof_rate, period_of_date
from starload.operators.versions import pick_per_key


def test_dense_numbers_are_gap_free_and_independent_of_partitioning(spark):
    rnd = random.Random(7)
    # one hot value holds a third of the rows, the rest are spread
    values = ["hot"] * 300 + [f"v{rnd.randrange(500):04d}" for _ in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "v string").distinct()
    expected = {v: i + 1 for i, v in enumerate(sorted(set(values)))}
    for parts in (1, 3, 17):
        got = {r.v: r.n for r in dense_number(df.repartition(parts), [F.col("v")], "n", partitions=parts).collect()}
        assert got == expected


def test_dense_numbers_within_groups(spark):
    rows = [("a", 3), ("a", 1), ("b", 7), ("a", 2), ("b", 5), (None, 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = [(r.g, r.v, r.n) for r in dense_number(df, [F.col("v")], "n", group=[F.col("g")]).collect()]
    assert sorted(got, key=str) == sorted(
        [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 5, 1), ("b", 7, 2), (None, 4, 1)], key=str)


def _brute_asof(probes, rates, pick):
    out = {}
    for f, t, d in probes:
        cands = [r for r in rates if r[0] == f and r[1] == t and r[2] is not None and r[2] <= d]
        if not cands:
            out[(f, t, d)] = (None, None)
            continue
        best = max(r[2] for r in cands) if pick == "latest" else min(r[2] for r in cands)
        same = [r for r in cands if r[2] == best]
        nn = [r[3] for r in same if r[3] is not None]
        out[(f, t, d)] = (min(nn) if nn else None, best)
    return out


def test_asof_rate_matches_brute_force(spark):
    d = dt.date
    rates = [
        ("EUR", "USD", d(2016, 1, 1), Decimal("1.1")), ("EUR", "USD", d(2016, 2, 1), Decimal("1.2")),
        ("EUR", "USD", d(2016, 2, 1), Decimal("1.15")), ("EUR", "USD", d(2016, 3, 1), None),
        ("EUR", "USD", d(2016, 4, 1), None), ("EUR", "USD", d(2016, 4, 1), Decimal("1.3")),
        ("JPY", "USD", d(2016, 6, 1), Decimal("-110")), ("GBP", "USD", None, Decimal("1.5")),
    ]
    probes = [("EUR", "USD", d(2015, 12, 31)), ("EUR", "USD", d(2016, 1, 1)), ("EUR", "USD", d(2016, 2, 15)),
              ("EUR", "USD", d(2016, 3, 1)), ("EUR", "USD", d(2016, 4, 2)), ("JPY", "USD", d(2016, 7, 1)),
              ("GBP", "USD", d(2016, 7, 1)), ("CHF", "USD", d(2016, 7, 1)), ("EUR", "USD", d(2016, 2, 15))]
    r = spark.createDataFrame(rates, "from_ccy string, to_ccy string, valid_from date, derived_rate decimal(18,9)")
    p = spark.createDataFrame(probes, "from_ccy string, to_ccy string, on_date date")
    for pick in ("latest", "earliest"):
        got = {(x.from_ccy, x.to_ccy, x.on_date): (x.rate, x.valid_from)
               for x in asof_rate(p, r.where(F.col("valid_from").isNotNull()), pick).collect()}
        want = _brute_asof(set(probes), rates, pick)
        assert got == want, pick


def test_period_range_join_is_inclusive_and_skips_special_periods(spark):
    cal = spark.createDataFrame([
        ("P1", "S", "1", "2016", "2016-01-01 00:00:00", "2016-01-31 23:59:59", "K4"),
        ("P2", "S", "2", "2016", "2016-02-01 00:00:00", "2016-02-29 23:59:59", "K4"),
        ("P13", "S", "13", "2016", "2016-12-31 00:00:00", "2016-12-31 23:59:59", "K4"),
        ("P12", "S", " 12", "2016", "2016-12-01 00:00:00", "2016-12-31 23:59:59", "K4"),
        ("PX", "S", "3", "2016", None, "2016-03-31 23:59:59", "K4"),
    ], "period_id string, source_system string, period_no string, fiscal_year string, start_ts string, end_ts string, "
       "variant string")
    keys = spark.createDataFrame([
        ("S", "K4", dt.date(2016, 1, 31)), ("S", "K4", dt.date(2016, 2, 1)), ("S", "K4", dt.date(2016, 12, 31)),
        ("S", "K4", dt.date(2016, 3, 5)), ("S", "V3", dt.date(2016, 1, 5)),
    ], "source_system string, variant string, on_date date")
    got = {r.on_date: (r.period_id, r.period_no) for r in period_of_date(keys, cal).where("variant = 'K4'").collect()}
    assert got == {dt.date(2016, 1, 31): ("P1", 1), dt.date(2016, 2, 1): ("P2", 2),
                   dt.date(2016, 12, 31): ("P12", 12), dt.date(2016, 3, 5): (None, None)}
    assert period_of_date(keys, cal).count() == 5


def test_lookup_keeps_row_count_and_uses_sentinels(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",)], "k string")
    dim = spark.createDataFrame([("a", 5), ("a", 3), ("b", 9)], "k2 string, v long")
    got = [(r.k, r.key) for r in lookup_key(facts, dim, "k", "k2", "v", "key").collect()]
    assert sorted(got, key=str) == sorted([("a", 3), ("a", 3), ("b", 9), (None, -2), ("z", 0)], key=str)


def test_pick_per_key_on_a_hot_key(spark):
    rows = [("hot", i, f"x{i}") for i in range(2000)] + [("cold", 1, "c")]
    df = spark.createDataFrame(rows, "k string, v int, p string").repartition(8)
    got = {r.k: (r.v, r.p) for r in pick_per_key(df, ["k"], [F.col("v")], "max").collect()}
    assert got == {"hot": (1999, "x1999"), "cold": (1, "c")}


def test_reconcile_counts_each_status(spark):
    actual = spark.createDataFrame([("1", "a"), ("2", None), ("3", "c"), ("5", "e")], "id string, t string")
    expected = spark.createDataFrame([("1", "a"), ("2", None), ("3", "x"), ("4", "d")], "id string, t string")
    got = {r.status: r.row_count for r in reconcile(actual, expected, "id", ["t"]).collect()}
    assert got == {"equal": 2, "different": 1, "missing": 1, "extra": 1}
