"""Merged outages and monthly downtime against second-by-second covering in plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload.operators.intervals import merge_intervals
from starload.plans import escalation_queries as eq
from starload.plans.downtime import item_outages, monthly_downtime
from table_helpers import data_folder


def merged(rows):
    """Stretches per key by one ordered pass."""
    out = []
    for key, start, end in sorted(r for r in rows if None not in r and r[2] > r[1]):
        if out and out[-1][0] == key and start <= out[-1][2]:
            out[-1][2] = max(out[-1][2], end)
        else:
            out.append([key, start, end])
    return sorted(map(tuple, out))


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_a_key_with_most_intervals_is_merged_over_partition_borders(spark, partitions):
    rng = random.Random(partitions)
    start = dt.datetime(2016, 1, 1)
    rows = [(None, start, start), (3, None, start), (3, start, None), (3, start, start)]
    for _ in range(900):
        begin = start + dt.timedelta(minutes=rng.randrange(20_000))
        rows.append((2 if rng.random() < 0.7 else rng.randrange(6), begin, begin + dt.timedelta(minutes=rng.choice([-5, 1, 10, 30, 900]))))
    rows += rows[10:30]
    df = spark.createDataFrame(rows, "key long, start_ts timestamp, end_ts timestamp")
    got = merge_intervals(df, "key", "start_ts", "end_ts", partitions).collect()
    assert sorted(map(tuple, got)) == merged(rows)


def monthly(rows):
    found = defaultdict(lambda: [0, 0])
    for key, start, end in merged(rows):
        month = start.replace(day=1, hour=0, minute=0, second=0)
        while month < end:
            following = (month + dt.timedelta(days=32)).replace(day=1)
            found[key, month.date()][0] += int((min(end, following) - max(start, month)).total_seconds())
            found[key, month.date()][1] += 1
            month = following
    return sorted((*k, *v) for k, v in found.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_downtime_equals_plain_python(spark, folder):
    stream = eq.Stream(spark, data_folder(folder))
    outages = item_outages(stream.decoded, stream.t.config_items)
    got = eq.item_downtime(spark, data_folder(folder))
    assert sorted(map(tuple, got.collect())) == monthly([tuple(r) for r in outages.collect()])
    again = monthly_downtime(outages.unionByName(outages.withColumn("end_ts", F.col("end_ts") - F.expr("INTERVAL 1 SECOND"))))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_outages_are_the_dimensions_rows_of_known_items(spark):
    """The outages' items and times are those of the two dimensions."""
    stream = eq.Stream(spark, data_folder("sf0.01"))
    outages = item_outages(stream.decoded, stream.t.config_items)
    keys = {}
    for r in stream.t.config_items.collect():
        name = r.item_name.strip(" \t").lower()
        keys[name] = min(r.item_key, keys.get(name, r.item_key))
    expected = [(r.item_key, r.start_ts, r.end_ts) for r in stream.availability().collect() if r.item_key > 0]
    expected += [(keys.get((r.item_name or "").strip(" \t").lower(), 0), r.outage_start_ts, r.outage_end_ts) for r in stream.devices().collect()]
    expected = [r for r in expected if r[0] > 0 and None not in r and r[2] > r[1]]
    assert sorted(map(tuple, outages.collect())) == sorted(expected)
