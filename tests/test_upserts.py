"""Upserts that stop while they publish, and batches that are delivered again."""

import os
import tempfile

import pytest
from starload.plans import escalations as esc


def versions(spark, keys, text="a", offset=0):
    """Made-up newest versions of some keys, which arrived in the given order."""
    rows = [(k, text, None, offset + n, 1, offset + n, 1) for n, k in enumerate(keys)]
    return spark.createDataFrame(rows, "id long, text string, modified_ts timestamp, msg_offset long, row_no int, first_offset long, first_row_no int")


def keys_of(spark, out):
    return {r.id: r.key for r in spark.read.parquet(os.path.join(out, "table")).collect()}


def test_bridge_numbers_combinations_by_first_arrival(spark):
    """Three made-up combinations of unknown escalations: the pair at key 0 takes the lowest number."""
    rows = [(k, "esc_problem_item", 1, None, [e, "1", item]) for k, (e, item) in enumerate([("E1", "x"), ("E2", "x"), ("E3", "y"), ("E1", "x")])]
    decoded = spark.createDataFrame(rows, "msg_offset long, topic string, row_no int, published_ts timestamp, fields array<string>")
    items = spark.createDataFrame([(7, "x"), (8, "y")], "item_key long, item_name string")

    def bridge(known):
        return sorted(map(tuple, esc.problem_item_bridge(decoded, spark.createDataFrame(known, "escalation_id string, escalation_key long"), items).collect()))

    assert bridge([]) == [(1, 0, 7), (3, 0, 8)]
    assert bridge([("E3", 5)]) == [(1, 0, 7), (3, 5, 8)]
    assert bridge([("E3", 5), ("E2", 6)]) == [(1, 0, 7), (2, 6, 7), (3, 5, 8)]
