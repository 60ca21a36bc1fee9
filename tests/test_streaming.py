"""Change-stream decoding, the micro-batch mart, pairing state and change classes."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from table_helpers import data_folder
from starload.plans import escalation_queries as eq
from starload.plans import escalations as esc
from starload.sources.tables import CHANGE_MESSAGES_SCHEMA
from starload.streaming.changes import classify_device_rows
from starload.streaming.decode import FIELD_COUNTS, decode_messages
from starload.streaming.pairing import pair_events, pairs_batch


def _messages(spark, values):
    import datetime as dt

    rows = [(i, t, 0, None, v, dt.datetime(2016, 1, 1, 0, 0, i)) for i, (t, v) in enumerate(values)]
    return spark.createDataFrame(rows, CHANGE_MESSAGES_SCHEMA)


def test_decode_accepts_only_strict_rows_of_text(spark):
    # made-up message values for the test
    good = '[["ESC1", " 1 ", "NULL", null], ["ESC1", "2", "\\tx\\n", "a,b|c"]]'
    values = [
        ("esc_knowledge", good),
        ("esc_knowledge", '[["ESC1", "1", "2"]]'),            # wrong field count
        ("esc_knowledge", '[("ESC1", "1", "2", "x")]'),       # Python literal
        ("esc_knowledge", '[["ESC1", "1", "2", "x"]'),        # cut off
        ("esc_knowledge", '[["ESC1", 1, "2", "x"]]'),         # number element
        ("esc_knowledge", '[["ESC1", "1", "2", "x"]] x'),     # trailing garbage
        ("esc_knowledge", '[["ESC1", "1", "2", "x"]]]'),      # trailing bracket
        ("esc_unknown", '[["ESC1"]]'),                        # unknown topic
        ("esc_knowledge", "[]"),                              # no rows, valid
    ]
    rows, rejects = decode_messages(_messages(spark, values))
    got = [(r.msg_offset, r.row_no, r.fields) for r in rows.orderBy("msg_offset", "row_no").collect()]
    assert got == [(0, 1, ["ESC1", "1", None, None]), (0, 2, ["ESC1", "2", "x", "a,b|c"])]
    reasons = {r.msg_offset: r.reason for r in rejects.collect()}
    assert reasons == {1: "wrong field count", 2: "not json", 3: "not json", 4: "not rows of text", 5: "not json",
                       6: "not json", 7: "unknown topic"}


def _python_decode(messages):
    """Brute force: strict JSON with the standard library, once per offset."""
    def no_constants(x):
        raise ValueError(x)

    out, seen = {}, set()
    for off, topic, value in messages:
        if off in seen:
            continue
        seen.add(off)
        try:
            data = json.loads(value, parse_constant=no_constants)
        except (ValueError, TypeError):
            continue
        n = FIELD_COUNTS.get(topic)
        if n is None or not isinstance(data, list) or not all(
                isinstance(r, list) and len(r) == n and all(x is None or isinstance(x, str) for x in r) for r in data):
            continue
        for i, r in enumerate(data, 1):
            cleaned = []
            for x in r:
                s = None if x is None else x.strip(" \t\r\n")
                cleaned.append(None if s == "NULL" else s)
            out[(off, i)] = tuple(cleaned)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, folder):
    m = spark.read.parquet(os.path.join(data_folder(folder), "change_messages.parquet"))
    want = _python_decode([(r.msg_offset, r.topic, r.value) for r in m.collect()])
    rows, _ = decode_messages(m)
    got = {(r.msg_offset, r.row_no): tuple(r.fields) for r in rows.collect()}
    assert got == want


def _split_into_files(spark, folder, parts):
    src = tempfile.mkdtemp(prefix="landing-", dir=tempfile.gettempdir())
    m = spark.read.parquet(os.path.join(folder, "change_messages.parquet"))
    top = m.agg(F.max("msg_offset")).first()[0] + 1
    for i in range(parts):
        part = m.where((F.col("msg_offset") * parts / top).cast("int") == i)
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i:03d}"))
    return src


BATCH_FORMS = {
    "escalation_dimension": eq.escalation_dimension, "device_dimension": eq.device_dimension,
    "event_dimension": eq.event_dimension, "availability_dimension": eq.availability_dimension,
    "action_dimension": eq.action_dimension, "capacity_issue_dimension": eq.capacity_issue_dimension,
    "knowledge_update_dimension": eq.knowledge_update_dimension,
    "restart_service_dimension": eq.restart_service_dimension, "knowledge_update_fact": eq.knowledge_update_fact,
    "restart_fact": eq.restart_fact, "problem_item_bridge": eq.problem_item_bridge, "rejects": eq.message_rejects,
}


def _same(a, b):
    b = b.select(*a.columns)
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def _brute_pairs(events):
    by_key = defaultdict(list)
    for e in events:
        by_key[e[0]].append(e)
    out = []
    for k, evs in by_key.items():
        h = d = None
        fh = fd = False
        n = 0
        for _, off, rno, side in sorted(evs, key=lambda x: (x[1], x[2])):
            if side == "H":
                h, fh = (off, rno), True
            else:
                d, fd = (off, rno), True
            if fh and fd:
                n += 1
                out.append((k, n, h[0], h[1], d[0], d[1]))
                fh = fd = False
    return sorted(out)


def test_pairing_batch_rule_matches_brute_force(spark):
    s = eq.Stream(spark, data_folder("sf0.01"))
    ev = pair_events(s.decoded)
    want = _brute_pairs([(r.escalation_id, r.msg_offset, r.row_no, r.side) for r in ev.collect()])
    got = sorted(tuple(r) for r in pairs_batch(ev).collect())
    assert got == want


def test_change_classes_match_brute_force(spark):
    rows = esc.device_rows(eq.Stream(spark, data_folder("sf0.01")).decoded)
    classified = classify_device_rows(rows).collect()
    stored = {}
    want = defaultdict(int)
    cols = esc.DEVICE_COLUMNS
    for r in sorted(classified, key=lambda r: (r.msg_offset, r.row_no)):
        rank = (r.modified_ts is not None, r.modified_ts or __import__("datetime").datetime(1970, 1, 1))
        content = tuple(r[c] for c in cols)
        prev = stored.get(r.device_id)
        if prev is None:
            cls = "insert"
        elif prev[0] > rank:
            cls = "stale"
        elif prev[1] == content:
            cls = "unchanged"
        else:
            cls = "update"
        if cls != "stale":
            stored[r.device_id] = (rank, content)
        want[cls] += 1
        assert r["class"] == cls
    got = {r["class"]: r.row_count for r in eq.change_classification(spark, data_folder("sf0.01")).collect()}
    assert got == dict(want)


def test_late_rows_match_brute_force(spark):
    s = eq.Stream(spark, data_folder("sf0.01"))
    want = {}
    for topic, key in eq.BUSINESS_KEYS.items():
        from starload.streaming.decode import topic_rows

        r = topic_rows(s.decoded, topic).select(key, "msg_offset", "row_no", F.try_to_timestamp(
            F.col("modified_ts"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts")).where(
            F.col(key).isNotNull() & F.col("ts").isNotNull()).collect()
        best, late, lag = {}, 0, None
        for x in sorted(r, key=lambda x: (x.msg_offset, x.row_no)):
            b = best.get(x[key])
            if b is not None and b > x.ts:
                late += 1
                sec = int((b - x.ts).total_seconds())
                lag = sec if lag is None else max(lag, sec)
            best[x[key]] = x.ts if b is None else max(b, x.ts)
        want[topic] = (len(r), late, lag)
    got = {r.topic: (r.rows, r.late_rows, r.max_lag_seconds) for r in eq.late_row_report(spark, data_folder("sf0.01")).collect()}
    assert got == want


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_a_hot_escalations_pairs_follow_the_rule_over_range_borders(spark, partitions):
    import random

    rng = random.Random(partitions)
    events = [(rng.choice(["E1", "E1", "E1", "E1", "E2", "E3"]), k // 3, k % 3, rng.choice("HHD")) for k in range(900)]
    expected, state = [], {}
    for key, offset, row, side in events:
        held, flags, n = state.setdefault(key, ({}, set(), [0]))
        held[side] = (offset, row)
        flags.add(side)
        if len(flags) == 2:
            n[0] += 1
            expected.append((key, n[0], *held["H"], *held["D"]))
            flags.clear()
    df = spark.createDataFrame(events, "escalation_id string, msg_offset long, row_no int, side string").repartition(4)
    assert sorted(map(tuple, pairs_batch(df, partitions).collect())) == sorted(expected)
    assert pairs_batch(df.limit(0), partitions).collect() == []
