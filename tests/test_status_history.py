"""The streamed status history against spans worked out in plain Python."""

import datetime as dt
import json
import os
import random
import tempfile

from starload.operators.spans import value_spans
from starload.streaming.decode import TOPIC_FIELDS
from starload.streaming.history import run_status_history
from starload.sources.tables import CHANGE_MESSAGES_SCHEMA

START = dt.datetime(2016, 1, 1)


def spans_of(versions):
    """Spans of ``{(key, time): value}``: key, number, value, from, to, versions."""
    out = []
    for (key, at), value in sorted(versions.items()):
        if out and out[-1][0] == key:
            if out[-1][2] == value:
                out[-1][5] += 1
                continue
            out[-1][4] = at
        out.append([key, out[-1][1] + 1 if out and out[-1][0] == key else 1, value, at, None, 1])
    return sorted(map(tuple, out))


def test_spans_of_a_key_with_most_versions(spark):
    rng = random.Random(5)
    versions = {("a" if rng.random() < 0.8 else rng.choice("bcd"), START + dt.timedelta(minutes=rng.randrange(5000))): rng.choice([None, 1, 1, 2])
                for _ in range(1500)}
    df = spark.createDataFrame([(*k, v) for k, v in versions.items()], "id string, at timestamp, status int")
    assert sorted(map(tuple, value_spans(df, "id", "at", "status").collect())) == spans_of(versions)


def header(escalation, status, modified):
    """A made-up header row with the fields that the history reads."""
    row = dict.fromkeys(TOPIC_FIELDS["esc_header"])
    return list((row | {"escalation_id": escalation, "status_code": status, "modified_ts": modified}).values())


def test_late_versions_split_and_join_spans_across_restarts(spark):
    landing, out = tempfile.mkdtemp(prefix="history-in-"), tempfile.mkdtemp(prefix="history-out-")

    def minute(n):
        return str(START + dt.timedelta(minutes=n))

    deliveries = [
        [("E1", "1", minute(0)), ("E1", "1", minute(10)), ("E1", "2", minute(20)), ("E2", "x", minute(5)), (None, "1", minute(1)), ("E1", "1", "soon")],
        [("E1", "3", minute(5)), ("E3", None, minute(0))],  # splits the first span
        [("E1", "1", minute(5)), ("E2", None, minute(1)), ("E1", "1", minute(30))],  # replaces a version and joins the span again
    ]
    expected = {}
    for n, rows in enumerate(deliveries):
        message = (n, json.dumps([header(*r) for r in rows]))
        fields = [f.name for f in CHANGE_MESSAGES_SCHEMA]
        given = {"msg_offset": message[0], "value": message[1], "topic": "esc_header", "partition_no": 0, "published_ts": START}
        batch = spark.createDataFrame([tuple(given.get(f) for f in fields)] * 2, CHANGE_MESSAGES_SCHEMA)
        batch.coalesce(1).write.parquet(os.path.join(landing, f"part{n}"))
        history = run_status_history(spark, os.path.join(landing, "part*"), out)
        for escalation, status, modified in rows:
            if escalation and modified != "soon":
                expected[escalation, dt.datetime.fromisoformat(modified)] = int(status) if (status or "").isdigit() else None
        got = history.spans().collect()
        assert sorted((*r[:5], r.versions) for r in got) == spans_of(expected)
        assert all(r.duration_seconds == (r.valid_to and (r.valid_to - r.valid_from).total_seconds()) for r in got)
    spans = os.path.join(out, "spans")
    files = {f for _, _, names in os.walk(spans) for f in names}
    history.process(spark.read.parquet(os.path.join(landing, "part1")), 7)  # delivered again
    assert {f for _, _, names in os.walk(spans) for f in names} == files
