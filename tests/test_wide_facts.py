"""The wide escalation facts against plain Python over the same messages, and audit columns."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from starload.operators.conform import audit_columns
from starload.plans import escalation_queries as eq
from starload.streaming.decode import TOPIC_FIELDS
from table_helpers import data_folder, duck

PAD = " \t"


def current_rows(con, topic: str, key: str) -> dict[str, dict]:
    """The newest version of every record of a topic, worked out with ``json``."""
    newest = {}
    fields = TOPIC_FIELDS[topic]
    for offset, value in sorted(set(con.execute(
            "SELECT msg_offset, value FROM change_messages WHERE topic = ?", [topic]).fetchall())):
        try:
            rows = json.loads(value)
        except ValueError:
            continue
        if not isinstance(rows, list) or any(not isinstance(r, list) or len(r) != len(fields) for r in rows):
            continue
        for place, row in enumerate(rows):
            clean = [None if x is None or x.strip() == "NULL" else x.strip() for x in row]
            record = dict(zip(fields, clean))
            try:
                dt.datetime.strptime(record["modified_ts"] or "", "%Y-%m-%d %H:%M:%S")
                rank = (record["modified_ts"], offset, place)
            except ValueError:
                rank = ("", offset, place)
            if record[key] and (record[key] not in newest or rank > newest[record[key]][0]):
                newest[record[key]] = (rank, record)
    return {k: r for k, (_, r) in newest.items()}


def master_keys(con, domain: str) -> dict[str, int]:
    return dict(con.execute("SELECT code, min(master_key) FROM esc_masters WHERE domain = ? AND code IS NOT NULL GROUP BY code",
                            [domain]).fetchall())


def code_keys(con, domain: str) -> dict[str, int]:
    return dict(con.execute("SELECT code, min(code_key) FROM code_values WHERE domain = ? GROUP BY code", [domain]).fetchall())


def key_of(keys: dict[str, int], code: str | None) -> int:
    return keys.get(code, 0) if code else -2


def day_of(text: str | None) -> int | None:
    return int(text[:10].replace("-", "")) if text else None


@pytest.fixture(scope="module")
def con():
    folder = data_folder("sf0.01")
    con = duck(folder)
    for t in ("esc_masters", "esc_details"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_escalation_fact(spark, con):
    fact = eq.escalation_fact(spark, data_folder("sf0.01"))
    assert len(fact.columns) == 46
    rows = {r.escalation_id: r for r in fact.collect()}
    headers = current_rows(con, "esc_header", "escalation_id")
    assert rows.keys() == headers.keys() and fact.count() == len(headers)
    masters = {d: master_keys(con, d) for d in ("group", "service", "incident", "change", "problem", "qualifier", "process")}
    causes = dict(con.execute("SELECT escalation_id, cause_id FROM esc_details").fetchall())
    grades = {code: grade for code, grade in con.execute(
        "SELECT code, grade FROM esc_masters WHERE domain = 'problem' ORDER BY master_key DESC").fetchall()}
    status = code_keys(con, "esc_status")
    for i, h in headers.items():
        r = rows[i]
        cause = (causes.get(i) or "").strip(PAD) or None
        assert (r.group_key, r.service_key, r.incident_key, r.change_key, r.problem_key, r.cause_key) == tuple(
            key_of(masters[d], c) for d, c in [("group", h["group_name"]), ("service", h["service_id"]),
                                               ("incident", h["incident_id"]), ("change", h["change_id"]),
                                               ("problem", h["problem_id"]), ("problem", cause)])
        assert r.cause_qualifier_key == key_of(masters["qualifier"], grades.get(cause))
        assert r.status_key == key_of(status, h["status_code"])
        assert r.process_key == masters["process"]["Major Incident Management"]
        assert (r.opened_day, r.closed_day, r.next_meeting_day) == tuple(
            day_of(h[c]) for c in ("opened_ts", "closed_ts", "next_meeting_ts"))
        assert r.closed_count == (1 if h["closed_ts"] else 0)


def test_device_fact(spark, con):
    fact = eq.device_fact(spark, data_folder("sf0.01"))
    assert len(fact.columns) == 42
    found = fact.collect()
    rows = {str(r.device_id): r for r in found}
    devices, headers = current_rows(con, "esc_device", "device_id"), current_rows(con, "esc_header", "escalation_id")
    assert rows.keys() == devices.keys() and len(found) == len(devices)
    region, failover, group = code_keys(con, "region"), code_keys(con, "failover"), master_keys(con, "group")
    application = master_keys(con, "application")
    orgs = {str(k): k for k, in con.execute("SELECT org_key FROM org_nodes").fetchall()}
    for i, d in devices.items():
        r, h = rows[i], headers.get(d["escalation_id"])
        assert (r.region_key, r.failover_key) == (key_of(region, d["region_code"]), key_of(failover, d["failover_code"]))
        assert r.asset_org_key == key_of(orgs, d["asset_org_id"])
        assert r.application_key == key_of(application, (d["item_name"] or "").lower())
        assert r.group_key == (key_of(group, h["group_name"]) if h else 0)
        assert r.requested_day == (day_of(h["requested_ts"]) if h else None)


def test_durations_in_minutes(spark, con):
    headers = current_rows(con, "esc_header", "escalation_id")
    for r in eq.escalation_durations(spark, data_folder("sf0.01")).collect():
        h = {k: dt.datetime.fromisoformat(v) for k, v in headers[r.escalation_id].items() if k.endswith("_ts") and v}
        for name, start, end in [("minutes_to_open", "discovered_ts", "opened_ts"), ("minutes_to_close", "opened_ts", "closed_ts")]:
            whole = int((h[end] - h[start]).total_seconds() / 60) if start in h and end in h else None
            assert r[name] == whole


def test_audit_columns_keep_earlier_values(spark):
    schema = "id int, row_checksum string"
    first = audit_columns(spark.createDataFrame([(1, "a"), (2, "b")], schema), "s", "job1", "2016-01-01 00:00:00")
    rows = spark.createDataFrame([(1, "a"), (2, "c"), (3, "d")], schema)
    second = audit_columns(rows, "s", "job2", "2016-01-02 00:00:00", first, ["id"])
    assert second.columns == first.columns
    assert [(r.id, r.created_by, r.created_ts.day, r.job_id, r.updated_ts.day) for r in second.orderBy("id").collect()] == [
        (1, "job1", 1, "job1", 1), (2, "job1", 1, "job2", 2), (3, "job2", 2, "job2", 2)]
