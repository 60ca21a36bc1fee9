"""Reports on current escalation rows against plain Python over the same messages."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.plans import escalation_queries as eq
from table_helpers import data_folder, duck
from test_wide_facts import current_rows


@pytest.fixture(scope="module")
def con():
    return duck(data_folder("sf0.01"))


def test_open_escalations_by_day(spark, con):
    headers = [h for h in current_rows(con, "esc_header", "escalation_id").values()
               if h["deleted_flag"] != "t" and h["opened_ts"]]
    spans = [(h["opened_ts"][:10], max(h["opened_ts"][:10], h["closed_ts"][:10]) if h["closed_ts"] else None) for h in headers]
    first = dt.date.fromisoformat(min(o for o, _ in spans))
    last = dt.date.fromisoformat(max(h["modified_ts"][:10] for h in headers if h["modified_ts"]))
    expected = {}
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        expected[day] = sum(o <= str(day) and (c is None or c > str(day)) for o, c in spans)
    assert {r.day: r.open_count for r in eq.open_escalations_by_day(spark, data_folder("sf0.01")).collect()} == expected


def test_latest_action_owner(spark, con):
    latest = {}
    for a in current_rows(con, "esc_action", "action_id").values():
        rank = (a["modified_ts"] or "", int(a["action_id"]))
        if a["escalation_id"] and rank > latest.get(a["escalation_id"], (("", -1),))[0]:
            latest[a["escalation_id"]] = (rank, a["owner_email"])
    people = {}
    for email, status, key in con.execute("SELECT email, status, person_key FROM people WHERE email IS NOT NULL").fetchall():
        rank = (status is None, status or "", -key)
        people[email.strip().lower()] = min(people.get(email.strip().lower(), rank), rank)
    rows = eq.latest_action_owner(spark, data_folder("sf0.01")).collect()
    assert {r.escalation_id for r in rows} == current_rows(con, "esc_header", "escalation_id").keys()
    for r in rows:
        rank, email = latest.get(r.escalation_id, ((None, None), None))
        assert (r.action_id, r.owner_email) == (rank[1], email)
        assert r.person_key == (-2 if email is None else -people[email.lower()][2] if email.lower() in people else 0)


def test_user_function_on_every_device(spark, con):
    devices = current_rows(con, "esc_device", "device_id")
    rows = {str(r.device_id): (r.ready_flag, r.ready_yn) for r in eq.user_function_apply(spark, data_folder("sf0.01")).collect()}
    assert rows == {i: (d["ready_flag"], {"t": "y", "f": "n"}.get(d["ready_flag"])) for i, d in devices.items()}
