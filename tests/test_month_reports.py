"""Month-end revaluation and the support group report against plain Python over the tables."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starload.plans import escalation_queries as eq
from starload.plans import finance_queries as fq
from table_helpers import data_folder, duck


def months(first, last):
    """First days of the months from one date to another."""
    day = first.replace(day=1)
    while day <= last:
        yield day
        day = (day + dt.timedelta(days=31)).replace(day=1)


def month_after(day):
    return (day.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_items_are_valued_at_every_month_end(spark, folder):
    con = duck(data_folder(folder))
    rates = defaultdict(list)
    for r in fq.rate_file_load(spark, data_folder(folder)).where("rate_type = 'M' and valid_from is not null").collect():
        worst = r.derived_rate is None
        rates[r.from_ccy, r.to_ccy].append((r.valid_from, not worst, -(r.derived_rate or 0), r.derived_rate))
    first, last = con.execute("SELECT min(posted_on), max(posted_on) FROM ledger_items").fetchone()
    ends = [month_after(m) - dt.timedelta(days=1) for m in months(first, last)]
    lines = con.execute("""SELECT DISTINCT l.company, doc_no, fiscal_year, line_no, party_type, l.currency, c.currency, posted_on, clearing_date,
        txn_amt, local_amt FROM ledger_items l JOIN companies c USING (company) WHERE party_type IN ('D', 'K')""").fetchall()
    found, cents = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)]), Decimal("0.01")
    chosen = {}
    for company, _, _, _, kind, currency, local, posted, cleared, amount, book in lines:
        if not (currency or "").strip() or not (local or "").strip() or currency == local:
            continue
        for end in ends:
            if posted > end or (cleared is not None and cleared <= end):
                continue
            if (currency, local, end) not in chosen:
                rate = max((r for r in rates[currency, local] if r[0] <= end), default=[None], key=lambda r: r[:3])[-1]
                if rate is not None and rate < 0:
                    rate = (1 / -rate).quantize(Decimal("1e-9"), ROUND_HALF_UP)
                chosen[currency, local, end] = rate
            rate, total = chosen[currency, local, end], found[end, company, kind, currency]
            total[0] += 1
            if not rate or not book:
                total[1] += 1
            else:
                total[2] += book
                total[3] += (amount * rate).quantize(cents, ROUND_HALF_UP)
    got = fq.open_item_revaluation(spark, data_folder(folder)).collect()
    assert found and {tuple(r[:4]): list(r[4:8]) for r in got} == found and len(got) == len(found)
    assert all(r.gain == r.month_end_amt - r.book_amt for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_support_groups_by_month(spark, folder):
    columns = ["group_name", "deleted", "opened_ts", "restored_ts", "closed_ts", "modified_ts"]
    headers = eq.Stream(spark, data_folder(folder)).escalations(full=True).select(*columns).collect()
    headers = [r for r in headers if r.deleted != "y" and r.opened_ts]
    expected = {}
    last = max(r.modified_ts for r in headers if r.modified_ts).date()
    for month in months(min(r.opened_ts for r in headers).date(), last):
        end = dt.datetime.combine(month_after(month), dt.time())
        for group in {r.group_name for r in headers}:
            rows = [r for r in headers if r.group_name == group]
            opened = sum(r.opened_ts.date().replace(day=1) == month for r in rows)
            times = sorted(int((r.restored_ts - r.opened_ts).total_seconds() / 60) for r in rows
                           if r.restored_ts and r.restored_ts.date().replace(day=1) == month)
            still = sum(r.opened_ts < end and (r.closed_ts is None or r.closed_ts >= end) for r in rows)
            if opened or times or still:
                ranks = [times[-(-len(times) * p // 10) - 1] if times else None for p in (5, 9)]
                expected[month, group] = (opened, len(times), still, *ranks)
    got = eq.support_group_report(spark, data_folder(folder)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
    open_by_day = {r.day: r.open_count for r in eq.open_escalations_by_day(spark, data_folder(folder)).collect()}
    for month in {m for m, _ in expected}:
        day = month_after(month) - dt.timedelta(days=1)
        if day in open_by_day:
            assert open_by_day[day] == sum(v[2] for (m, _), v in expected.items() if m == month)
