"""Code dimensions and reports of the finance star against plain Python over the tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from starload.plans import finance_queries as fq
from starload.plans.finance_load import FinanceLoad
from table_helpers import data_folder, duck


def blank(text):
    return text is None or not text.strip(" \t")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_items_by_age(spark, folder):
    day, found = dt.date(2016, 12, 31), {}
    lines = duck(data_folder(folder)).execute("""SELECT DISTINCT company, doc_no, fiscal_year, line_no, party_type, party, posted_on,
        clearing_date, doc_date, local_amt FROM ledger_items""").fetchall()
    for company, _, _, _, kind, party, posted, cleared, made, amount in lines:
        if kind in ("D", "K") and posted <= day and (cleared is None or cleared > day):
            age = (day - made).days
            bucket = "0-30" if age <= 30 else "31-60" if age <= 60 else "61-90" if age <= 90 else "91+"
            total, n, oldest = found.get((company, kind, party, bucket), (Decimal("0.00"), 0, made))
            found[company, kind, party, bucket] = (total + (amount or 0), n + 1, min(oldest, made))
    got = fq.open_item_ageing(spark, data_folder(folder)).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == found and len(got) == len(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_code_dimensions(spark, folder):
    load = FinanceLoad(spark, data_folder(folder))
    posted = {r.transaction_id: r.source_system for r in load.get("accounting_transactions").collect()}
    names = defaultdict(list)
    for r in load.get("business_segments").collect():
        names["segment", r.segment_code].append(r.description)
    entities = load.get("legal_entities").collect()
    for r in entities:
        names["entity", r.entity_no].append(r.name)
    codes, sources = defaultdict(set), set()
    for line in duck(data_folder(folder)).execute("""SELECT DISTINCT l.company || l.doc_no || l.fiscal_year, l.segment, c.currency, l.currency,
            l.company, c.controlling_area, l.profit_centre FROM ledger_items l JOIN companies c USING (company)""").fetchall():
        key, segment, local, currency, company, area, centre = line
        if key not in posted:
            continue
        sources.add(posted[key])
        for dimension, parts, between in [("segment", [segment], ""), ("currency", [local, currency], "/"), ("centre", [area, centre], ""),
                                          ("entity", [company if company in {e.entity_no for e in entities} else None], "")]:
            if not any(map(blank, parts)) and between.join(parts) != "?":
                codes[dimension, posted[key]].add(between.join(parts))
    expected = [(d, s, -int(s), "?", "NO VALUE") for s in sources for d in ("segment", "currency", "entity", "centre")]
    for (dimension, source), found in codes.items():
        for n, code in enumerate(sorted(found, key=str.encode), 1):
            known = [x for x in names[dimension, code] if x is not None]
            expected.append((dimension, source, int(source.ljust(18, "0")) + n, code, min(known, key=str.encode) if known else "NO VALUE"))
    assert sorted(map(tuple, fq.line_code_dimensions(spark, data_folder(folder)).collect())) == sorted(expected)


def test_every_level_of_the_result_report_adds_up(spark):
    folder = data_folder("sf0.01")
    load = FinanceLoad(spark, folder, write_all=True)
    periods = {r.period_key: (r.fiscal_year, r.quarter) for r in load.get("period_dimension").collect()}
    codes = {(r.dimension, r.member_key): r.code for r in load.get("line_code_dimensions").collect()}
    expected = defaultdict(lambda: [Decimal(0), 0])
    for r in fq.gl_line_fact(spark, folder).collect():
        amount = r.derived_group_amt if not r.group_amt else r.group_amt
        group = (*periods.get(r.period_key, ("?", "?")), codes.get(("entity", r.entity_key), "?"), codes.get(("segment", r.segment_key), "?"))
        for level in range(5):
            total = expected[(level, *group[:level], *[None] * (4 - level))]
            total[0] += amount or 0
            total[1] += 1
    got = fq.group_result_report(spark, folder).collect()
    assert {tuple(r[:5]): [r.group_total, r.line_count] for r in got} == expected and len(got) == len(expected)
