"""The ledger line fact against the lines themselves."""

from __future__ import annotations

from starload.plans import finance_queries as fq
from table_helpers import data_folder, duck


def test_line_fact_has_one_row_per_line_with_seven_keys(spark):
    folder = data_folder("sf0.01")
    rows = fq.gl_line_fact(spark, folder).collect()
    members = {(r.dimension, r.source_system, r.code): r.member_key for r in fq.line_code_dimensions(spark, folder).collect()}
    lines = duck(folder).execute("""
        SELECT DISTINCT l.company, l.doc_no, l.fiscal_year, l.line_no, l.segment, l.currency, c.currency,
               l.profit_centre, c.controlling_area
        FROM ledger_items l JOIN companies c USING (company)""").fetchall()
    by_line = {tuple(r[:4]): r[4:] for r in lines}
    assert len(rows) == len(lines) == len({r.line_id for r in rows})

    def code(*parts, between=""):
        return between.join(parts) if all(p and p.strip(" \t") for p in parts) else None

    known = {"segment": 0, "currency": 0, "entity": 0, "centre": 0}
    for r in rows:
        segment, currency, local, centre, area = by_line[r.company, r.doc_no, r.fiscal_year, r.line_no]
        unknown = -int(r.source_system)
        for key in ("account_key", "attribute_key", "period_key"):
            assert r[key] == unknown or r[key] > 0
        for dimension, key, value in [("segment", r.segment_key, code(segment)), ("entity", r.entity_key, r.company),
                                      ("currency", r.currency_key, code(local, currency, between="/")),
                                      ("centre", r.profit_centre_key, code(area, centre))]:
            assert key == members.get((dimension, r.source_system, value), unknown)
            known[dimension] += key > 0
    assert all(n > 0.8 * len(rows) for n in known.values()), known
