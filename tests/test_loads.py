"""The whole finance load: dependency order, row counts, and reruns."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from table_helpers import data_folder, duck
from starload.plans import finance_queries as fq
from starload.plans import oracle_sql as sql
from starload.plans.finance_load import LOAD_ORDER, FinanceLoad


def _written_tables(spark, out):
    """Every table folder of a load, read back as a multiset of rows."""
    tables = {}
    for name in sorted(os.listdir(out)):
        path = os.path.join(out, name)
        if os.path.isdir(path) and not name.startswith(("_", ".")):
            tables[name] = Counter(map(tuple, spark.read.parquet(path).collect()))
    return tables


def test_rerun_leaves_every_table_identical(spark):
    folder = data_folder("odd")
    out = tempfile.mkdtemp(prefix="finance-", dir=tempfile.gettempdir())
    counts1 = {r.job: r.row_count for r in FinanceLoad(spark, folder, out_dir=out, write_all=True).run_all().collect()}
    before = _written_tables(spark, out)
    counts2 = {r.job: r.row_count for r in FinanceLoad(spark, folder, out_dir=out, write_all=True).run_all().collect()}
    after = _written_tables(spark, out)
    assert counts1 == counts2
    assert set(before) == set(after) and len(before) >= 16
    for name in before:
        assert after[name] == before[name], name


def test_load_counts_match_each_job(spark):
    folder = data_folder("sf0.01")
    counts = {r.job: r.row_count for r in fq.finance_star_load(spark, folder).collect()}
    assert sorted(counts) == sorted(LOAD_ORDER)
    con = duck(folder)
    for name, statement in [("accounting_transactions", sql.ACCOUNTING_TRANSACTIONS_SQL),
                            ("payables_payments", sql.PAYABLES_PAYMENTS_SQL),
                            ("attribute_dimension", sql.ATTRIBUTE_DIMENSION_SQL),
                            ("code_lists", sql.CODE_LISTS_SQL)]:
        assert counts[name] == len(con.execute(statement).fetchall()), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moving_average_matches_sql_within_float_error(spark, folder):
    path = data_folder(folder)
    got = sorted((r.from_ccy, r.to_ccy, r.valid_from, r.derived_rate, r.avg3)
                 for r in fq.rate_moving_average(spark, path).collect())
    want_sql = f"""
    WITH r AS (SELECT * FROM ({sql.RATE_FILE_LOAD_SQL})
               WHERE rate_type = 'M' AND valid_from IS NOT NULL AND derived_rate IS NOT NULL)
    SELECT from_ccy, to_ccy, valid_from, derived_rate,
           avg(CAST(derived_rate AS DOUBLE)) OVER (PARTITION BY from_ccy, to_ccy ORDER BY valid_from, derived_rate
                                                   ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS avg3
    FROM r"""
    want = sorted(duck(path).execute(want_sql).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert abs(g[4] - w[4]) <= 1e-9 * max(1.0, abs(w[4]))
