"""DuckDB SQL stating what several queries return, written the plain way
(inequality joins and ranking instead of as-of reductions), over views named after
the input tables. The tests run each statement next to its Spark query."""

from __future__ import annotations

# Padding characters of raw text fields: space and tab.
_PAD = "' ' || chr(9)"


def _blank(c: str) -> str:
    return f"coalesce(trim({c}, {_PAD}), '') = ''"


_TYPED_RATES = f"""
SELECT trim(rate_type, {_PAD}) AS rate_type, trim(from_ccy, {_PAD}) AS from_ccy, trim(to_ccy, {_PAD}) AS to_ccy,
       try_cast(ratio AS DECIMAL(18,9)) AS ratio,
       CAST(try_strptime(valid_from, '%Y-%m-%d') AS DATE) AS valid_from,
       CAST(try_strptime(valid_to, '%Y-%m-%d') AS DATE) AS valid_to,
       try_cast(rate AS DECIMAL(18,9)) AS rate, try_cast(factor AS DECIMAL(18,9)) AS factor,
       CAST(try_strptime(factor_from, '%Y-%m-%d') AS DATE) AS factor_from,
       CAST(try_strptime(factor_to, '%Y-%m-%d') AS DATE) AS factor_to,
       try_cast(derived_rate AS DECIMAL(18,9)) AS derived_rate
FROM fx_rates
"""

_LINES = "SELECT DISTINCT ON (company, doc_no, fiscal_year, line_no) * FROM ledger_items"

_MONTHS = f"""
SELECT period_id, source_system, variant,
       try_cast(trim(period_no, {_PAD}) AS INTEGER) AS pn, try_cast(trim(fiscal_year, {_PAD}) AS INTEGER) AS fy,
       try_strptime(start_ts, '%m-%d-%Y %H:%M:%S') AS s, try_strptime(end_ts, '%m-%d-%Y %H:%M:%S') AS e
FROM fiscal_periods
"""

RATE_FILE_LOAD_SQL = _TYPED_RATES

FISCAL_PERIOD_LOAD_SQL = """
SELECT period_id, source_system, period_no, period_type, period_name, description,
       strftime(try_strptime(start_ts, '%m-%d-%Y %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS start_ts,
       strftime(try_strptime(end_ts, '%m-%d-%Y %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS end_ts,
       fiscal_year,
       strftime(try_strptime(year_start, '%m-%d-%Y %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS year_start,
       half, quarter, month, variant
FROM fiscal_periods
"""

LEDGER_BALANCES_SQL = f"""
WITH lines AS ({_LINES})
SELECT company, account, fiscal_year, period_no,
       CAST(coalesce(sum(CASE WHEN debit_credit = 'S' THEN local_amt END), 0) AS DECIMAL(38,2)) AS debit_total,
       CAST(coalesce(sum(CASE WHEN debit_credit = 'H' THEN local_amt END), 0) AS DECIMAL(38,2)) AS credit_total,
       CAST(coalesce(sum(local_amt), 0) AS DECIMAL(38,2)) AS net_total,
       CAST(count(*) AS BIGINT) AS line_count
FROM lines GROUP BY company, account, fiscal_year, period_no
"""

DENSE_PARTY_KEYS_SQL = """
SELECT party, CAST(row_number() OVER (ORDER BY party) AS BIGINT) AS party_key, line_count
FROM (SELECT party, CAST(count(*) AS BIGINT) AS line_count FROM ledger_items WHERE party IS NOT NULL GROUP BY party)
"""

TOP_OPEN_ITEMS_SQL = f"""
WITH lines AS ({_LINES}),
c AS (SELECT * FROM lines WHERE clearing_date IS NULL AND party_type IN ('D', 'K') AND local_amt IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY abs(local_amt) DESC, company, doc_no, fiscal_year, line_no) AS INTEGER) AS rank,
       company, doc_no, fiscal_year, line_no, party_type, party, local_amt
FROM c ORDER BY rank LIMIT 100
"""

RATE_AS_OF_SQL = f"""
WITH rates AS ({_TYPED_RATES}),
probes AS (SELECT DISTINCT currency, posted_on FROM ledger_items WHERE currency IS NOT NULL),
cand AS (
  SELECT p.currency, p.posted_on, r.derived_rate, r.valid_from,
         row_number() OVER (PARTITION BY p.currency, p.posted_on
                            ORDER BY r.valid_from DESC, r.derived_rate ASC NULLS LAST) AS rn
  FROM probes p JOIN rates r
    ON r.rate_type = 'M' AND r.from_ccy = p.currency AND r.to_ccy = 'USD'
   AND r.valid_from IS NOT NULL AND r.valid_from <= p.posted_on)
SELECT p.currency, p.posted_on, CAST(c.derived_rate AS DECIMAL(18,9)) AS rate, c.valid_from
FROM probes p LEFT JOIN cand c ON c.currency = p.currency AND c.posted_on = p.posted_on AND c.rn = 1
"""

RATE_ON_DATE_SQL = f"""
WITH rates AS ({_TYPED_RATES}),
probes AS (
  SELECT DISTINCT l.currency AS from_ccy, c.currency AS to_ccy, l.posted_on AS on_date
  FROM ledger_items l JOIN companies c ON c.company = l.company
  WHERE l.currency IS NOT NULL AND c.currency IS NOT NULL),
cand AS (
  SELECT p.from_ccy, p.to_ccy, p.on_date, r.derived_rate,
         row_number() OVER (PARTITION BY p.from_ccy, p.to_ccy, p.on_date
                            ORDER BY r.valid_from ASC, r.derived_rate ASC NULLS LAST) AS rn
  FROM probes p JOIN rates r
    ON r.from_ccy = p.from_ccy AND r.to_ccy = p.to_ccy AND r.valid_from IS NOT NULL AND r.valid_from <= p.on_date)
SELECT p.from_ccy, p.to_ccy, p.on_date, CAST(c.derived_rate AS DECIMAL(18,9)) AS rate
FROM probes p LEFT JOIN cand c
  ON c.from_ccy = p.from_ccy AND c.to_ccy = p.to_ccy AND c.on_date = p.on_date AND c.rn = 1
"""

PERIOD_OF_POSTING_SQL = f"""
WITH cal AS ({_MONTHS}),
keys AS (SELECT DISTINCT l.company, l.posted_on, c.source_system, c.fy_variant
         FROM ledger_items l JOIN companies c ON c.company = l.company),
cand AS (
  SELECT k.company, k.posted_on, cal.period_id, cal.fy, cal.pn,
         row_number() OVER (PARTITION BY k.company, k.posted_on ORDER BY cal.period_id) AS rn
  FROM keys k JOIN cal
    ON cal.source_system = k.source_system AND cal.variant = k.fy_variant AND cal.pn BETWEEN 1 AND 12
   AND cal.s <= CAST(k.posted_on AS TIMESTAMP) AND CAST(k.posted_on AS TIMESTAMP) <= cal.e)
SELECT k.company, k.posted_on, c.period_id, CAST(c.fy AS INTEGER) AS fiscal_year, CAST(c.pn AS INTEGER) AS period_no
FROM keys k LEFT JOIN cand c ON c.company = k.company AND c.posted_on = k.posted_on AND c.rn = 1
"""


def _earliest_rate(name: str, from_col: str, to_col: str) -> str:
    return f"""
{name} AS (
  SELECT company, doc_no, fiscal_year, line_no, derived_rate FROM (
    SELECT b.company, b.doc_no, b.fiscal_year, b.line_no, r.derived_rate,
           row_number() OVER (PARTITION BY b.company, b.doc_no, b.fiscal_year, b.line_no
                              ORDER BY r.valid_from ASC, r.derived_rate ASC NULLS LAST) AS rn
    FROM base b JOIN rates r ON r.from_ccy = {from_col} AND r.to_ccy = {to_col} AND r.valid_from <= b.posted_on)
  WHERE rn = 1)"""


def _guarded(a: str, b: str) -> str:
    return f"CASE WHEN NOT ({_blank(a)}) AND NOT ({_blank(b)}) THEN {a} || {b} END"


PAYABLES_PAYMENTS_SQL = f"""
WITH rates AS (SELECT * FROM ({_TYPED_RATES}) WHERE rate_type = 'M' AND valid_from IS NOT NULL),
cal AS ({_MONTHS}),
ledgers AS (SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS ledger_id, code AS ledger_code
            FROM (SELECT DISTINCT code FROM code_values WHERE domain = 'chart' AND lang = 'E')),
lines AS (SELECT * FROM ({_LINES}) WHERE party_type = 'K' AND doc_type IN ('KD', 'KZ', 'ZP')),
base AS (
  SELECT l.*, c.country AS company_country, c.currency AS local_currency, c.chart, c.fy_variant,
         c.controlling_area, c.source_system AS company_source, p.reconciliation_account
  FROM lines l JOIN companies c ON c.company = l.company
  LEFT JOIN parties p ON p.company = l.company AND p.party = l.party),
per AS (
  SELECT b.company, b.doc_no, b.fiscal_year, b.line_no, min(cal.period_id) AS period_id
  FROM base b JOIN cal ON cal.source_system = b.company_source AND cal.variant = b.fy_variant
   AND cal.pn BETWEEN 1 AND 12 AND cal.s <= CAST(b.posted_on AS TIMESTAMP) AND CAST(b.posted_on AS TIMESTAMP) <= cal.e
  GROUP BY b.company, b.doc_no, b.fiscal_year, b.line_no),
{_earliest_rate("r_tl", "b.currency", "b.local_currency")},
{_earliest_rate("r_tg", "b.currency", "'USD'")},
{_earliest_rate("r_lg", "b.local_currency", "'USD'")}
SELECT b.company || b.doc_no || CAST(b.fiscal_year AS VARCHAR) || CAST(b.line_no AS VARCHAR) AS payment_id,
       b.company, b.doc_type, b.debit_credit, b.party AS vendor,
       b.company || '---' || b.reconciliation_account || '---' AS gl_account,
       g.ledger_id, b.posted_on AS effective_date, per.period_id,
       {_guarded("b.controlling_area", "b.profit_centre")} AS profit_centre,
       {_guarded("b.controlling_area", "b.cost_centre")} AS cost_centre,
       {_guarded("b.company_country", "b.payment_method")} AS method_category,
       b.currency AS txn_currency, b.local_currency,
       CAST(CASE WHEN b.currency = b.local_currency THEN 1 ELSE r_tl.derived_rate END AS DECIMAL(18,9)) AS txn_to_local_rate,
       CAST(CASE WHEN b.currency = 'USD' THEN 1 ELSE r_tg.derived_rate END AS DECIMAL(18,9)) AS txn_to_group_rate,
       CAST(CASE WHEN b.local_currency = 'USD' THEN 1 ELSE r_lg.derived_rate END AS DECIMAL(18,9)) AS local_to_group_rate,
       b.local_amt, b.txn_amt, b.group_amt, b.source_system
FROM base b
LEFT JOIN ledgers g ON g.ledger_code = b.chart
LEFT JOIN per USING (company, doc_no, fiscal_year, line_no)
LEFT JOIN r_tl USING (company, doc_no, fiscal_year, line_no)
LEFT JOIN r_tg USING (company, doc_no, fiscal_year, line_no)
LEFT JOIN r_lg USING (company, doc_no, fiscal_year, line_no)
"""

CODE_LISTS_SQL = """
SELECT DISTINCT domain AS list, code, short_text AS name, long_text AS description
FROM code_values WHERE lang = 'E' AND domain IN ('doc_type', 'rate_type', 'currency')
UNION ALL
SELECT domain AS list, code, short_text AS name, long_text AS description
FROM code_values WHERE lang = 'E' AND domain = 'reversal_reason'
"""

LEDGER_LOAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ledger_code) AS BIGINT) AS ledger_id, ledger_code, ledger_name,
       CAST(NULL AS VARCHAR) AS description
FROM (SELECT code AS ledger_code, min(short_text) AS ledger_name
      FROM code_values WHERE domain = 'chart' AND lang = 'E' GROUP BY code)
"""

LEGAL_ENTITIES_SQL = f"""
SELECT DISTINCT company AS entity_no, country, name, CAST(NULL AS VARCHAR) AS description, '2' AS level,
       'Y' AS company_flag, 'COMPANY' AS role, coalesce(depreciation_chart, '99') AS depreciation_chart
FROM companies WHERE company <> 'IN10' AND NOT ({_blank("country")})
UNION ALL
SELECT '999', 'US', 'SAP FI1', CAST(NULL AS VARCHAR), '2', 'Y', 'COMPANY', '99'
"""

BUSINESS_SEGMENTS_SQL = f"""
SELECT * FROM (
  SELECT code AS segment_code, CAST(NULL AS VARCHAR) AS segment_name, long_text AS description
  FROM code_values WHERE domain = 'segment' AND lang = 'E'
  UNION
  SELECT DISTINCT l.segment, CAST(NULL AS VARCHAR), 'Manually inserted'
  FROM ledger_items l
  WHERE NOT ({_blank("l.segment")})
    AND NOT EXISTS (SELECT 1 FROM code_values c WHERE c.domain = 'segment' AND c.lang = 'E' AND c.code = l.segment))
UNION ALL
SELECT 'HR00', 'Human Resources', 'DELETED MASTER DATA RECORD - MANUALLY INSERTED'
"""

GL_ACCOUNT_LOAD_SQL = """
SELECT DISTINCT a.company || '---' || a.account || '---' AS account_id, t.short_text AS account_name,
       t.long_text AS account_description, a.company || a.status_group AS type_code, c.source_system
FROM gl_accounts a JOIN companies c ON c.company = a.company AND c.company <> 'IN10'
LEFT JOIN code_values t ON t.domain = 'account' AND t.lang = 'E' AND t.chart = c.chart AND t.code = a.account
"""

GL_ACCOUNT_TYPES_SQL = """
WITH master AS (
  SELECT DISTINCT a.company || t.code AS type_code, t.short_text AS type_name, CAST(NULL AS VARCHAR) AS description
  FROM (SELECT DISTINCT company FROM gl_accounts) a
  CROSS JOIN (SELECT code, short_text FROM code_values WHERE domain = 'account_type' AND lang = 'E') t),
inferred AS (
  SELECT DISTINCT company || status_group AS type_code, 'MANUALY INSERTED' AS type_name,
         'DELETED MASTER DATA RECORD - MANUALLY INSERTED' AS description
  FROM gl_accounts WHERE status_group IS NOT NULL AND company || status_group NOT IN (SELECT type_code FROM master))
SELECT type_code, type_name, description, '2' AS level FROM (SELECT * FROM master UNION SELECT * FROM inferred)
"""

ACCOUNTING_TRANSACTIONS_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company, doc_no, fiscal_year ORDER BY changed_at DESC) AS rn
    FROM doc_headers) WHERE rn = 1),
posted AS (
  SELECT l.*, c.country, c.fy_variant FROM latest l JOIN companies c ON c.company = l.company
  WHERE {_blank("l.status")}),
cal AS ({_MONTHS}),
per AS (
  SELECT p.company, p.doc_no, p.fiscal_year, min(cal.period_id) AS period_id
  FROM posted p JOIN cal ON cal.source_system = p.source_system AND cal.variant = p.fy_variant
   AND cal.fy = p.fiscal_year AND cal.pn = p.period_no
  GROUP BY p.company, p.doc_no, p.fiscal_year)
SELECT p.company || p.doc_no || CAST(p.fiscal_year AS VARCHAR) AS transaction_id, p.company, p.country,
       per.period_id, p.doc_type, p.header_text, p.entered_on, p.doc_date, p.posted_on, p.translated_on,
       p.back_posted,
       CASE WHEN {_blank("p.rate_type")} THEN 'M' ELSE p.rate_type END AS rate_type,
       CASE WHEN {_blank("p.reversal_code")} THEN NULL ELSE p.reversal_code END AS reversal_code,
       p.source_system
FROM posted p LEFT JOIN per USING (company, doc_no, fiscal_year)
"""

ROWS_MATCHING_ANY_VALUE_SQL = """
SELECT DISTINCT person_key, email, status, org_l1 FROM people
WHERE email IN ('T', 'L1-03') OR status IN ('T', 'L1-03') OR given_name IN ('T', 'L1-03')
   OR family_name IN ('T', 'L1-03') OR employee_no IN ('T', 'L1-03') OR org_l1 IN ('T', 'L1-03')
   OR org_l2 IN ('T', 'L1-03') OR org_l3 IN ('T', 'L1-03') OR org_l4 IN ('T', 'L1-03')
"""

EMAIL_PERSON_LOOKUP_SQL = f"""
SELECT email_key, person_key, status, org_l1, org_l2, org_l3, org_l4, persons FROM (
  SELECT lower(trim(email, {_PAD})) AS email_key, person_key, status, org_l1, org_l2, org_l3, org_l4,
         CAST(count(*) OVER (PARTITION BY lower(trim(email, {_PAD}))) AS BIGINT) AS persons,
         row_number() OVER (PARTITION BY lower(trim(email, {_PAD})) ORDER BY status ASC NULLS LAST, person_key DESC) AS rn
  FROM people WHERE email IS NOT NULL)
WHERE rn = 1
"""

# The ledger line columns, in table order.
LEDGER_ITEM_COLUMNS = [
    "company", "doc_no", "fiscal_year", "line_no", "party_type", "party", "account", "clearing_date", "clearing_doc",
    "doc_type", "invoice_no", "entered_on", "doc_date", "posted_on", "period_no", "debit_credit", "item_text",
    "profit_centre", "cost_centre", "segment", "currency", "local_amt", "txn_amt", "group_amt", "quantity",
    "payment_method", "source_system",
]

DISTINCT_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CAST(count(DISTINCT "{c}") + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count,
       CAST(count(*) - count("{c}") AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count
FROM ledger_items""" for c in LEDGER_ITEM_COLUMNS
)

SINGLE_PARTITION_REPLACE_SQL = f"""
WITH lines AS ({_LINES})
SELECT company, doc_no, fiscal_year, line_no, clearing_date, source_system FROM lines
WHERE source_system <> '2204103' OR clearing_date IS NULL
"""


def _rate_pick(name: str, from_col: str, to_col: str, latest: bool) -> str:
    order = "r.valid_from DESC" if latest else "r.valid_from ASC"
    return f"""
{name} AS (
  SELECT company, doc_no, fiscal_year, line_no, derived_rate FROM (
    SELECT b.company, b.doc_no, b.fiscal_year, b.line_no, r.derived_rate,
           row_number() OVER (PARTITION BY b.company, b.doc_no, b.fiscal_year, b.line_no
                              ORDER BY {order}, r.derived_rate ASC NULLS LAST) AS rn
    FROM base b JOIN rates r ON r.from_ccy = {from_col} AND r.to_ccy = {to_col} AND r.valid_from <= b.posted_on)
  WHERE rn = 1)"""


def _inverted(r: str) -> str:
    return f"CASE WHEN {r} < 0 THEN round(CAST(1 AS DECIMAL(38,19)) / {r}, 9) ELSE {r} END"


_CUSTOMER_BASE = f"""
rates AS (SELECT * FROM ({_TYPED_RATES}) WHERE rate_type = 'M' AND valid_from IS NOT NULL),
cal AS ({_MONTHS}),
ledgers AS (SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS ledger_id, code AS ledger_code
            FROM (SELECT DISTINCT code FROM code_values WHERE domain = 'chart' AND lang = 'E')),
base AS (
  SELECT l.*, c.country AS company_country, c.currency AS local_currency, c.chart, c.fy_variant,
         c.controlling_area, c.source_system AS company_source, p.reconciliation_account
  FROM lines l JOIN companies c ON c.company = l.company
  JOIN parties p ON p.company = l.company AND p.party = l.party
  WHERE p.reconciliation_account IS NOT NULL AND p.reconciliation_account <> '')"""

_RECEIVABLE_TYPES = "('DZ', 'ZP', 'CT', 'CZ', 'FZ', 'PA', 'ZU')"

RECEIVABLES_PAYMENTS_SQL = f"""
WITH lines AS (SELECT * FROM ({_LINES}) WHERE party_type = 'D' AND doc_type IN {_RECEIVABLE_TYPES}),
{_CUSTOMER_BASE},
per AS (
  SELECT b.company, b.doc_no, b.fiscal_year, b.line_no, min(cal.period_id) AS period_id
  FROM base b JOIN cal ON cal.source_system = b.company_source AND cal.variant = b.fy_variant
   AND cal.pn BETWEEN 1 AND 12 AND cal.s <= CAST(b.posted_on AS TIMESTAMP) AND CAST(b.posted_on AS TIMESTAMP) <= cal.e
  GROUP BY b.company, b.doc_no, b.fiscal_year, b.line_no),
{_rate_pick("r_tl", "b.currency", "b.local_currency", False)},
{_rate_pick("r_tg", "b.currency", "'USD'", False)}
SELECT b.company || b.doc_no || CAST(b.fiscal_year AS VARCHAR) || CAST(b.line_no AS VARCHAR) AS payment_id,
       b.company, b.doc_type, b.debit_credit, b.party AS customer,
       b.company || '---' || b.reconciliation_account || '---' AS gl_account,
       g.ledger_id, b.doc_date AS effective_date, per.period_id,
       {_guarded("b.controlling_area", "b.profit_centre")} AS profit_centre,
       {_guarded("b.controlling_area", "b.cost_centre")} AS cost_centre,
       CAST(NULL AS VARCHAR) AS method_category,
       b.currency AS txn_currency, b.local_currency,
       CAST({_inverted("r_tl.derived_rate")} AS DECIMAL(18,9)) AS txn_to_local_rate,
       CAST(CASE WHEN b.currency = 'USD' THEN 1 ELSE {_inverted("r_tg.derived_rate")} END AS DECIMAL(18,9))
         AS txn_to_group_rate,
       CAST(NULL AS DECIMAL(18,9)) AS local_to_group_rate,
       b.local_amt, b.txn_amt, b.group_amt, b.source_system
FROM base b
LEFT JOIN ledgers g ON g.ledger_code = b.chart
LEFT JOIN per USING (company, doc_no, fiscal_year, line_no)
LEFT JOIN r_tl USING (company, doc_no, fiscal_year, line_no)
LEFT JOIN r_tg USING (company, doc_no, fiscal_year, line_no)
"""

SUBLEDGER_ACTIVITY_SQL = f"""
WITH lines AS (SELECT * FROM ({_LINES}) WHERE party_type = 'D' AND doc_type NOT IN {_RECEIVABLE_TYPES}),
{_CUSTOMER_BASE},
per AS (
  SELECT b.company, b.doc_no, b.fiscal_year, b.line_no, min(cal.period_id) AS period_id
  FROM base b JOIN cal ON cal.source_system = b.company_source AND cal.variant = b.fy_variant
   AND cal.pn BETWEEN 1 AND 12 AND cal.fy = b.fiscal_year AND cal.pn = b.period_no
  GROUP BY b.company, b.doc_no, b.fiscal_year, b.line_no),
{_rate_pick("r_tl", "b.currency", "b.local_currency", True)},
{_rate_pick("r_tg", "b.currency", "'USD'", True)}
SELECT b.company || b.doc_no || CAST(b.fiscal_year AS VARCHAR) || CAST(b.line_no AS VARCHAR) AS activity_id,
       b.company || b.doc_no || CAST(b.fiscal_year AS VARCHAR) AS batch_id,
       b.company, b.doc_type, b.debit_credit, b.party AS customer, b.invoice_no,
       b.company || '---' || b.reconciliation_account || '---' AS gl_account,
       g.ledger_id, b.entered_on AS entry_ts, b.posted_on AS posting_date, b.item_text, per.period_id,
       {_guarded("b.controlling_area", "b.profit_centre")} AS profit_centre,
       {_guarded("b.controlling_area", "b.cost_centre")} AS cost_centre,
       b.quantity, b.currency AS txn_currency, b.local_currency,
       CAST(CASE WHEN b.currency = 'USD' THEN 1 ELSE r_tg.derived_rate END AS DECIMAL(18,9)) AS txn_to_group_rate,
       CAST(CASE WHEN b.currency = b.local_currency THEN 1 ELSE r_tl.derived_rate END AS DECIMAL(18,9))
         AS txn_to_local_rate,
       b.local_amt, b.txn_amt, b.group_amt, b.source_system
FROM base b
LEFT JOIN ledgers g ON g.ledger_code = b.chart
LEFT JOIN per USING (company, doc_no, fiscal_year, line_no)
LEFT JOIN r_tl USING (company, doc_no, fiscal_year, line_no)
LEFT JOIN r_tg USING (company, doc_no, fiscal_year, line_no)
"""


def _fallback(rate: str, a: str, b: str) -> str:
    return f"CAST(CASE WHEN ({rate} IS NULL OR {rate} = 0) AND {a} = {b} THEN 1 ELSE {rate} END AS DECIMAL(18,9))"


CURRENCY_CONVERSION_SQL = f"""
WITH rates AS (SELECT * FROM ({_TYPED_RATES}) WHERE rate_type = 'M' AND valid_from IS NOT NULL),
lines AS ({_LINES}),
base AS (SELECT l.*, c.currency AS local_currency FROM lines l JOIN companies c ON c.company = l.company),
{_rate_pick("r_tl", "b.currency", "b.local_currency", True)},
{_rate_pick("r_tg", "b.currency", "'USD'", True)},
{_rate_pick("r_lg", "b.local_currency", "'USD'", True)},
r AS (
  SELECT b.*, {_fallback("r_tl.derived_rate", "b.currency", "b.local_currency")} AS tl,
         {_fallback("r_tg.derived_rate", "b.currency", "'USD'")} AS tg,
         {_fallback("r_lg.derived_rate", "b.local_currency", "'USD'")} AS lg
  FROM base b
  LEFT JOIN r_tl USING (company, doc_no, fiscal_year, line_no)
  LEFT JOIN r_tg USING (company, doc_no, fiscal_year, line_no)
  LEFT JOIN r_lg USING (company, doc_no, fiscal_year, line_no))
SELECT company, doc_no, fiscal_year, line_no, currency AS txn_currency, local_currency,
       tl AS txn_to_local_rate, tg AS txn_to_group_rate, lg AS local_to_group_rate,
       CAST(CASE WHEN group_amt IS NULL OR group_amt = 0 THEN
              CASE WHEN local_amt IS NOT NULL AND local_amt <> 0 THEN round(local_amt * lg, 6)
                   ELSE round(txn_amt * tg, 6) END END AS DECIMAL(38,6)) AS derived_group_amt,
       CAST(CASE WHEN local_amt IS NULL OR local_amt = 0 THEN round(txn_amt * tl, 6) END AS DECIMAL(38,6))
         AS derived_local_amt
FROM r
"""

PERIOD_DIMENSION_SQL = f"""
WITH p AS ({FISCAL_PERIOD_LOAD_SQL})
SELECT CAST(rpad(source_system, 18, '0') AS BIGINT)
         + row_number() OVER (PARTITION BY source_system ORDER BY period_id) AS period_key,
       period_id, fiscal_year, coalesce(try_cast(trim(period_no, {_PAD}) AS INTEGER), 0) AS period_no,
       period_type, period_name,
       CASE WHEN {_blank("description")} THEN 'NO VALUE' ELSE description END AS description,
       start_ts, end_ts, year_start,
       coalesce(half, CASE WHEN quarter IS NULL THEN '0' WHEN quarter IN ('1', '2') THEN '1' ELSE '2' END) AS half,
       coalesce(quarter, '0') AS quarter, coalesce(month, '0') AS month, variant,
       CASE WHEN period_type LIKE '%Year%' THEN 'Year' WHEN period_type LIKE '%Month%' THEN 'Month'
            ELSE period_type END AS standard_type,
       source_system
FROM p
"""

ACCOUNT_DIMENSION_SQL = f"""
WITH acc AS ({GL_ACCOUNT_LOAD_SQL}),
types AS ({GL_ACCOUNT_TYPES_SQL}),
rows_ AS (SELECT a.*, t.type_name, t.description AS type_description
          FROM acc a LEFT JOIN types t ON t.type_code = a.type_code),
keyed AS (
  SELECT *, CAST(rpad(source_system, 18, '0') AS BIGINT) + row_number() OVER (
           PARTITION BY source_system ORDER BY account_id NULLS FIRST, account_name NULLS FIRST,
           account_description NULLS FIRST, type_code NULLS FIRST, type_name NULLS FIRST,
           type_description NULLS FIRST) AS account_key
  FROM rows_)
SELECT account_key, coalesce(account_id, '?') AS account_id, string_split(account_id, '---')[2] AS natural_account,
       coalesce(type_code, '?') AS type_code, coalesce(type_name, type_description, 'NO VALUE') AS type_name,
       coalesce(type_description, type_name, 'NO VALUE') AS type_description,
       coalesce(account_name, account_description, 'NO VALUE') AS account_name, source_system
FROM keyed
UNION ALL
SELECT DISTINCT -CAST(source_system AS BIGINT), '?', '?', '?', 'NO VALUE', 'NO VALUE', 'NO VALUE', source_system FROM acc
"""


def _labels(domain: str) -> str:
    return f"""(SELECT code, coalesce(short_text, long_text, 'NO VALUE') AS name,
           coalesce(long_text, short_text, 'NO VALUE') AS description FROM (
      SELECT *, row_number() OVER (PARTITION BY code ORDER BY code_key) AS rn
      FROM code_values WHERE domain = '{domain}' AND lang = 'E') WHERE rn = 1)"""


ATTRIBUTE_DIMENSION_SQL = f"""
WITH t AS ({ACCOUNTING_TRANSACTIONS_SQL}),
combos AS (
  SELECT DISTINCT coalesce(t.rate_type, '?') AS rate_type, coalesce(t.doc_type, '?') AS doc_type,
         CASE WHEN l.debit_credit IS NULL THEN 'NO VALUE' WHEN l.debit_credit = 'S' THEN 'DR'
              WHEN l.debit_credit = 'H' THEN 'CR' ELSE l.debit_credit END AS entry_code,
         CASE WHEN t.back_posted = 'X' THEN 'Y' ELSE 'N' END AS back_posted,
         CASE WHEN t.reversal_code IS NULL OR t.reversal_code = '' THEN '?' ELSE t.reversal_code END AS reversal_code,
         t.source_system
  FROM ledger_items l JOIN t ON t.transaction_id = l.company || l.doc_no || CAST(l.fiscal_year AS VARCHAR)),
entries AS (SELECT * FROM (VALUES ('S', 'Debit'), ('H', 'Credit'), ('DR', 'Debit'), ('CR', 'Credit'))
            AS e(entry_code, entry_name))
SELECT CAST(rpad(c.source_system, 18, '0') AS BIGINT) + row_number() OVER (
         PARTITION BY c.source_system ORDER BY c.rate_type, c.doc_type, c.entry_code, c.back_posted, c.reversal_code)
         AS attribute_key,
       c.rate_type, coalesce(rl.name, 'NO VALUE') AS rate_type_name, c.doc_type,
       coalesce(dl.name, 'NO VALUE') AS doc_type_name, coalesce(dl.description, 'NO VALUE') AS doc_type_description,
       c.entry_code, coalesce(e.entry_name, 'NO VALUE') AS entry_name, c.back_posted, c.reversal_code,
       coalesce(vl.name, 'NO VALUE') AS reversal_name, c.source_system
FROM combos c
LEFT JOIN {_labels("rate_type")} rl ON rl.code = c.rate_type
LEFT JOIN {_labels("doc_type")} dl ON dl.code = c.doc_type
LEFT JOIN {_labels("reversal_reason")} vl ON vl.code = c.reversal_code
LEFT JOIN entries e ON e.entry_code = c.entry_code
UNION ALL
SELECT DISTINCT -CAST(source_system AS BIGINT), '?', 'NO VALUE', '?', 'NO VALUE', 'NO VALUE', '?', 'NO VALUE', 'N',
       '?', 'NO VALUE', source_system FROM combos
"""

UNKNOWN_MEMBER_USAGE_SQL = f"""
WITH lines AS ({_LINES}),
acc AS ({GL_ACCOUNT_LOAD_SQL}),
seg AS ({BUSINESS_SEGMENTS_SQL}),
per AS ({PERIOD_OF_POSTING_SQL}),
counts AS (
  SELECT 'account' AS dimension, count(*) AS n FROM lines l
   WHERE l.company || '---' || l.account || '---' NOT IN (SELECT account_id FROM acc)
  UNION ALL
  SELECT 'segment', count(*) FROM lines l
   WHERE {_blank("l.segment")} OR l.segment NOT IN (SELECT segment_code FROM seg)
  UNION ALL
  SELECT 'period', count(*) FROM lines l LEFT JOIN per p ON p.company = l.company AND p.posted_on = l.posted_on
   WHERE p.period_id IS NULL)
SELECT dimension, CAST(n AS BIGINT) AS unknown_lines, CAST((SELECT count(*) FROM lines) AS BIGINT) AS lines FROM counts
"""


# ---------------------------------------------------------------- change stream
# Field count of every change topic.
TOPIC_FIELD_COUNTS = {
    "esc_header": 28, "esc_device": 23, "esc_event": 9, "esc_availability": 11, "esc_action": 11,
    "esc_problem_item": 3, "esc_knowledge": 4, "esc_capacity": 4, "esc_restart": 4, "esc_contact": 12,
}
_MSG_PAD = "' ' || chr(9) || chr(13) || chr(10)"
_COUNTS = ", ".join(f"('{t}', {n})" for t, n in TOPIC_FIELD_COUNTS.items())

MESSAGE_DECODE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_offset) * FROM change_messages),
n AS (SELECT * FROM (VALUES {_COUNTS}) AS c(topic, n)),
j AS (SELECT m.msg_offset, m.topic, m.published_ts, m.value, n.n FROM m JOIN n ON n.topic = m.topic
      WHERE json_valid(m.value)),
a AS (SELECT * FROM j WHERE json_type(value) = 'ARRAY'),
r AS (SELECT a.msg_offset, a.topic, a.published_ts, a.n, CAST(e.key AS INTEGER) + 1 AS row_no, e.value AS row_json
      FROM a, json_each(a.value) e),
bad AS (
  SELECT DISTINCT msg_offset FROM r
  WHERE json_type(row_json) <> 'ARRAY' OR json_array_length(row_json) <> n
     OR EXISTS (SELECT 1 FROM json_each(row_json) x WHERE json_type(x.value) NOT IN ('VARCHAR', 'NULL')))
SELECT msg_offset, topic, CAST(row_no AS INTEGER) AS row_no, published_ts,
       list_transform(from_json(row_json, '["VARCHAR"]'),
                      lambda x: CASE WHEN trim(x, {_MSG_PAD}) = 'NULL' THEN NULL ELSE trim(x, {_MSG_PAD}) END) AS fields
FROM r WHERE msg_offset NOT IN (SELECT msg_offset FROM bad)
"""


def _ts_field(i: int) -> str:
    return f"try_strptime(fields[{i}], '%Y-%m-%d %H:%M:%S')"


_ALIASES = f"""
SELECT alias, min(company_id) AS company_id FROM (
  SELECT company_id, trim(company, {_PAD}) AS alias FROM companies UNION ALL
  SELECT company_id, trim(name, {_PAD}) FROM companies UNION ALL
  SELECT company_id, trim(short_name, {_PAD}) FROM companies UNION ALL
  SELECT company_id, trim(city, {_PAD}) FROM companies)
WHERE alias IS NOT NULL GROUP BY alias
"""


def _current(rows: str, key: str, by_time: bool = True) -> str:
    """Newest version per key and keys numbered by first arrival."""
    order = "(modified_ts IS NOT NULL) DESC, modified_ts DESC, " if by_time else ""
    return f"""
SELECT * EXCLUDE (rn, first_arrival),
       CAST(row_number() OVER (ORDER BY first_arrival) AS BIGINT) AS surrogate_key FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}msg_offset DESC, row_no DESC) AS rn,
         min(msg_offset * 1000000 + row_no) OVER (PARTITION BY {key}) AS first_arrival
  FROM ({rows})) WHERE rn = 1"""


_HEADERS = f"""
SELECT msg_offset, row_no, fields[1] AS escalation_id, fields[2] AS title,
       try_cast(fields[3] AS INTEGER) AS status_code, try_cast(fields[4] AS INTEGER) AS type_code,
       try_cast(fields[7] AS INTEGER) AS timeliness_code, fields[5] AS requester_email,
       {_ts_field(12)} AS opened_ts, {_ts_field(14)} AS closed_ts,
       substr(replace(replace(replace(fields[20], chr(10), '$#$'), chr(13), '$#$'), chr(31), ' '), 1, 100000)
         AS description,
       fields[22] AS group_name, {_ts_field(24)} AS modified_ts,
       CASE WHEN fields[26] = 't' THEN 'y' WHEN fields[26] = 'f' THEN 'n' END AS major,
       CASE WHEN fields[27] = 't' THEN 'y' WHEN fields[27] = 'f' THEN 'n' END AS deleted,
       fields[28] AS company
FROM decoded WHERE topic = 'esc_header' AND fields[1] IS NOT NULL
"""

ESCALATION_DIMENSION_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_HEADERS, "escalation_id")}),
aliases AS ({_ALIASES})
SELECT cur.surrogate_key AS escalation_key, escalation_id, title, status_code, type_code, timeliness_code,
       requester_email, opened_ts, closed_ts, description, group_name, modified_ts, major, deleted, company,
       CAST(coalesce(a.company_id, -2) AS BIGINT) AS company_id
FROM cur LEFT JOIN aliases a ON a.alias = cur.company
"""

_DEVICES = f"""
SELECT msg_offset, row_no, try_cast(fields[1] AS BIGINT) AS device_id, fields[2] AS escalation_id,
       fields[3] AS item_name, fields[4] AS asset_org, try_cast(fields[5] AS BIGINT) AS asset_org_id,
       fields[6] AS support_org, try_cast(fields[7] AS BIGINT) AS support_org_id,
       try_cast(fields[8] AS BIGINT) AS portfolio_id,
       CASE WHEN fields[9] = 't' THEN 'y' WHEN fields[9] = 'f' THEN 'n' END AS site_flag,
       fields[11] AS site_status, {_ts_field(15)} AS outage_start_ts, {_ts_field(16)} AS outage_end_ts,
       try_cast(fields[17] AS BIGINT) AS outage_id, fields[18] AS device_type,
       CASE WHEN fields[19] = 't' THEN 'y' WHEN fields[19] = 'f' THEN 'n' END AS primary_flag,
       {_ts_field(20)} AS modified_ts, fields[21] AS modified_by, fields[22] AS ready_flag,
       try_cast(fields[23] AS BIGINT) AS instance_id
FROM decoded WHERE topic = 'esc_device' AND try_cast(fields[1] AS BIGINT) IS NOT NULL
"""

DEVICE_DIMENSION_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_DEVICES, "device_id")})
SELECT surrogate_key AS device_key, device_id, escalation_id, item_name, asset_org, asset_org_id, support_org,
       support_org_id, portfolio_id, site_flag, site_status, outage_start_ts, outage_end_ts, outage_id, device_type,
       primary_flag, modified_ts, modified_by, ready_flag, instance_id
FROM cur
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
d AS (SELECT topic, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages FROM change_messages GROUP BY topic),
r AS (SELECT topic, count(DISTINCT msg_offset) AS valid_messages, count(*) AS rows_,
             count(DISTINCT to_json(fields)) AS distinct_rows FROM decoded GROUP BY topic)
SELECT d.topic, CAST(deliveries AS BIGINT) AS deliveries, CAST(messages AS BIGINT) AS messages,
       CAST(coalesce(valid_messages, 0) AS BIGINT) AS valid_messages, CAST(coalesce(rows_, 0) AS BIGINT) AS rows,
       CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows
FROM d LEFT JOIN r ON r.topic = d.topic
"""

TOPIC_VOLUME_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
m AS (SELECT DISTINCT ON (msg_offset) msg_offset, topic, CAST(timezone('UTC', published_ts) AS DATE) AS day
      FROM change_messages),
r AS (SELECT msg_offset, count(*) AS n FROM decoded GROUP BY msg_offset),
n AS (SELECT * FROM (VALUES {_COUNTS}) AS c(topic, n))
SELECT m.topic, m.day, CAST(count(*) AS BIGINT) AS messages, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.n IS NULL AND m.msg_offset NOT IN (
         SELECT msg_offset FROM change_messages c WHERE c.value = '[]' OR (json_valid(c.value)
           AND json_type(c.value) = 'ARRAY' AND json_array_length(c.value) = 0 AND c.topic IN (SELECT topic FROM n))))
         AS BIGINT) AS rejected
FROM m LEFT JOIN r ON r.msg_offset = m.msg_offset
GROUP BY m.topic, m.day
"""

_CHILD_ESC_FIELD = {"esc_device": 2, "esc_event": 2, "esc_availability": 2, "esc_action": 2, "esc_problem_item": 1,
                    "esc_knowledge": 1, "esc_capacity": 1, "esc_restart": 1, "esc_contact": 2}

ORPHAN_CHILD_ROWS_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
h AS (SELECT DISTINCT fields[1] AS escalation_id FROM decoded WHERE topic = 'esc_header' AND fields[1] IS NOT NULL),
c AS ({" UNION ALL ".join(
    f"SELECT '{t}' AS topic, fields[{i}] AS escalation_id FROM decoded WHERE topic = '{t}'"
    for t, i in _CHILD_ESC_FIELD.items())})
SELECT c.topic,
       CAST(count(*) FILTER (WHERE c.escalation_id IS NOT NULL AND h.escalation_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT CASE WHEN c.escalation_id IS NOT NULL AND h.escalation_id IS NULL THEN c.escalation_id END)
            AS BIGINT) AS orphan_escalations,
       CAST(count(*) FILTER (WHERE c.escalation_id IS NULL) AS BIGINT) AS null_parent_rows
FROM c LEFT JOIN h ON h.escalation_id = c.escalation_id
GROUP BY c.topic
"""

_MODIFIED_FIELD = {"esc_header": (1, 24), "esc_device": (2, 20), "esc_event": (2, 6), "esc_availability": (2, 8),
                   "esc_action": (2, 9), "esc_contact": (2, 7)}

LAST_MODIFIED_PER_ESCALATION_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
r AS ({" UNION ALL ".join(
    f"SELECT fields[{e}] AS escalation_id, '{t}' AS topic, fields[{m}] AS modified FROM decoded WHERE topic = '{t}'"
    for t, (e, m) in _MODIFIED_FIELD.items())})
SELECT escalation_id, topic, max(modified) AS max_modified, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE escalation_id IS NOT NULL GROUP BY escalation_id, topic
"""

_COMPANY_FIELD = {"esc_header": 28, "esc_event": 9, "esc_availability": 11, "esc_action": 11, "esc_contact": 9}

COMPANY_ALIAS_LOOKUP_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
t AS ({" UNION ALL ".join(
    f"SELECT fields[{i}] AS company_text FROM decoded WHERE topic = '{t}'" for t, i in _COMPANY_FIELD.items())}),
al AS (
  SELECT alias, company_id, company FROM (
    SELECT company_id, company, trim(company, {_PAD}) AS alias FROM companies UNION ALL
    SELECT company_id, company, trim(name, {_PAD}) FROM companies UNION ALL
    SELECT company_id, company, trim(short_name, {_PAD}) FROM companies UNION ALL
    SELECT company_id, company, trim(city, {_PAD}) FROM companies) WHERE alias IS NOT NULL),
counted AS (SELECT company_text, count(*) AS rows_ FROM t WHERE company_text IS NOT NULL GROUP BY company_text)
SELECT c.company_text, CAST(coalesce(min(al.company_id), -2) AS BIGINT) AS company_id,
       CAST(count(DISTINCT al.company) AS BIGINT) AS matches, CAST(c.rows_ AS BIGINT) AS rows
FROM counted c LEFT JOIN al ON al.alias = c.company_text
GROUP BY c.company_text, c.rows_
"""


def _code_key(domain: str, value: str) -> str:
    """Lowest code key of a domain whose code equals the value; NULL or '' -2, none 0."""
    return f"""CAST(CASE WHEN {value} IS NULL OR {value} = '' THEN -2 ELSE coalesce(
      (SELECT min(code_key) FROM code_values cv WHERE cv.domain = '{domain}' AND cv.code = {value}), 0) END AS BIGINT)"""


def _item_key(value: str) -> str:
    return f"""CAST(CASE WHEN {value} IS NULL OR {value} = '' THEN -2 ELSE coalesce(
      (SELECT min(item_key) FROM config_items ci
        WHERE lower(trim(ci.item_name, {_PAD})) = lower(trim({value}, {_PAD}))), 0) END AS BIGINT)"""


_EVENTS = f"""
SELECT msg_offset, row_no, try_cast(fields[1] AS BIGINT) AS event_id, fields[2] AS escalation_id,
       {_ts_field(3)} AS event_ts, fields[4] AS event_type, fields[5] AS description, {_ts_field(6)} AS modified_ts,
       fields[7] AS modified_by, fields[8] AS group_name,
       CASE WHEN fields[9] = 'NRV' THEN 'NORVALE' WHEN fields[9] = 'BRK' THEN 'BRIKSTON' ELSE fields[9] END AS company
FROM decoded WHERE topic = 'esc_event' AND try_cast(fields[1] AS BIGINT) IS NOT NULL
"""

EVENT_DIMENSION_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_EVENTS, "event_id")}),
aliases AS ({_ALIASES})
SELECT surrogate_key AS event_key, event_id, escalation_id, event_ts, event_type, description, modified_ts,
       modified_by, group_name, company, CAST(coalesce(a.company_id, -2) AS BIGINT) AS company_id
FROM cur LEFT JOIN aliases a ON a.alias = cur.company
"""

_ACTIONS = f"""
SELECT msg_offset, row_no, try_cast(fields[1] AS BIGINT) AS action_id, fields[2] AS escalation_id,
       try_cast(fields[3] AS INTEGER) AS action_no, try_cast(fields[4] AS INTEGER) AS sub_no, fields[5] AS owner_email,
       fields[6] AS status_code, {_ts_field(7)} AS due_ts, fields[8] AS text, {_ts_field(9)} AS modified_ts,
       fields[10] AS modified_by, fields[11] AS company
FROM decoded WHERE topic = 'esc_action' AND try_cast(fields[1] AS BIGINT) IS NOT NULL
"""

ACTION_DIMENSION_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_ACTIONS, "action_id")}),
aliases AS ({_ALIASES})
SELECT surrogate_key AS action_key, action_id, escalation_id, action_no, sub_no, owner_email,
       {_code_key("action_status", "status_code")} AS status_key, due_ts, text, modified_ts, modified_by,
       CAST(coalesce(a.company_id, -2) AS BIGINT) AS company_id
FROM cur LEFT JOIN aliases a ON a.alias = cur.company
"""

_OUTAGES = f"""
SELECT msg_offset, row_no, try_cast(fields[1] AS BIGINT) AS outage_id, fields[2] AS escalation_id,
       {_ts_field(3)} AS start_ts, {_ts_field(4)} AS end_ts, fields[5] AS type_code, fields[6] AS timeliness_code,
       fields[7] AS item_name, {_ts_field(8)} AS modified_ts, fields[9] AS modified_by, fields[10] AS report_flag,
       fields[11] AS company
FROM decoded WHERE topic = 'esc_availability' AND try_cast(fields[1] AS BIGINT) IS NOT NULL
"""

AVAILABILITY_DIMENSION_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_OUTAGES, "outage_id")}),
aliases AS ({_ALIASES})
SELECT surrogate_key AS availability_key, outage_id, escalation_id, start_ts, end_ts,
       {_code_key("outage_type", "type_code")} AS type_key, {_code_key("timeliness", "timeliness_code")} AS timeliness_key,
       {_item_key("cur.item_name")} AS item_key, modified_ts, modified_by, report_flag,
       CAST(coalesce(a.company_id, -2) AS BIGINT) AS company_id
FROM cur LEFT JOIN aliases a ON a.alias = cur.company
"""


def _details(topic: str) -> str:
    return f"""
SELECT msg_offset, row_no, fields[1] AS escalation_id, try_cast(fields[2] AS INTEGER) AS record_no,
       fields[3] AS type_code, fields[4] AS detail
FROM decoded WHERE topic = '{topic}' AND fields[1] IS NOT NULL AND try_cast(fields[2] AS INTEGER) IS NOT NULL"""


def _detail_dimension(topic: str, key: str) -> str:
    return f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_details(topic), "escalation_id, record_no", by_time=False)})
SELECT surrogate_key AS {key}, escalation_id, record_no, detail FROM cur
"""


CAPACITY_ISSUE_DIMENSION_SQL = _detail_dimension("esc_capacity", "capacity_key")
KNOWLEDGE_UPDATE_DIMENSION_SQL = _detail_dimension("esc_knowledge", "knowledge_key")
RESTART_SERVICE_DIMENSION_SQL = _detail_dimension("esc_restart", "restart_key")


def _detail_fact(topic: str, key: str, domain: str, out: str, live: bool) -> str:
    live_filter = "AND e.deleted = 'n'" if live else ""
    return f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_details(topic), "escalation_id, record_no", by_time=False)}),
esc AS ({_current(_HEADERS, "escalation_id")})
SELECT cur.surrogate_key AS {key}, cur.escalation_id, cur.record_no,
       CAST(coalesce((SELECT min(e.surrogate_key) FROM esc e WHERE e.escalation_id = cur.escalation_id {live_filter}), 0)
            AS BIGINT) AS escalation_key,
       {_code_key(domain, "cur.type_code")} AS {out}
FROM cur
"""


KNOWLEDGE_UPDATE_FACT_SQL = _detail_fact("esc_knowledge", "knowledge_key", "update_type", "update_type_key", True)
RESTART_FACT_SQL = _detail_fact("esc_restart", "restart_key", "restart_type", "restart_type_key", False)

PROBLEM_ITEM_BRIDGE_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
esc AS ({_current(_HEADERS, "escalation_id")}),
r AS (SELECT msg_offset, row_no, fields[1] AS escalation_id, fields[3] AS item_name
      FROM decoded WHERE topic = 'esc_problem_item' AND fields[1] IS NOT NULL),
named AS (SELECT r.escalation_id, {_item_key("r.item_name")} AS item_key, r.msg_offset * 1000000 + r.row_no AS arrival FROM r),
combos AS (SELECT escalation_id, item_key, row_number() OVER (ORDER BY min(arrival)) AS n
           FROM named GROUP BY escalation_id, item_key)
SELECT CAST(min(c.n) AS BIGINT) AS bridge_id, CAST(coalesce(e.surrogate_key, 0) AS BIGINT) AS escalation_key, c.item_key
FROM combos c LEFT JOIN esc e ON e.escalation_id = c.escalation_id GROUP BY 2, 3
"""

RECENT_CHANGES_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_ACTIONS, "action_id")})
SELECT action_id, escalation_id, modified_ts FROM cur
WHERE modified_ts >= TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 3 DAY
"""

CHILDREN_OF_CHANGED_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
cur AS ({_current(_details("esc_restart"), "escalation_id, record_no", by_time=False)}),
esc AS ({_current(_HEADERS, "escalation_id")})
SELECT escalation_id, record_no, detail FROM cur
WHERE escalation_id IN (SELECT escalation_id FROM esc
                        WHERE modified_ts >= TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 3 DAY)
"""

CHANGED_FAMILY_EXTRACT_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
dev AS ({_current(_DEVICES, "device_id")}),
esc AS ({_current(_HEADERS, "escalation_id")}),
changed AS (
  SELECT escalation_id FROM esc WHERE modified_ts >= TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 3 DAY
  UNION SELECT escalation_id FROM dev WHERE modified_ts >= TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 3 DAY)
SELECT device_id, escalation_id, modified_ts FROM dev
WHERE escalation_id IN (SELECT escalation_id FROM changed WHERE escalation_id IS NOT NULL)
"""

DEVICE_WITH_CURRENT_HEADER_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
dev AS ({_current(_DEVICES, "device_id")}),
esc AS ({_current(_HEADERS, "escalation_id")})
SELECT d.device_id, d.escalation_id, d.modified_ts AS device_modified_ts,
       CAST(coalesce(e.surrogate_key, 0) AS BIGINT) AS escalation_key, e.status_code,
       e.modified_ts AS header_modified_ts
FROM dev d LEFT JOIN esc e ON e.escalation_id = d.escalation_id
"""

EVENT_NEIGHBOURS_SQL = f"""
WITH decoded AS ({MESSAGE_DECODE_SQL}),
ev AS ({_current(_EVENTS, "event_id")})
SELECT event_id, escalation_id, event_ts,
       lag(event_id) OVER w AS prev_event_id, lead(event_id) OVER w AS next_event_id,
       CAST(count(*) OVER (PARTITION BY escalation_id ORDER BY event_ts ASC NULLS FIRST, event_id
                           ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS INTEGER) AS frame_rows
FROM ev WHERE escalation_id IS NOT NULL
WINDOW w AS (PARTITION BY escalation_id ORDER BY event_ts ASC NULLS FIRST, event_id)
"""

LOOKUP_AUDIT_SQL = f"""
WITH a AS ({AVAILABILITY_DIMENSION_SQL.replace("modified_ts, modified_by, report_flag,", "modified_ts, modified_by, report_flag, type_code, timeliness_code, item_name, company,", 1)}),
t AS (
  SELECT 'type_key' AS target_column, 'type_code' AS source_field, type_key AS k, type_code AS s FROM a UNION ALL
  SELECT 'timeliness_key', 'timeliness_code', timeliness_key, timeliness_code FROM a UNION ALL
  SELECT 'item_key', 'item_name', item_key, item_name FROM a UNION ALL
  SELECT 'company_id', 'company', company_id, company FROM a)
SELECT target_column, source_field,
       CAST(count(*) FILTER (WHERE k NOT IN (0, -2)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE s IS NULL OR s = '') AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE NOT (s IS NULL OR s = '') AND k IN (0, -2)) AS BIGINT) AS missed
FROM t GROUP BY target_column, source_field
"""
