"""Finance star-schema jobs: raw accounting tables to integrated tables to the
reporting star (code lists, calendar, rates, ledgers, legal entities, segments,
accounts, transactions, payments, sub-ledger activity and the dimensions).

Every job is a plain function of DataFrames returning a DataFrame; writing is done by
the caller (see ``starload.plans.finance_load``). Fixed-size inputs (companies, the
calendar, rates, code texts) are broadcast; the ledger lines and documents are the
large side and are only ever shuffled on their keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions._col import try_cast
from pyspark.sql import types as T

from starload.functions.keys import key_base, key_segment, unknown_key
from starload.functions.money import RATE, derive_amounts, identity_rate, invert_negative_rate
from starload.functions.text import (
    classify_like, composite_key, decode_codes, default_if_blank, fallback_label, guarded_concat,
    is_blank, normalize_flag,
)
from starload.operators.numbering import surrogate_keys
from starload.operators.temporal import (
    asof_rate, attach_rate, broadcast_if_small, numbered_periods, period_of_date, rates_for_pairs,
)
from starload.operators.versions import pick_per_key
from starload.session import materialize

# Business parameters of the load.
GROUP_CURRENCY = "USD"
DEFAULT_RATE_TYPE = "M"
DEFAULT_LANG = "E"
EXCLUDED_COMPANY = "IN10"
# Document types of vendor payments and of customer payments.
PAYABLE_PAYMENT_TYPES = ["KD", "KZ", "ZP"]
RECEIVABLE_PAYMENT_TYPES = ["DZ", "ZP", "CT", "CZ", "FZ", "PA", "ZU"]
# The fixed entity row for the source system itself.
SOURCE_ENTITY = {"entity_no": "999", "country": "US", "name": "SAP FI1"}
# The fixed business segment row, appended to every segment load.
FIXED_SEGMENT = ("HR00", "Human Resources", "DELETED MASTER DATA RECORD - MANUALLY INSERTED")
# Labels of placeholder rows for codes used without a master record.
INFERRED_SEGMENT_TEXT = "Manually inserted"
INFERRED_TYPE_NAME = "MANUALY INSERTED"
INFERRED_TYPE_TEXT = "DELETED MASTER DATA RECORD - MANUALLY INSERTED"
MISSING_LABEL = "NO VALUE"
MISSING_CODE = "?"
# Debit and credit entry codes with their names: S and DR are debit, H and CR credit.
ENTRY_TYPES = [("S", "Debit"), ("H", "Credit"), ("DR", "Debit"), ("CR", "Credit")]
# Recoding of raw debit/credit indicators to entry codes.
ENTRY_CODE_MAP = {"S": "DR", "H": "CR"}
# Standard period types by pattern, first match wins.
PERIOD_TYPE_PATTERNS = [("%Year%", "Year"), ("%Month%", "Month")]
# Code-text domains of the four code lists.
CODE_LIST_DOMAINS = ["doc_type", "rate_type", "currency", "reversal_reason"]

LINE_KEY = ["company", "doc_no", "fiscal_year", "line_no"]
DOC_KEY = ["company", "doc_no", "fiscal_year"]


# ---------------------------------------------------------------- code lists
def code_lists(code_values: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Transaction-type, rate-type and currency lists (distinct) and the reversal-reason
    list (every row, repeats kept), in one language; texts copied unchanged."""
    base = code_values.where((F.col("lang") == F.lit(lang)) & F.col("domain").isin(*CODE_LIST_DOMAINS)).select(
        F.col("domain").alias("list"), "code", F.col("short_text").alias("name"), F.col("long_text").alias("description")
    )
    distinct = base.where(F.col("list") != F.lit("reversal_reason")).distinct()
    return distinct.unionByName(base.where(F.col("list") == F.lit("reversal_reason")))


def code_list(code_values: DataFrame, domain: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """One code list. Reversal reasons keep repeated rows, the others are distinct."""
    rows = code_values.where((F.col("lang") == F.lit(lang)) & (F.col("domain") == F.lit(domain))).select(
        F.lit(domain).alias("list"), "code", F.col("short_text").alias("name"), F.col("long_text").alias("description")
    )
    return rows if domain == "reversal_reason" else rows.distinct()


def entry_types(spark: SparkSession) -> DataFrame:
    """The four fixed entry types."""
    return spark.createDataFrame(ENTRY_TYPES, "entry_code string, entry_name string")


def code_labels(code_values: DataFrame, domain: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Name and description per code of a domain, from its lowest-keyed text row."""
    rows = code_values.where((F.col("domain") == F.lit(domain)) & (F.col("lang") == F.lit(lang)))
    first = pick_per_key(rows.select("code", "code_key", "short_text", "long_text"), ["code"], [F.col("code_key")], "min")
    return first.select(
        "code",
        F.coalesce("short_text", "long_text", F.lit(MISSING_LABEL)).alias("name"),
        F.coalesce("long_text", "short_text", F.lit(MISSING_LABEL)).alias("description"),
    )


# ---------------------------------------------------------------- ledgers, entities, segments
def ledgers(code_values: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """One numbered ledger per chart of accounts: ids 1, 2, ... in chart-code order."""
    charts = (
        code_values.where((F.col("domain") == F.lit("chart")) & (F.col("lang") == F.lit(lang)))
        .groupBy(F.col("code").alias("ledger_code"))
        .agg(F.min("short_text").alias("ledger_name"))
    )
    keyed = surrogate_keys(charts, [F.col("ledger_code")], "ledger_id")
    return keyed.select("ledger_id", "ledger_code", "ledger_name", F.lit(None).cast("string").alias("description"))


def legal_entities(companies: DataFrame, excluded: str = EXCLUDED_COMPANY) -> DataFrame:
    """Companies with a country (one company excluded) plus the fixed source entity."""
    rows = companies.where((F.col("company") != F.lit(excluded)) & ~is_blank("country")).select(
        F.col("company").alias("entity_no"), "country", "name",
        F.lit(None).cast("string").alias("description"), F.lit("2").alias("level"),
        F.lit("Y").alias("company_flag"), F.lit("COMPANY").alias("role"),
        F.coalesce(F.col("depreciation_chart"), F.lit("99")).alias("depreciation_chart"),
    ).distinct()
    spark = companies.sparkSession
    fixed = spark.createDataFrame(
        [(SOURCE_ENTITY["entity_no"], SOURCE_ENTITY["country"], SOURCE_ENTITY["name"], None, "2", "Y", "COMPANY", "99")],
        rows.schema,
    )
    return rows.unionByName(fixed)


def business_segments(code_values: DataFrame, ledger_items: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Segment texts, placeholders for segments used on lines without a text, and the
    fixed segment row (appended even when it repeats)."""
    master_rows = code_values.where((F.col("domain") == F.lit("segment")) & (F.col("lang") == F.lit(lang)))
    master = master_rows.select(
        F.col("code").alias("segment_code"), F.lit(None).cast("string").alias("segment_name"),
        F.col("long_text").alias("description"),
    ).distinct()
    used = ledger_items.where(~is_blank("segment")).select(F.col("segment").alias("segment_code")).distinct()
    inferred = used.join(F.broadcast(master_rows.select(F.col("code").alias("segment_code"))), "segment_code", "left_anti").select(
        "segment_code", F.lit(None).cast("string").alias("segment_name"), F.lit(INFERRED_SEGMENT_TEXT).alias("description")
    )
    spark = code_values.sparkSession
    fixed = spark.createDataFrame([FIXED_SEGMENT], master.schema)
    return master.unionByName(inferred).distinct().unionByName(fixed)


# ---------------------------------------------------------------- accounts
def gl_account_load(gl_accounts: DataFrame, companies: DataFrame, code_values: DataFrame,
                    lang: str = DEFAULT_LANG, excluded: str = EXCLUDED_COMPANY) -> DataFrame:
    """Company accounts with names from the company's chart; one table for all sources."""
    c = companies.where(F.col("company") != F.lit(excluded)).select("company", "chart", "source_system")
    texts = code_values.where((F.col("domain") == F.lit("account")) & (F.col("lang") == F.lit(lang))).select(
        F.col("chart").alias("_chart"), F.col("code").alias("_code"), "short_text", "long_text"
    )
    a = gl_accounts.join(F.broadcast(c), "company")
    j = a.join(F.broadcast(texts), (F.col("chart") == F.col("_chart")) & (F.col("account") == F.col("_code")), "left")
    return j.select(
        composite_key("company", "account", sep="---", suffix="---").alias("account_id"),
        F.col("short_text").alias("account_name"),
        F.col("long_text").alias("account_description"),
        F.concat(F.col("company"), F.col("status_group")).alias("type_code"),
        "source_system",
    ).distinct()


def gl_account_types(gl_accounts: DataFrame, code_values: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Account types per company from the type texts, plus placeholders for types that
    accounts use but the master lacks.

    The master is every company of the accounts paired with every type text: both sides
    are bounded by the fixed company and code tables, so the product is small.
    """
    companies_used = gl_accounts.select("company").distinct()
    types = code_values.where((F.col("domain") == F.lit("account_type")) & (F.col("lang") == F.lit(lang))).select(
        "code", "short_text"
    )
    master = companies_used.crossJoin(F.broadcast(types)).select(
        F.concat("company", "code").alias("type_code"), F.col("short_text").alias("type_name"),
        F.lit(None).cast("string").alias("description"),
    )
    used = gl_accounts.where(F.col("status_group").isNotNull()).select(
        F.concat("company", "status_group").alias("type_code")
    ).distinct()
    inferred = used.join(master.select("type_code"), "type_code", "left_anti").select(
        "type_code", F.lit(INFERRED_TYPE_NAME).alias("type_name"), F.lit(INFERRED_TYPE_TEXT).alias("description")
    )
    return master.unionByName(inferred).distinct().withColumn("level", F.lit("2"))


# ---------------------------------------------------------------- documents
def latest_documents(doc_headers: DataFrame) -> DataFrame:
    """The latest version (greatest ``changed_at``) of every document."""
    return pick_per_key(doc_headers, DOC_KEY, [F.col("changed_at")], pick="max")


def accounting_transactions(doc_headers: DataFrame, companies: DataFrame, fiscal_periods: DataFrame) -> DataFrame:
    """Posted documents (latest version, blank status) with their fiscal period, the
    default rate type ``M`` and a cleaned reversal reason."""
    docs = latest_documents(doc_headers).where(is_blank("status"))
    c = companies.select("company", "country", F.col("fy_variant").alias("variant"))
    d = docs.join(F.broadcast(c), "company")
    j = d.join(numbered_periods(fiscal_periods), ["source_system", "variant", "fiscal_year", "period_no"], "left")
    return j.select(
        composite_key("company", "doc_no", "fiscal_year").alias("transaction_id"),
        "company", "country", "period_id", "doc_type", "header_text", "entered_on", "doc_date", "posted_on",
        "translated_on", "back_posted",
        default_if_blank("rate_type", DEFAULT_RATE_TYPE).alias("rate_type"),
        default_if_blank("reversal_code", F.lit(None).cast("string")).alias("reversal_code"),
        "source_system",
    )


# ---------------------------------------------------------------- lines, payments, activity
def distinct_lines(ledger_items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line key, with the key and ``columns`` (all columns by default).

    Rows equal on the key are exact copies, so a ``distinct`` over the key and the
    needed columns (a hash aggregate with map-side reduction) gives the same rows as a
    per-key pick; projecting first keeps the scan pruned to those columns.
    """
    if columns is None:
        return ledger_items.distinct()
    cols = list(dict.fromkeys([*LINE_KEY, *columns]))
    return ledger_items.select(*cols).distinct()


def _company_attrs(companies: DataFrame) -> DataFrame:
    return F.broadcast(companies.select(
        "company", F.col("country").alias("company_country"), F.col("currency").alias("local_currency"),
        "chart", F.col("fy_variant").alias("variant"), "controlling_area",
        F.col("source_system").alias("company_source"),
    ))


# Line columns used by the payment and activity loads.
PAYMENT_LINE_COLUMNS = ["party_type", "party", "doc_type", "debit_credit", "posted_on", "doc_date", "entered_on",
                        "period_no", "profit_centre", "cost_centre", "payment_method", "currency", "local_amt",
                        "txn_amt", "group_amt", "quantity", "invoice_no", "item_text", "source_system"]
# Line columns used by the rate and fact computations.
FACT_LINE_COLUMNS = ["account", "segment", "debit_credit", "posted_on", "doc_date", "entered_on", "currency",
                     "local_amt", "txn_amt", "group_amt", "quantity", "source_system"]


def _narrow_probes(raw_lines: DataFrame, companies: DataFrame) -> DataFrame:
    """The few line columns that period and rate lookups key on, with company
    attributes; distinct probe keys are taken from this narrow, column-pruned frame.

    The frame is bounded by companies, currencies and calendar days rather than by the
    number of lines, and it is materialised once so the large lines are scanned only
    by the main plan.
    """
    keys = raw_lines.select("company", "currency", "posted_on", "fiscal_year", "period_no").distinct()
    return materialize(keys.join(_company_attrs(companies), "company"))


def _with_master(lines: DataFrame, parties: DataFrame, required: bool) -> DataFrame:
    p = parties.select("company", "party", "reconciliation_account")
    if required:
        p = p.where(F.col("reconciliation_account").isNotNull() & (F.col("reconciliation_account") != F.lit("")))
        return lines.join(p, ["company", "party"], "inner")
    return lines.join(p, ["company", "party"], "left")


def _with_ledger(lines: DataFrame, ledger_table: DataFrame) -> DataFrame:
    led = F.broadcast(ledger_table.select(F.col("ledger_code").alias("chart"), "ledger_id"))
    return lines.join(led, "chart", "left")


def _with_period_by_date(lines: DataFrame, calendar: DataFrame, date_col: str = "posted_on",
                         probes: DataFrame | None = None) -> DataFrame:
    """Attach the fiscal month of each line's date. ``probes`` is a narrow frame with
    the same company columns; distinct keys are taken from it, so the wide lines are
    scanned once."""
    src = probes if probes is not None else lines
    keys = src.select(F.col("company_source").alias("source_system"), "variant", F.col(date_col).alias("on_date"))
    per = period_of_date(keys, calendar).select(
        F.col("source_system").alias("company_source"), "variant", F.col("on_date").alias(date_col), "period_id"
    )
    return lines.join(broadcast_if_small(materialize(per)), ["company_source", "variant", date_col], "left")


def _centres(df: DataFrame) -> DataFrame:
    return df.withColumn("profit_centre_id", guarded_concat("controlling_area", "profit_centre")).withColumn(
        "cost_centre_id", guarded_concat("controlling_area", "cost_centre")
    )


def _resolve_rates(lines: DataFrame, rates: DataFrame, pairs: dict[str, tuple[str, str]], pick: str,
                   date_col: str = "posted_on", probe_source: DataFrame | None = None) -> DataFrame:
    """Attach one rate column per named (from, to) pair.

    All pairs are resolved in one as-of pass over the distinct (currency, local
    currency, date) keys of ``probe_source`` (a narrow projection of the same lines),
    attached to those keys, materialised, and joined onto the lines once. The key
    table is bounded by currencies and calendar days, and is broadcast behind a size
    check.
    """
    src = probe_source if probe_source is not None else lines
    key_cols = list(dict.fromkeys([c for a, b in pairs.values() for c in (a, b) if c != GROUP_CURRENCY] + [date_col]))
    keys = src.select(*key_cols).distinct()
    probes = None
    for _, (a, b) in pairs.items():
        to = F.lit(b) if b == GROUP_CURRENCY else F.col(b)
        p = keys.select(F.col(a).alias("from_ccy"), to.alias("to_ccy"), F.col(date_col).alias("on_date"))
        probes = p if probes is None else probes.unionByName(p)
    resolved = asof_rate(probes, rates, pick=pick)
    table = keys
    for name, (a, b) in pairs.items():
        to = F.lit(b) if b == GROUP_CURRENCY else F.col(b)
        table = attach_rate(table, resolved, F.col(a), to, F.col(date_col), name)
    table = materialize(table.select(*[F.col(c).alias(f"_rk_{c}") for c in key_cols],
                                     *[F.col(n) for n in pairs]))
    # NULL-safe: a line without a local currency still gets its rate to the group
    cond = None
    for c in key_cols:
        e = F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
        cond = e if cond is None else cond & e
    return lines.join(broadcast_if_small(table), cond, "left").drop(*[f"_rk_{c}" for c in key_cols])


def payables_payments(ledger_items: DataFrame, companies: DataFrame, parties: DataFrame, ledger_table: DataFrame,
                      calendar: DataFrame, typed_rates: DataFrame) -> DataFrame:
    """Vendor payment lines with ledger, fiscal period, centres and three rates chosen by
    the earliest-eligible rule; the vendor master is optional."""
    raw = ledger_items.where((F.col("party_type") == F.lit("K")) & F.col("doc_type").isin(*PAYABLE_PAYMENT_TYPES))
    probes = _narrow_probes(raw, companies)
    lines = distinct_lines(raw, PAYMENT_LINE_COLUMNS).join(_company_attrs(companies), "company")
    lines = _with_master(lines, parties, required=False)
    lines = _with_ledger(lines, ledger_table)
    lines = _with_period_by_date(lines, calendar, probes=probes)
    lines = _centres(lines)
    rates = rates_for_pairs(typed_rates, DEFAULT_RATE_TYPE)
    lines = _resolve_rates(lines, rates, {
        "_r_tl": ("currency", "local_currency"), "_r_tg": ("currency", GROUP_CURRENCY),
        "_r_lg": ("local_currency", GROUP_CURRENCY),
    }, pick="earliest", probe_source=probes)
    return lines.select(
        composite_key(*LINE_KEY).alias("payment_id"), "company", "doc_type", "debit_credit",
        F.col("party").alias("vendor"),
        composite_key("company", "reconciliation_account", sep="---", suffix="---").alias("gl_account"),
        "ledger_id", F.col("posted_on").alias("effective_date"), "period_id",
        F.col("profit_centre_id").alias("profit_centre"), F.col("cost_centre_id").alias("cost_centre"),
        guarded_concat("company_country", "payment_method").alias("method_category"),
        F.col("currency").alias("txn_currency"), "local_currency",
        identity_rate("_r_tl", "currency", "local_currency").alias("txn_to_local_rate"),
        identity_rate("_r_tg", "currency", F.lit(GROUP_CURRENCY)).alias("txn_to_group_rate"),
        identity_rate("_r_lg", "local_currency", F.lit(GROUP_CURRENCY)).alias("local_to_group_rate"),
        "local_amt", "txn_amt", "group_amt", "source_system",
    )


def receivables_payments(ledger_items: DataFrame, companies: DataFrame, parties: DataFrame, ledger_table: DataFrame,
                         calendar: DataFrame, typed_rates: DataFrame) -> DataFrame:
    """Customer payment lines of customers with a reconciliation account, with period and
    two earliest-eligible rates; negative rates are inverted."""
    raw = ledger_items.where((F.col("party_type") == F.lit("D")) & F.col("doc_type").isin(*RECEIVABLE_PAYMENT_TYPES))
    probes = _narrow_probes(raw, companies)
    lines = distinct_lines(raw, PAYMENT_LINE_COLUMNS).join(_company_attrs(companies), "company")
    lines = _with_master(lines, parties, required=True)
    lines = _with_ledger(lines, ledger_table)
    lines = _with_period_by_date(lines, calendar, probes=probes)
    lines = _centres(lines)
    rates = rates_for_pairs(typed_rates, DEFAULT_RATE_TYPE)
    lines = _resolve_rates(lines, rates, {
        "_r_tl": ("currency", "local_currency"), "_r_tg": ("currency", GROUP_CURRENCY),
    }, pick="earliest", probe_source=probes)
    to_group = F.when(F.col("currency") == F.lit(GROUP_CURRENCY), F.lit(1).cast(RATE)).otherwise(
        invert_negative_rate("_r_tg"))
    return lines.select(
        composite_key(*LINE_KEY).alias("payment_id"), "company", "doc_type", "debit_credit",
        F.col("party").alias("customer"),
        composite_key("company", "reconciliation_account", sep="---", suffix="---").alias("gl_account"),
        "ledger_id", F.col("doc_date").alias("effective_date"), "period_id",
        F.col("profit_centre_id").alias("profit_centre"), F.col("cost_centre_id").alias("cost_centre"),
        F.lit(None).cast("string").alias("method_category"),
        F.col("currency").alias("txn_currency"), "local_currency",
        invert_negative_rate("_r_tl").alias("txn_to_local_rate"),
        to_group.cast(RATE).alias("txn_to_group_rate"),
        F.lit(None).cast(RATE).alias("local_to_group_rate"),
        "local_amt", "txn_amt", "group_amt", "source_system",
    )


def subledger_activity(ledger_items: DataFrame, companies: DataFrame, parties: DataFrame, ledger_table: DataFrame,
                       fiscal_periods: DataFrame, typed_rates: DataFrame) -> DataFrame:
    """Customer lines that are not payments, with period by number and the latest rates."""
    raw = ledger_items.where((F.col("party_type") == F.lit("D")) & ~F.col("doc_type").isin(*RECEIVABLE_PAYMENT_TYPES))
    probes = _narrow_probes(raw, companies)
    lines = distinct_lines(raw, PAYMENT_LINE_COLUMNS).join(_company_attrs(companies), "company")
    lines = _with_master(lines, parties, required=True)
    lines = _with_ledger(lines, ledger_table)
    per = numbered_periods(fiscal_periods, month_only=True).withColumnRenamed("source_system", "company_source")
    lines = lines.join(per, ["company_source", "variant", "fiscal_year", "period_no"], "left")
    lines = _centres(lines)
    rates = rates_for_pairs(typed_rates, DEFAULT_RATE_TYPE)
    lines = _resolve_rates(lines, rates, {
        "_r_tl": ("currency", "local_currency"), "_r_tg": ("currency", GROUP_CURRENCY),
    }, pick="latest", probe_source=probes)
    return lines.select(
        composite_key(*LINE_KEY).alias("activity_id"), composite_key(*DOC_KEY).alias("batch_id"),
        "company", "doc_type", "debit_credit", F.col("party").alias("customer"), "invoice_no",
        composite_key("company", "reconciliation_account", sep="---", suffix="---").alias("gl_account"),
        "ledger_id", F.col("entered_on").alias("entry_ts"), F.col("posted_on").alias("posting_date"), "item_text",
        "period_id", F.col("profit_centre_id").alias("profit_centre"), F.col("cost_centre_id").alias("cost_centre"),
        "quantity", F.col("currency").alias("txn_currency"), "local_currency",
        identity_rate("_r_tg", "currency", F.lit(GROUP_CURRENCY)).alias("txn_to_group_rate"),
        identity_rate("_r_tl", "currency", "local_currency").alias("txn_to_local_rate"),
        "local_amt", "txn_amt", "group_amt", "source_system",
    )


# ---------------------------------------------------------------- dimensions
def period_dimension(calendar: DataFrame) -> DataFrame:
    """Keyed accounting periods: per-source key range plus a dense number in period-id
    order, derived half year, zero for missing numbers and a standard period type."""
    keyed = surrogate_keys(calendar, [F.col("period_id")], "period_key", base=key_base("source_system"),
                           group=[F.col("source_system")])
    half = F.coalesce(
        F.col("half"),
        F.when(F.col("quarter").isNull(), F.lit("0")).when(F.col("quarter").isin("1", "2"), F.lit("1")).otherwise(F.lit("2")),
    )
    return keyed.select(
        "period_key", "period_id", "fiscal_year",
        F.coalesce(try_cast(F.btrim(F.col("period_no"), F.lit(" \t")), "int"), F.lit(0)).alias("period_no"),
        "period_type", "period_name",
        default_if_blank("description", MISSING_LABEL).alias("description"),
        "start_ts", "end_ts", "year_start", half.alias("half"),
        F.coalesce("quarter", F.lit("0")).alias("quarter"), F.coalesce("month", F.lit("0")).alias("month"),
        "variant", classify_like("period_type", PERIOD_TYPE_PATTERNS).alias("standard_type"), "source_system",
    )


ACCOUNT_DIM_COLUMNS = ["account_key", "account_id", "natural_account", "type_code", "type_name", "type_description",
                       "account_name", "source_system"]


def account_dimension(accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    """Keyed accounts with the natural account number, label fallbacks and one unknown
    member per source system."""
    t = account_types.select("type_code", "type_name", F.col("description").alias("type_description"))
    rows = accounts.distinct().join(t, "type_code", "left")
    order = [F.col(c).asc_nulls_first() for c in
             ["account_id", "account_name", "account_description", "type_code", "type_name", "type_description"]]
    keyed = surrogate_keys(rows, order, "account_key", base=key_base("source_system"), group=[F.col("source_system")])
    members = keyed.select(
        "account_key",
        F.coalesce("account_id", F.lit(MISSING_CODE)).alias("account_id"),
        key_segment("account_id", "---", 1).alias("natural_account"),
        F.coalesce("type_code", F.lit(MISSING_CODE)).alias("type_code"),
        fallback_label("type_name", "type_description").alias("type_name"),
        fallback_label("type_description", "type_name").alias("type_description"),
        fallback_label("account_name", "account_description").alias("account_name"),
        "source_system",
    )
    unknown = accounts.select("source_system").distinct().select(
        unknown_key("source_system").alias("account_key"), F.lit(MISSING_CODE).alias("account_id"),
        F.lit(MISSING_CODE).alias("natural_account"), F.lit(MISSING_CODE).alias("type_code"),
        F.lit(MISSING_LABEL).alias("type_name"), F.lit(MISSING_LABEL).alias("type_description"),
        F.lit(MISSING_LABEL).alias("account_name"), "source_system",
    )
    return members.unionByName(unknown)


ATTRIBUTE_CODES = ["rate_type", "doc_type", "entry_code", "back_posted", "reversal_code"]


def attribute_code_exprs(doc_type: str = "doc_type") -> list:
    """The five attribute codes as the dimension stores them, from raw header fields
    (rate type, document type, back-posting flag, reversal reason) and the line's
    debit/credit indicator."""
    return [
        F.coalesce("rate_type", F.lit(MISSING_CODE)).alias("rate_type"),
        F.coalesce(doc_type, F.lit(MISSING_CODE)).alias("doc_type"),
        F.when(F.col("debit_credit").isNull(), F.lit(MISSING_LABEL)).otherwise(
            decode_codes("debit_credit", ENTRY_CODE_MAP)).alias("entry_code"),
        normalize_flag("back_posted", style="batch").alias("back_posted"),
        F.when(F.col("reversal_code").isNull() | (F.col("reversal_code") == F.lit("")), F.lit(MISSING_CODE)).otherwise(
            F.col("reversal_code")).alias("reversal_code"),
    ]


def attribute_codes(transactions: DataFrame, ledger_items: DataFrame) -> DataFrame:
    """The five attribute codes of every line of a posted transaction."""
    t = transactions.select("transaction_id", "rate_type", "doc_type", "back_posted", "reversal_code", "source_system")
    lines = ledger_items.select(composite_key(*DOC_KEY).alias("transaction_id"), "debit_credit")
    return lines.join(t, "transaction_id").select(*attribute_code_exprs(), "source_system")


def attribute_dimension(transactions: DataFrame, ledger_items: DataFrame, code_values: DataFrame) -> DataFrame:
    """Junk dimension of observed attribute combinations with labels and keys, plus an
    unknown member per source system."""
    combos = attribute_codes(transactions, ledger_items).distinct()
    rate_l = code_labels(code_values, "rate_type").select(
        F.col("code").alias("rate_type"), F.col("name").alias("rate_type_name"))
    doc_l = code_labels(code_values, "doc_type").select(
        F.col("code").alias("doc_type"), F.col("name").alias("doc_type_name"),
        F.col("description").alias("doc_type_description"))
    rev_l = code_labels(code_values, "reversal_reason").select(
        F.col("code").alias("reversal_code"), F.col("name").alias("reversal_name"))
    ent = entry_types(code_values.sparkSession)
    labelled = (
        combos.join(F.broadcast(rate_l), "rate_type", "left")
        .join(F.broadcast(doc_l), "doc_type", "left")
        .join(F.broadcast(rev_l), "reversal_code", "left")
        .join(F.broadcast(ent), "entry_code", "left")
    )
    keyed = surrogate_keys(labelled, [F.col(c) for c in ATTRIBUTE_CODES], "attribute_key",
                           base=key_base("source_system"), group=[F.col("source_system")])
    members = keyed.select(
        "attribute_key", "rate_type", F.coalesce("rate_type_name", F.lit(MISSING_LABEL)).alias("rate_type_name"),
        "doc_type", F.coalesce("doc_type_name", F.lit(MISSING_LABEL)).alias("doc_type_name"),
        F.coalesce("doc_type_description", F.lit(MISSING_LABEL)).alias("doc_type_description"),
        "entry_code", F.coalesce("entry_name", F.lit(MISSING_LABEL)).alias("entry_name"),
        "back_posted", "reversal_code", F.coalesce("reversal_name", F.lit(MISSING_LABEL)).alias("reversal_name"),
        "source_system",
    )
    unknown = keyed.select("source_system").distinct().select(
        unknown_key("source_system").alias("attribute_key"), F.lit(MISSING_CODE).alias("rate_type"),
        F.lit(MISSING_LABEL).alias("rate_type_name"), F.lit(MISSING_CODE).alias("doc_type"),
        F.lit(MISSING_LABEL).alias("doc_type_name"), F.lit(MISSING_LABEL).alias("doc_type_description"),
        F.lit(MISSING_CODE).alias("entry_code"), F.lit(MISSING_LABEL).alias("entry_name"),
        F.lit("N").alias("back_posted"), F.lit(MISSING_CODE).alias("reversal_code"),
        F.lit(MISSING_LABEL).alias("reversal_name"), "source_system",
    )
    return members.unionByName(unknown)


# ---------------------------------------------------------------- line rates and the fact
def line_rates(ledger_items: DataFrame, companies: DataFrame, typed_rates: DataFrame,
               probes: DataFrame | None = None, columns: list[str] = FACT_LINE_COLUMNS) -> DataFrame:
    """Per distinct line of a known company: the three latest-eligible rates with the
    identity fallback for NULL or zero rates, and the derived group and local amounts.
    ``probes`` are the narrow lookup keys of the same lines, if the caller has them."""
    probes = _narrow_probes(ledger_items, companies) if probes is None else probes
    lines = distinct_lines(ledger_items, columns).join(_company_attrs(companies), "company")
    rates = rates_for_pairs(typed_rates, DEFAULT_RATE_TYPE)
    lines = _resolve_rates(lines, rates, {
        "_r_tl": ("currency", "local_currency"), "_r_tg": ("currency", GROUP_CURRENCY),
        "_r_lg": ("local_currency", GROUP_CURRENCY),
    }, pick="latest", probe_source=probes)
    lines = (
        lines.withColumn("txn_to_local_rate", identity_rate("_r_tl", "currency", "local_currency", only_if_missing=True))
        .withColumn("txn_to_group_rate", identity_rate("_r_tg", "currency", F.lit(GROUP_CURRENCY), only_if_missing=True))
        .withColumn("local_to_group_rate",
                    identity_rate("_r_lg", "local_currency", F.lit(GROUP_CURRENCY), only_if_missing=True))
    )
    group, local = derive_amounts("local_amt", "txn_amt", "group_amt", "txn_to_local_rate", "txn_to_group_rate",
                                  "local_to_group_rate")
    return lines.withColumn("derived_group_amt", group).withColumn("derived_local_amt", local).drop(
        "_r_tl", "_r_tg", "_r_lg")


#: Dimensions of the codes that stand on a ledger line itself.
LINE_CODES = ["segment", "currency", "entity", "centre"]


def with_line_codes(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the line's four codes as ``<dimension>_code``: its segment, the company's and its own
    currency, the company as a legal entity, and the controlling area with the profit centre.

    ``lines`` has its company's columns. A code with a blank part is missing (NULL).
    """
    def code(*parts: str, sep: str = ""):
        whole = F.concat_ws(sep, *parts)
        blank = reduce(lambda x, y: x | y, [is_blank(p) for p in parts])
        return F.when(~blank & (whole != F.lit(MISSING_CODE)), whole)

    entities = F.broadcast(legal_entities(companies).select(F.col("entity_no").alias("company"), F.lit(True).alias("_entity")).distinct())
    return lines.join(entities, "company", "left").withColumns({
        "segment_code": code("segment"), "currency_code": code("local_currency", "currency", sep="/"),
        "entity_code": F.when(F.col("_entity"), code("company")), "centre_code": code("controlling_area", "profit_centre"),
    }).drop("_entity")


def line_code_dimensions(transactions: DataFrame, ledger_items: DataFrame, companies: DataFrame, entities: DataFrame,
                         segments: DataFrame) -> DataFrame:
    """The dimensions of the codes on posted lines: keys in each source system's range, names,
    and one unknown member for each dimension and source system."""
    posted = transactions.select("transaction_id", F.col("source_system").alias("_source"))
    lines = ledger_items.select(*DOC_KEY, "segment", "currency", "profit_centre").withColumn("transaction_id", composite_key(*DOC_KEY))
    lines = with_line_codes(lines.join(posted, "transaction_id").join(_company_attrs(companies), "company"), companies)
    members = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_code").alias("code")) for d in LINE_CODES]))
    codes = materialize(lines.select(F.col("_source").alias("source_system"), members.alias("m")).select(
        "m.dimension", "source_system", "m.code").distinct())
    names = segments.select(F.lit("segment").alias("dimension"), F.col("segment_code").alias("code"), F.col("description").alias("name"))
    names = names.unionByName(entities.select(F.lit("entity").alias("dimension"), F.col("entity_no").alias("code"), "name"))
    known = codes.where(F.col("code").isNotNull()).join(
        names.groupBy("dimension", "code").agg(F.min("name").alias("name")), ["dimension", "code"], "left")
    keyed = surrogate_keys(known, [F.col("code")], "member_key", base=key_base("source_system"),
                           group=[F.col("dimension"), F.col("source_system")])
    unknown = codes.select("source_system").distinct().select(
        F.explode(F.array(*map(F.lit, LINE_CODES))).alias("dimension"), "source_system",
        unknown_key("source_system").alias("member_key"), F.lit(MISSING_CODE).alias("code"), F.lit(MISSING_LABEL).alias("name"))
    return keyed.select("dimension", "source_system", "member_key", "code", F.coalesce("name", F.lit(MISSING_LABEL)).alias("name")).unionByName(unknown)


def gl_line_fact(ledger_items: DataFrame, companies: DataFrame, typed_rates: DataFrame, calendar: DataFrame,
                 transactions: DataFrame, account_dim: DataFrame, attribute_dim: DataFrame, period_dim: DataFrame,
                 code_dim: DataFrame, ledger_table: DataFrame) -> DataFrame:
    """One row per ledger line: seven dimension keys (account, attribute, period, segment,
    currency pair, legal entity and profit centre; the source's unknown member where nothing
    matches), the ledger, dates, three rates and the stated and derived amounts.

    Keys are shared expressions with the dimensions (the same account id and attribute
    codes), and every dimension lookup is a left join on a key-unique dimension, so the
    fact keeps exactly one row per line.
    """
    probes = _narrow_probes(ledger_items, companies)
    lines = line_rates(ledger_items, companies, typed_rates, probes, [*FACT_LINE_COLUMNS, "profit_centre"])
    lines = lines.withColumn("_account_id", composite_key("company", "account", sep="---", suffix="---"))
    acc = account_dim.where(F.col("account_key") > 0).select(
        F.col("account_id").alias("_acc_id"), F.col("source_system").alias("_acc_src"), "account_key")
    lines = lines.join(acc, (F.col("_account_id") == F.col("_acc_id")) & (F.col("source_system") == F.col("_acc_src")),
                       "left").drop("_acc_id", "_acc_src")
    # attribute combination of the line's posted header; lines without one stay unknown
    t = transactions.select("transaction_id", "rate_type", F.col("doc_type").alias("_h_doc_type"), "back_posted",
                            "reversal_code")
    lines = lines.withColumn("transaction_id", composite_key(*DOC_KEY)).join(t, "transaction_id", "left")
    codes = attribute_code_exprs(doc_type="_h_doc_type")
    lines = lines.select("*", *[c.alias(f"_attr_{n}") for c, n in zip(codes, ATTRIBUTE_CODES)])
    attr = attribute_dim.where(F.col("attribute_key") > 0).select(
        *[F.col(c).alias(f"_dim_{c}") for c in ATTRIBUTE_CODES], F.col("source_system").alias("_dim_src"),
        "attribute_key")
    cond = F.col("source_system") == F.col("_dim_src")
    for c in ATTRIBUTE_CODES:
        cond = cond & (F.col(f"_attr_{c}") == F.col(f"_dim_{c}"))
    lines = lines.join(attr, cond & F.col("rate_type").isNotNull(), "left")
    # period of the posting date, keyed from the narrow probe table
    lines = _with_period_by_date(lines, calendar, probes=probes)
    per = period_dim.select(F.col("period_id"), F.col("period_key"))
    lines = lines.join(per, "period_id", "left")
    lines = with_line_codes(lines, companies)
    for d in LINE_CODES:
        members = code_dim.where((F.col("dimension") == F.lit(d)) & (F.col("member_key") > 0)).select(
            "source_system", F.col("code").alias(f"{d}_code"), F.col("member_key").alias(f"{d}_key"))
        lines = lines.join(members, ["source_system", f"{d}_code"], "left")
    lines = _with_ledger(lines, ledger_table)
    unknown = unknown_key("source_system")
    return lines.select(
        composite_key(*LINE_KEY).alias("line_id"), *LINE_KEY,
        F.coalesce("account_key", unknown).alias("account_key"),
        F.coalesce("attribute_key", unknown).alias("attribute_key"),
        F.coalesce("period_key", unknown).alias("period_key"),
        F.coalesce("segment_key", unknown).alias("segment_key"),
        F.coalesce("currency_key", unknown).alias("currency_key"),
        F.coalesce("entity_key", unknown).alias("entity_key"),
        F.coalesce("centre_key", unknown).alias("profit_centre_key"),
        F.when(F.col("segment_key").isNotNull(), F.col("segment_code")).otherwise(F.lit(MISSING_CODE)).alias("segment_code"),
        F.coalesce("ledger_id", unknown).alias("ledger_id"),
        F.col("company").alias("entity_no"), F.col("centre_code").alias("profit_centre_code"),
        F.coalesce("currency", F.lit(MISSING_CODE)).alias("txn_currency"),
        F.coalesce("local_currency", F.lit(MISSING_CODE)).alias("local_currency"),
        F.col("posted_on").alias("posting_date"), "doc_date", F.col("entered_on").alias("entry_date"),
        "txn_to_local_rate", "txn_to_group_rate", "local_to_group_rate",
        "local_amt", "txn_amt", "group_amt", "derived_group_amt", "derived_local_amt", "quantity", "source_system",
    )
