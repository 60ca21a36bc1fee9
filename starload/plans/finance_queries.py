"""Named finance queries over a folder of raw tables.

Each function takes ``(spark, folder)`` and returns a DataFrame. Loads write their
tables into the session's work folder and return them read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.money import RATE
from starload.functions.text import composite_key, is_blank
from starload.operators import profile
from starload.operators.numbering import dense_number
from starload.operators.temporal import asof_rate, period_of_date
from starload.operators.versions import pick_per_key
from starload.plans import finance as fin
from starload.plans import finance_reports as reports
from starload.plans import increments
from starload.plans.finance_load import FinanceLoad
from starload.session import warehouse_dir
from starload.sources.calendar import load_fiscal_periods
from starload.sources.rates import load_rates
from starload.sources.tables import Tables
from starload.sources.versioned import VersionedTable
from starload.sources.writers import overwrite_dynamic, overwrite_static

LINE_KEY = fin.LINE_KEY


def _job(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return FinanceLoad(spark, folder).run(name)

    run.__name__ = name
    run.__doc__ = f"Run the ``{name}`` load job and return its table read back."
    return run


code_lists = _job("code_lists")
fiscal_period_load = _job("fiscal_period_load")
rate_file_load = _job("rate_file_load")
ledger_load = _job("ledger_load")
legal_entities = _job("legal_entities")
business_segments = _job("business_segments")
gl_account_load = _job("gl_account_load")
gl_account_types = _job("gl_account_types")
accounting_transactions = _job("accounting_transactions")
payables_payments = _job("payables_payments")
receivables_payments = _job("receivables_payments")
subledger_activity = _job("subledger_activity")
period_dimension = _job("period_dimension")
account_dimension = _job("account_dimension")
attribute_dimension = _job("attribute_dimension")
line_code_dimensions = _job("line_code_dimensions")


def finance_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole finance load in dependency order; one row per job with its row count."""
    return FinanceLoad(spark, folder, write_all=True).run_all()


def _line_fact(load: FinanceLoad) -> DataFrame:
    t = load.t
    return fin.gl_line_fact(
        t.ledger_items, t.companies, load.get("rate_file_load"), load.get("fiscal_period_load"),
        load.get("accounting_transactions"), load.get("account_dimension"), load.get("attribute_dimension"),
        load.get("period_dimension"), load.get("line_code_dimensions"), load.get("ledger_load"),
    )


def gl_line_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger line fact over the dimensions of the same inputs.

    As in the whole load, the integrated tables and dimensions the fact reads are
    written first and read back, so the fact plan joins the lines to stored tables.
    """
    return _line_fact(FinanceLoad(spark, folder, write_all=True))


def group_result_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group-currency totals by year, quarter, legal entity and segment, with subtotals."""
    load = FinanceLoad(spark, folder, write_all=True)
    return reports.group_result_report(_line_fact(load), load.get("period_dimension"), load.get("line_code_dimensions"))


def open_item_ageing(spark: SparkSession, folder: str, key_date: str = "2016-12-31") -> DataFrame:
    """Receivable and payable items open on the key date, per party and age."""
    return reports.open_item_ageing(Tables(spark, folder).ledger_items, key_date)


def open_item_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Open foreign-currency items at every month-end's rate, with unrealised gains and losses."""
    t = Tables(spark, folder)
    return reports.open_item_revaluation(t.ledger_items, t.companies, load_rates(t.fx_rates))


def transaction_increment_load(spark: SparkSession, folder: str, cutoff: str = "2017-07-01 00:00:00") -> DataFrame:
    """Load the documents' first versions, apply all later ones as an increment, and return
    what it did to each transaction."""
    t = Tables(spark, folder)
    first, later = increments.split_deliveries(t.doc_headers, cutoff)
    schema = fin.accounting_transactions(first, t.companies, t.fiscal_periods).schema
    table = VersionedTable(spark, os.path.join(warehouse_dir(spark, folder, "finance"), "transactions"), schema, "source_system")
    loaded = increments.load_transactions(table, first, t.companies, t.fiscal_periods)
    applied = increments.apply_increment(table, later, t.companies, t.fiscal_periods)
    return increments.transaction_changes(table.read(loaded), table.read(applied))


# ---------------------------------------------------------------- rates and periods
def rate_as_of(spark: SparkSession, folder: str, group: str = fin.GROUP_CURRENCY,
               rate_type: str = fin.DEFAULT_RATE_TYPE) -> DataFrame:
    """Latest rate to the group currency in effect on each (currency, posting date)."""
    t = Tables(spark, folder)
    probes = t.ledger_items.where(F.col("currency").isNotNull()).select(
        F.col("currency").alias("from_ccy"), F.lit(group).alias("to_ccy"), F.col("posted_on").alias("on_date"))
    rates = load_rates(t.fx_rates).where(F.col("rate_type") == F.lit(rate_type)).where(F.col("valid_from").isNotNull())
    r = asof_rate(probes, rates, pick="latest")
    return r.select(F.col("from_ccy").alias("currency"), F.col("on_date").alias("posted_on"),
                    F.col("rate").cast(RATE).alias("rate"), "valid_from")


# SQL body of the rate function: the earliest staged rate of the pair effective on or
# before the date. ``pair_first_rates`` holds each pair's first rate, so the lookup is
# an equality join after decorrelation.
RATE_ON_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION rate_on(from_ccy STRING, to_ccy STRING, on_date DATE)
RETURNS DECIMAL(18,9)
RETURN SELECT max(p.derived_rate)
       FROM pair_first_rates p
       WHERE p.from_ccy = rate_on.from_ccy AND p.to_ccy = rate_on.to_ccy AND p.valid_from <= rate_on.on_date
"""


def first_rates(typed_rates: DataFrame) -> DataFrame:
    """Each pair's earliest rate (any type); equal start dates take the lowest rate."""
    r = typed_rates.where(F.col("valid_from").isNotNull()).select("from_ccy", "to_ccy", "valid_from", "derived_rate")
    return pick_per_key(r, ["from_ccy", "to_ccy"],
                        [F.col("valid_from"), F.col("derived_rate").isNull(), F.col("derived_rate")], pick="min")


def register_rate_function(spark: SparkSession, typed_rates: DataFrame) -> None:
    """Register ``rate_on(from, to, date)`` for SQL over the given staged rates."""
    first_rates(typed_rates).createOrReplaceTempView("pair_first_rates")
    spark.sql(RATE_ON_FUNCTION_SQL)


def rate_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """The callable rate function over every (line currency, company currency, posting
    date); the function is also registered for SQL as ``rate_on``."""
    t = Tables(spark, folder)
    rates = load_rates(t.fx_rates)
    register_rate_function(spark, rates)
    c = F.broadcast(t.companies.select("company", F.col("currency").alias("to_ccy")))
    probes = t.ledger_items.select("company", F.col("currency").alias("from_ccy"), F.col("posted_on").alias("on_date")) \
        .join(c, "company").where(F.col("from_ccy").isNotNull() & F.col("to_ccy").isNotNull())
    r = asof_rate(probes, rates.where(F.col("valid_from").isNotNull()), pick="earliest")
    return r.select("from_ccy", "to_ccy", "on_date", F.col("rate").cast(RATE).alias("rate"))


def period_of_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal month of each (company, posting date), by range join on the calendar."""
    t = Tables(spark, folder)
    calendar = load_fiscal_periods(t.fiscal_periods)
    c = F.broadcast(t.companies.select("company", "source_system", F.col("fy_variant").alias("variant")))
    keys = t.ledger_items.select("company", "posted_on").distinct().join(c, "company")
    per = period_of_date(keys.select("source_system", "variant", F.col("posted_on").alias("on_date")), calendar)
    return keys.join(per.withColumnRenamed("on_date", "posted_on"), ["source_system", "variant", "posted_on"], "left") \
        .select("company", "posted_on", "period_id", F.col("fiscal_year").cast("int"), F.col("period_no").cast("int"))


def currency_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Three rates per line with identity fallbacks, and the derived amounts."""
    t = Tables(spark, folder)
    r = fin.line_rates(t.ledger_items, t.companies, load_rates(t.fx_rates))
    return r.select(*LINE_KEY, F.col("currency").alias("txn_currency"), "local_currency", "txn_to_local_rate",
                    "txn_to_group_rate", "local_to_group_rate", "derived_group_amt", "derived_local_amt")


def rate_moving_average(spark: SparkSession, folder: str, rate_type: str = fin.DEFAULT_RATE_TYPE) -> DataFrame:
    """Mean rate over the previous, current and next validity date of each pair."""
    t = Tables(spark, folder)
    r = load_rates(t.fx_rates).where(
        (F.col("rate_type") == F.lit(rate_type)) & F.col("valid_from").isNotNull() & F.col("derived_rate").isNotNull())
    w = Window.partitionBy("from_ccy", "to_ccy").orderBy("valid_from", "derived_rate").rowsBetween(-1, 1)
    return r.select("from_ccy", "to_ccy", "valid_from", "derived_rate",
                    F.avg(F.col("derived_rate").cast("double")).over(w).alias("avg3"))


# ---------------------------------------------------------------- ledger reports
def ledger_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Trial balance per company, account, fiscal year and period."""
    lines = fin.distinct_lines(Tables(spark, folder).ledger_items, ["account", "period_no", "debit_credit", "local_amt"])
    amt = F.col("local_amt")
    zero = F.lit(0).cast("decimal(38,2)")
    return lines.groupBy("company", "account", "fiscal_year", "period_no").agg(
        F.coalesce(F.sum(F.when(F.col("debit_credit") == F.lit("S"), amt)), zero).cast("decimal(38,2)").alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("debit_credit") == F.lit("H"), amt)), zero).cast("decimal(38,2)").alias("credit_total"),
        F.coalesce(F.sum(amt), zero).cast("decimal(38,2)").alias("net_total"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
    )


def dense_party_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free keys 1..n for the distinct parties in byte order, with line counts."""
    items = Tables(spark, folder).ledger_items
    counts = items.where(F.col("party").isNotNull()).groupBy("party").agg(F.count(F.lit(1)).cast("long").alias("line_count"))
    keyed = dense_number(counts, [F.col("party")], out="party_key")
    return keyed.select("party", "party_key", "line_count")


def top_open_items(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k largest open customer and vendor items by absolute local amount."""
    lines = fin.distinct_lines(Tables(spark, folder).ledger_items,
                               ["clearing_date", "party_type", "party", "local_amt"]).where(
        F.col("clearing_date").isNull() & F.col("party_type").isin("D", "K") & F.col("local_amt").isNotNull())
    order = [F.abs("local_amt").desc(), *[F.col(c).asc() for c in LINE_KEY]]
    top = lines.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LINE_KEY, "party_type", "party", "local_amt")


def distinct_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct and NULL counts of every ledger line column."""
    return profile.distinct_value_counts(Tables(spark, folder).ledger_items)


def distinct_value_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct estimates and exact NULL counts of every ledger line column."""
    return profile.distinct_value_estimates(Tables(spark, folder).ledger_items)


def unknown_member_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that would fall to the unknown account, segment and period members."""
    load = FinanceLoad(spark, folder)
    lines = fin.distinct_lines(load.t.ledger_items, ["account", "segment", "posted_on"])
    acc = load.get("gl_account_load").select(F.col("account_id").alias("_aid")).distinct().withColumn("_acc", F.lit(1))
    seg = load.get("business_segments").select(F.col("segment_code").alias("_sid")).distinct().withColumn("_seg", F.lit(1))
    per = period_of_posting(spark, load.t.folder).where(F.col("period_id").isNotNull()).select(
        F.col("company").alias("_pc"), F.col("posted_on").alias("_pd"), F.lit(1).alias("_per"))
    j = (
        lines.withColumn("_aid", composite_key("company", "account", sep="---", suffix="---"))
        .join(acc, "_aid", "left")
        .join(seg, F.col("segment") == F.col("_sid"), "left")
        .join(per, (F.col("company") == F.col("_pc")) & (F.col("posted_on") == F.col("_pd")), "left")
    )
    one = j.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_acc").isNull()).alias("account"),
        F.count_if(is_blank("segment") | F.col("_seg").isNull()).alias("segment"),
        F.count_if(F.col("_per").isNull()).alias("period"),
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("long").alias("unknown_lines")) for d in
        ("account", "segment", "period")
    ]))
    return one.select(rows.alias("_r"), F.col("lines").cast("long").alias("lines")).select(
        "_r.dimension", "_r.unknown_lines", "lines")


# ---------------------------------------------------------------- partition writes
def single_partition_replace(spark: SparkSession, folder: str, source: str = "2204103") -> DataFrame:
    """Load the lines partitioned by source system, then replace one named partition
    with that source's open lines; the other partitions are untouched."""
    lines = fin.distinct_lines(Tables(spark, folder).ledger_items)
    path = os.path.join(warehouse_dir(spark, folder, "finance"), "lines_by_source")
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source_system").parquet(path)
    open_lines = lines.where((F.col("source_system") == F.lit(source)) & F.col("clearing_date").isNull())
    back = overwrite_static(open_lines, path, {"source_system": source})
    return back.select(*LINE_KEY, "clearing_date", "source_system")


def write_lines_by_year(lines: DataFrame, path: str) -> None:
    """Replace the whole lines table, partitioned by source system and fiscal year."""
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "source_system", "fiscal_year").parquet(path)


def replace_present_partitions(delta: DataFrame, path: str) -> DataFrame:
    """Replace only the (source system, fiscal year) partitions present in ``delta``."""
    return overwrite_dynamic(delta, path, ["source_system", "fiscal_year"])
