"""Run the finance jobs over a folder of raw tables, writing each output table.

``FinanceLoad`` resolves a job's inputs from the jobs it depends on. With
``write_all`` (the whole load) every job's table is written and read back before its
dependents run, integrated tables before dimensions, so a failed job leaves the
earlier tables readable and a rerun replaces rather than appends. For a single job
only its own table is written and its inputs stay in the same Spark plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import finance as fin
from starload.session import warehouse_dir
from starload.sources.calendar import load_fiscal_periods
from starload.sources.rates import load_rates
from starload.sources.tables import Tables
from starload.sources.writers import overwrite_dynamic, overwrite_table

# Output columns of each integrated or reporting table, in order.
COLUMNS = {
    "code_lists": ["list", "code", "name", "description"],
    "entry_types": ["entry_code", "entry_name"],
    "fiscal_period_load": ["period_id", "source_system", "period_no", "period_type", "period_name", "description",
                           "start_ts", "end_ts", "fiscal_year", "year_start", "half", "quarter", "month", "variant"],
    "rate_file_load": ["rate_type", "from_ccy", "to_ccy", "ratio", "valid_from", "valid_to", "rate", "factor",
                       "factor_from", "factor_to", "derived_rate"],
    "ledger_load": ["ledger_id", "ledger_code", "ledger_name", "description"],
    "legal_entities": ["entity_no", "country", "name", "description", "level", "company_flag", "role",
                       "depreciation_chart"],
    "business_segments": ["segment_code", "segment_name", "description"],
    "gl_account_load": ["account_id", "account_name", "account_description", "type_code", "source_system"],
    "gl_account_types": ["type_code", "type_name", "description", "level"],
    "accounting_transactions": ["transaction_id", "company", "country", "period_id", "doc_type", "header_text",
                                "entered_on", "doc_date", "posted_on", "translated_on", "back_posted", "rate_type",
                                "reversal_code", "source_system"],
    "payables_payments": ["payment_id", "company", "doc_type", "debit_credit", "vendor", "gl_account", "ledger_id",
                          "effective_date", "period_id", "profit_centre", "cost_centre", "method_category",
                          "txn_currency", "local_currency", "txn_to_local_rate", "txn_to_group_rate",
                          "local_to_group_rate", "local_amt", "txn_amt", "group_amt", "source_system"],
    "subledger_activity": ["activity_id", "batch_id", "company", "doc_type", "debit_credit", "customer", "invoice_no",
                           "gl_account", "ledger_id", "entry_ts", "posting_date", "item_text", "period_id",
                           "profit_centre", "cost_centre", "quantity", "txn_currency", "local_currency",
                           "txn_to_group_rate", "txn_to_local_rate", "local_amt", "txn_amt", "group_amt",
                           "source_system"],
    "period_dimension": ["period_key", "period_id", "fiscal_year", "period_no", "period_type", "period_name",
                         "description", "start_ts", "end_ts", "year_start", "half", "quarter", "month", "variant",
                         "standard_type", "source_system"],
    "account_dimension": fin.ACCOUNT_DIM_COLUMNS,
    "attribute_dimension": ["attribute_key", "rate_type", "rate_type_name", "doc_type", "doc_type_name",
                            "doc_type_description", "entry_code", "entry_name", "back_posted", "reversal_code",
                            "reversal_name", "source_system"],
    "line_code_dimensions": ["dimension", "source_system", "member_key", "code", "name"],
}
COLUMNS["receivables_payments"] = [("customer" if c == "vendor" else c) for c in COLUMNS["payables_payments"]]

# Tables written partitioned by source system, replacing only the partitions present.
BY_SOURCE = {"fiscal_period_load", "gl_account_load", "accounting_transactions", "subledger_activity",
             "period_dimension", "account_dimension", "attribute_dimension", "line_code_dimensions"}
# The order of the whole load: every job after the tables it reads.
LOAD_ORDER = ["code_lists", "entry_types", "fiscal_period_load", "rate_file_load", "ledger_load", "legal_entities",
              "business_segments", "gl_account_load", "gl_account_types", "accounting_transactions",
              "payables_payments", "receivables_payments", "subledger_activity", "period_dimension",
              "account_dimension", "attribute_dimension"]
# Ledger type partition of the two payment loads, which share one table.
PAYMENT_LEDGER = {"payables_payments": "AP", "receivables_payments": "AR"}


class FinanceLoad:
    """Resolve and write the finance jobs of one input folder."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None, write_all: bool = False):
        self.spark = spark
        self.t = Tables(spark, folder)
        self.out = out_dir or warehouse_dir(spark, folder, "finance")
        self.write_all = write_all
        self._done: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    # -- job bodies, each reading its inputs through get()
    def _compute(self, name: str) -> DataFrame:
        t, g = self.t, self.get
        if name == "code_lists":
            return fin.code_lists(t.code_values)
        if name == "entry_types":
            return fin.entry_types(self.spark)
        if name == "fiscal_period_load":
            return load_fiscal_periods(t.fiscal_periods)
        if name == "rate_file_load":
            return load_rates(t.fx_rates)
        if name == "ledger_load":
            return fin.ledgers(t.code_values)
        if name == "legal_entities":
            return fin.legal_entities(t.companies)
        if name == "business_segments":
            return fin.business_segments(t.code_values, t.ledger_items)
        if name == "gl_account_load":
            return fin.gl_account_load(t.gl_accounts, t.companies, t.code_values)
        if name == "gl_account_types":
            return fin.gl_account_types(t.gl_accounts, t.code_values)
        if name == "accounting_transactions":
            return fin.accounting_transactions(t.doc_headers, t.companies, t.fiscal_periods)
        if name == "payables_payments":
            return fin.payables_payments(t.ledger_items, t.companies, t.parties, g("ledger_load"),
                                         g("fiscal_period_load"), g("rate_file_load"))
        if name == "receivables_payments":
            return fin.receivables_payments(t.ledger_items, t.companies, t.parties, g("ledger_load"),
                                            g("fiscal_period_load"), g("rate_file_load"))
        if name == "subledger_activity":
            return fin.subledger_activity(t.ledger_items, t.companies, t.parties, g("ledger_load"),
                                          g("fiscal_period_load"), g("rate_file_load"))
        if name == "period_dimension":
            return fin.period_dimension(g("fiscal_period_load"))
        if name == "account_dimension":
            return fin.account_dimension(g("gl_account_load"), g("gl_account_types"))
        if name == "attribute_dimension":
            return fin.attribute_dimension(g("accounting_transactions"), t.ledger_items, t.code_values)
        if name == "line_code_dimensions":
            return fin.line_code_dimensions(g("accounting_transactions"), t.ledger_items, t.companies, g("legal_entities"),
                                            g("business_segments"))
        raise KeyError(name)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        cols = COLUMNS[name]
        if name == "code_lists":
            parts = []
            for domain in fin.CODE_LIST_DOMAINS:
                path = self.path(f"code_list_{domain}")
                parts.append(overwrite_table(df.where(F.col("list") == F.lit(domain)), path))
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out.select(*cols)
        if name in PAYMENT_LEDGER:
            ledger = PAYMENT_LEDGER[name]
            party = "vendor" if ledger == "AP" else "customer"
            stored = df.withColumnRenamed(party, "party").withColumn("ledger_type", F.lit(ledger))
            back = overwrite_dynamic(stored, self.path("payments"), ["source_system", "ledger_type"])
            return back.where(F.col("ledger_type") == F.lit(ledger)).withColumnRenamed("party", party).select(*cols)
        if name in BY_SOURCE:
            return overwrite_dynamic(df.select(*cols), self.path(name), ["source_system"]).select(*cols)
        return overwrite_table(df.select(*cols), self.path(name)).select(*cols)

    def get(self, name: str) -> DataFrame:
        """The job's output: written and read back when it is the target or the whole
        load is running, otherwise the lazy plan."""
        if name not in self._done:
            df = self._compute(name).select(*COLUMNS[name])
            self._done[name] = self._write(name, df) if self.write_all else df
        return self._done[name]

    def run(self, name: str) -> DataFrame:
        """Write one job's table and return it read back."""
        df = self.get(name)
        if not self.write_all:
            df = self._write(name, df)
            self._done[name] = df
        return df

    def run_all(self) -> DataFrame:
        """Run every job in dependency order; one row per job with its table's row count."""
        counts = None
        for name in LOAD_ORDER:
            c = self.get(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("job"), F.col("row_count").cast("long"))
            counts = c if counts is None else counts.unionByName(c)
        return counts
