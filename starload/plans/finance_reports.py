"""Reports over the ledger lines and the finance star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.money import RATE, invert_negative_rate, missing_or_zero
from starload.functions.text import is_blank
from starload.operators.temporal import asof_rate, broadcast_if_small, rates_for_pairs
from starload.plans import finance as fin
from starload.session import materialize

#: Upper bounds of the age buckets in days; older items are in the last one.
AGE_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90")]
OLDEST_BUCKET = "91+"
#: Group columns of the result report, from the coarsest level to the finest.
RESULT_LEVELS = ["fiscal_year", "quarter", "entity_code", "segment_code"]
AMOUNT = "decimal(38,6)"


def open_item_ageing(ledger_items: DataFrame, key_date: str) -> DataFrame:
    """Items that were open on ``key_date``, per customer or vendor and age.

    An item cleared after that date was still open on it. Each party's items are added up
    before the shuffle, so one with a large share of all lines is no burden.
    """
    day = F.lit(key_date).cast("date")
    lines = ledger_items.where(F.col("party_type").isin("D", "K") & (F.col("posted_on") <= day) & (
        F.col("clearing_date").isNull() | (F.col("clearing_date") > day)))
    items = fin.distinct_lines(lines, ["party_type", "party", "doc_date", "local_amt"])
    age, bucket = F.date_diff(day, F.col("doc_date")), F.lit(OLDEST_BUCKET)
    for bound, name in reversed(AGE_BUCKETS):
        bucket = F.when(age <= bound, name).otherwise(bucket)
    amount = F.coalesce(F.sum("local_amt"), F.lit(0)).cast("decimal(38,2)")
    return items.groupBy("company", "party_type", "party", bucket.alias("bucket")).agg(
        amount.alias("open_amt"), F.count(F.lit(1)).cast("long").alias("item_count"), F.min("doc_date").alias("oldest_on"))


def group_result_report(line_fact: DataFrame, period_dim: DataFrame, code_dim: DataFrame) -> DataFrame:
    """Group-currency totals of the star by year, quarter, entity and segment, with subtotals.

    The lines are first added up by their keys; only those sums meet the dimensions.
    """
    missing = F.col("group_amt").isNull() | (F.col("group_amt") == 0)
    amount = F.when(missing, F.col("derived_group_amt")).otherwise(F.col("group_amt")).cast(AMOUNT)
    sums = line_fact.groupBy("period_key", "entity_key", "segment_key").agg(
        F.sum(amount).alias("total"), F.count(F.lit(1)).alias("lines"))
    sums = sums.join(period_dim.select("period_key", "fiscal_year", "quarter", F.lit(True).alias("_known")), "period_key", "left")
    for column in ("fiscal_year", "quarter"):
        sums = sums.withColumn(column, F.when(F.col("_known"), F.col(column)).otherwise(F.lit(fin.MISSING_CODE)))
    for dimension in ("entity", "segment"):
        members = code_dim.where(F.col("dimension") == dimension).select(
            F.col("member_key").alias(f"{dimension}_key"), F.col("code").alias("_code"))
        sums = sums.join(members, f"{dimension}_key", "left").withColumn(
            f"{dimension}_code", F.coalesce("_code", F.lit(fin.MISSING_CODE))).drop("_code")
    left_out = sum((F.grouping(c).cast("int") for c in RESULT_LEVELS), F.lit(0))
    return sums.rollup(*RESULT_LEVELS).agg(
        (F.lit(len(RESULT_LEVELS)) - left_out).cast("int").alias("level"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(AMOUNT).alias("group_total"), F.sum("lines").cast("long").alias("line_count"),
    ).select("level", *RESULT_LEVELS, "group_total", "line_count")


def open_item_revaluation(ledger_items: DataFrame, companies: DataFrame, typed_rates: DataFrame) -> DataFrame:
    """Open foreign-currency items at the rate of every month-end, and the unrealised gain.

    An item is valued and rounded by itself at each month-end it is open on. The rates are
    resolved once per currency pair and month-end, so items repeated for their months are
    added up where they arise and never shuffled. Items without a rate or a local amount are
    only counted.
    """
    local = companies.select("company", F.col("currency").alias("local_ccy"))
    lines = ledger_items.where(F.col("party_type").isin("D", "K"))
    items = fin.distinct_lines(lines, ["party_type", "currency", "posted_on", "clearing_date", "txn_amt", "local_amt"]).join(local, "company")
    items = items.where(~is_blank("currency") & ~is_blank("local_ccy") & (F.col("currency") != F.col("local_ccy")))
    months = ledger_items.agg(F.min("posted_on").alias("first"), F.max("posted_on").alias("last")).where("first is not null").select(
        F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month"))
    months = materialize(months.select(F.last_day("month").alias("month_end")))
    pairs = lines.select("company", "currency").distinct().join(local, "company").select(
        F.col("currency").alias("from_ccy"), F.col("local_ccy").alias("to_ccy")).distinct()
    # currency pairs times months: bounded by currencies and calendar, not by items
    rates = asof_rate(pairs.join(F.broadcast(months.withColumnRenamed("month_end", "on_date"))), rates_for_pairs(typed_rates, fin.DEFAULT_RATE_TYPE))
    rates = materialize(rates.select(F.col("from_ccy").alias("currency"), F.col("to_ccy").alias("local_ccy"), F.col("on_date").alias("month_end"),
                                     invert_negative_rate("rate", absolute=True).cast(RATE).alias("rate")))
    # a month-end on or after the clearing date finds the item closed
    last = F.least(F.col("last_end"), F.last_day(F.add_months("clearing_date", -1)))
    open_on = items.join(F.broadcast(months.agg(F.max("month_end").alias("last_end")))).withColumn("until", last).where(
        F.last_day("posted_on") <= F.col("until")).withColumn("month", F.explode(F.sequence(
            F.trunc("posted_on", "month"), F.trunc("until", "month"), F.expr("interval 1 month")))).withColumn("month_end", F.last_day("month"))
    valued = open_on.join(broadcast_if_small(rates), ["currency", "local_ccy", "month_end"], "left")
    unvalued = missing_or_zero("rate") | missing_or_zero("local_amt")
    value = F.round(F.col("txn_amt") * F.col("rate"), 2)

    def total(amount):
        return F.coalesce(F.sum(F.when(~unvalued, amount)), F.lit(0)).cast("decimal(38,2)")

    return valued.groupBy("month_end", "company", "party_type", "currency").agg(
        F.count(F.lit(1)).alias("item_count"), F.count_if(unvalued).alias("unvalued_count"),
        total(F.col("local_amt")).alias("book_amt"), total(value).alias("month_end_amt"),
    ).withColumn("gain", (F.col("month_end_amt") - F.col("book_amt")).cast("decimal(38,2)"))
