"""Monthly reports over the current escalations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.plans.escalation_facts import duration


def support_group_report(headers: DataFrame) -> DataFrame:
    """Escalations opened, restored and still open per month and support group, with the
    median and the 90th percentile of the minutes that restoration took.

    Each group's openings and closings are counted per month before they are summed up over
    time. Months in which nothing happens are filled from the month before, so only months
    and groups with a count above 0 make rows.
    """
    rows = headers.where(~F.col("deleted").eqNullSafe(F.lit("y")) & F.col("opened_ts").isNotNull()).select(
        "group_name", "modified_ts", duration("minutes_to_restore"),
        *[F.to_date(F.date_trunc("month", f"{name}_ts")).alias(name) for name in ("opened", "restored", "closed")])
    span = rows.agg(F.min("opened").alias("first"), F.to_date(F.date_trunc("month", F.max("modified_ts"))).alias("last"))
    changes = rows.select("group_name", F.stack(
        F.lit(3), F.col("opened"), F.lit(1), F.lit(1), F.lit(None).cast("long"),
        F.greatest("opened", "closed"), F.lit(0), F.when(F.col("closed").isNotNull(), -1).otherwise(0), F.lit(None).cast("long"),
        F.col("restored"), F.lit(0), F.lit(0), F.col("minutes_to_restore")).alias("month", "opened", "change", "minutes"))
    # every restored escalation has minutes, as both of its times are known
    monthly = changes.where("month is not null").groupBy("group_name", "month").agg(
        F.sum("opened").alias("opened_count"), F.count("minutes").alias("restored_count"), F.sum("change").alias("change"),
        *[F.expr(f"percentile_disc({p}) within group (order by minutes)").cast("long").alias(name)
          for p, name in [(0.5, "median_minutes"), (0.9, "p90_minutes")]])
    order = Window.partitionBy("group_name").orderBy("month")
    lasting = monthly.withColumn("open_count", F.sum("change").over(order)).withColumn(
        "until", F.add_months(F.lead("month").over(order), -1)).join(F.broadcast(span))  # one row
    own = F.col("at") == F.col("month")
    until = F.when(F.col("open_count") > 0, F.coalesce("until", F.greatest("month", "last"))).otherwise(F.col("month"))
    filled = lasting.withColumn("at", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    counts = [F.when(own, F.col(c)).otherwise(0).cast("long").alias(c) for c in ("opened_count", "restored_count")]
    return filled.where("at between first and last").select(
        F.col("at").alias("month"), "group_name", *counts, F.col("open_count").cast("long").alias("open_count"),
        *[F.when(own, F.col(c)).alias(c) for c in ("median_minutes", "p90_minutes")],
    ).where("opened_count > 0 or restored_count > 0 or open_count > 0")
