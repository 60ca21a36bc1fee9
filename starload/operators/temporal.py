"""Range and as-of joins against validity tables.

Both reduce the probe side to distinct keys first: there are few currency pairs and
company dates, so the expensive part runs on a small table whose size is bounded by
pairs times calendar days, and the result is joined back to the lines on an equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions._col import try_cast

from starload.functions._col import as_col
from starload.operators.versions import pick_per_key


def rates_for_pairs(rates: DataFrame, rate_type: str | None = "M") -> DataFrame:
    """Typed rates usable in an as-of lookup: optional type filter, known start date."""
    r = rates.where(F.col("valid_from").isNotNull())
    if rate_type is not None:
        r = r.where(F.col("rate_type") == F.lit(rate_type))
    return r.select("from_ccy", "to_ccy", "valid_from", "derived_rate")


def asof_rate(probes: DataFrame, rates: DataFrame, pick: str = "latest") -> DataFrame:
    """Rate in effect for each distinct ``(from_ccy, to_ccy, on_date)`` of ``probes``.

    Candidates are rates of the pair with ``valid_from <= on_date``; the end date is
    ignored. ``latest`` takes the greatest start date, ``earliest`` the smallest; equal
    start dates go to the lowest rate, NULL rates last. No candidate gives NULL.
    Returns ``from_ccy, to_ccy, on_date, rate, valid_from``.
    """
    keys = probes.select("from_ccy", "to_ccy", "on_date").where(
        F.col("from_ccy").isNotNull() & F.col("to_ccy").isNotNull() & F.col("on_date").isNotNull()
    ).distinct()
    if pick == "earliest":
        first = pick_per_key(
            rates.select("from_ccy", "to_ccy", "valid_from", "derived_rate"),
            ["from_ccy", "to_ccy"],
            [F.col("valid_from"), F.col("derived_rate").isNull(), F.col("derived_rate")],
            pick="min",
        )
        j = keys.join(first, ["from_ccy", "to_ccy"], "left")
        hit = F.col("valid_from") <= F.col("on_date")
        return j.select(
            "from_ccy", "to_ccy", "on_date",
            F.when(hit, F.col("derived_rate")).alias("rate"),
            F.when(hit, F.col("valid_from")).alias("valid_from"),
        )
    # latest: interleave rate rows and probe rows per pair in date order; a rate row
    # sorts before a probe on the same date, and among rates of one date the lowest
    # non-NULL rate comes last, so the last rate seen before a probe is the answer.
    rate_rows = rates.select(
        "from_ccy", "to_ccy",
        F.col("valid_from").alias("_d"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("derived_rate").alias("rate"), F.col("valid_from")).alias("_r"),
        F.col("derived_rate").isNotNull().cast("int").alias("_has"),
        F.col("derived_rate").alias("_rate"),
    )
    probe_rows = keys.select(
        "from_ccy", "to_ccy", F.col("on_date").alias("_d"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<rate:decimal(18,9),valid_from:date>").alias("_r"),
        F.lit(0).alias("_has"), F.lit(None).cast("decimal(18,9)").alias("_rate"),
    )
    w = (
        Window.partitionBy("from_ccy", "to_ccy")
        .orderBy(F.col("_d"), F.col("_kind"), F.col("_has"), F.col("_rate").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seen = rate_rows.unionByName(probe_rows).withColumn("_last", F.last("_r", ignorenulls=True).over(w))
    return seen.where(F.col("_kind") == 1).select(
        "from_ccy", "to_ccy", F.col("_d").alias("on_date"),
        F.col("_last.rate").alias("rate"), F.col("_last.valid_from").alias("valid_from"),
    )


# Largest lookup table (rows) joined by broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a materialised lookup table only when its counted size is within
    ``max_rows``; otherwise return it unchanged so the join shuffles."""
    return F.broadcast(df) if df.count() <= max_rows else df


def attach_rate(df: DataFrame, resolved: DataFrame, from_col, to_col, date_col, out: str) -> DataFrame:
    """Join a resolved ``(from_ccy, to_ccy, on_date) -> rate`` table onto rows."""
    r = resolved.select(
        F.col("from_ccy").alias(f"_af_{out}"), F.col("to_ccy").alias(f"_at_{out}"),
        F.col("on_date").alias(f"_ad_{out}"), F.col("rate").alias(out),
    )
    cond = (
        (as_col(from_col) == F.col(f"_af_{out}"))
        & (as_col(to_col) == F.col(f"_at_{out}"))
        & (as_col(date_col) == F.col(f"_ad_{out}"))
    )
    return df.join(r, cond, "left").drop(f"_af_{out}", f"_at_{out}", f"_ad_{out}")


def month_rows(calendar: DataFrame) -> DataFrame:
    """Calendar month rows (period number 1 to 12) with parsed bounds.

    ``calendar`` is the integrated calendar whose times are ``yyyy-MM-dd HH:mm:ss``
    text; rows whose times are NULL never match.
    """
    no = F.col("period_no_int")
    return (
        calendar.withColumn("period_no_int", try_cast(F.btrim(F.col("period_no"), F.lit(" \t")), "int"))
        .where(no.between(1, 12))
        .select(
            "source_system", "variant", "period_id", "fiscal_year", "period_no_int",
            F.try_to_timestamp(F.col("start_ts"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("_start"),
            F.try_to_timestamp(F.col("end_ts"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("_end"),
        )
        .where(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    )


def period_of_date(keys: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fiscal month containing each distinct ``(source_system, variant, on_date)``.

    Range join: equality on source and variant, then ``start <= date <= end`` with both
    ends inclusive. The calendar is a fixed-size table and is broadcast. Several
    matches take the smallest period id. Returns the keys with ``period_id``,
    ``fiscal_year`` and ``period_no`` (NULL without a match).
    """
    k = keys.select("source_system", "variant", "on_date").distinct()
    months = F.broadcast(month_rows(calendar).select(
        F.col("source_system").alias("_m_src"), F.col("variant").alias("_m_var"), F.col("period_id").alias("_m_pid"),
        try_cast(F.btrim(F.col("fiscal_year"), F.lit(" \t")), "int").alias("_m_fy"),
        F.col("period_no_int").alias("_m_pn"), F.col("_start").alias("_m_start"), F.col("_end").alias("_m_end"),
    ))
    ts = F.col("on_date").cast("timestamp")
    j = k.join(
        months,
        (F.col("source_system") == F.col("_m_src")) & (F.col("variant") == F.col("_m_var"))
        & (F.col("_m_start") <= ts) & (ts <= F.col("_m_end")),
        "left",
    ).select(
        "source_system", "variant", "on_date", F.col("_m_pid").alias("period_id"),
        F.col("_m_fy").alias("fiscal_year"), F.col("_m_pn").alias("period_no"),
    )
    return pick_per_key(
        j, ["source_system", "variant", "on_date"],
        [F.col("period_id").isNull(), F.col("period_id")], pick="min",
    )


def numbered_periods(calendar: DataFrame, month_only: bool = False) -> DataFrame:
    """One ``period_id`` per ``source_system, variant, fiscal_year, period_no``, the numbers
    as integers after trimming; several take the smallest id.

    The calendar is a fixed-size table, so the result is broadcast to the rows that join it.
    """
    number = {c: try_cast(F.btrim(F.col(c), F.lit(" \t")), "int") for c in ("fiscal_year", "period_no")}
    cal = calendar.select("source_system", "variant", *[n.alias(c) for c, n in number.items()], "period_id").where(
        F.col("fiscal_year").isNotNull() & F.col("period_no").isNotNull())
    if month_only:
        cal = cal.where(F.col("period_no").between(1, 12))
    return F.broadcast(pick_per_key(
        cal, ["source_system", "variant", "fiscal_year", "period_no"], [F.col("period_id")], pick="min"))


def row_frame_neighbours(df: DataFrame, partition: list[str], order: list, ident: str) -> DataFrame:
    """Previous and next row (by ``ident``) within each ``partition`` group, and the
    size of the previous-current-next frame.

    Rows get their global position in (partition, order) from the range-partitioned
    dense numbering, which splits a hot group over many tasks; the neighbours are then
    equality joins on position +/- 1 within the same group, so no task holds a whole
    group.
    """
    from starload.operators.numbering import dense_number

    numbered = dense_number(df, [*[F.col(p) for p in partition], *order], out="_pos")
    keys = numbered.select(*[F.col(p).alias(f"_nb_{p}") for p in partition], F.col("_pos").alias("_nb_pos"),
                           F.col(ident).alias("_nb_id"))

    def neighbour(shift: int, name: str) -> DataFrame:
        cond = F.col("_pos") + F.lit(shift) == F.col("_nb_pos")
        for p in partition:
            cond = cond & F.col(p).eqNullSafe(F.col(f"_nb_{p}"))
        return cond, name

    out = numbered
    for shift, name in ((-1, f"prev_{ident}"), (1, f"next_{ident}")):
        cond, col_name = neighbour(shift, name)
        out = out.join(keys, cond, "left").withColumn(col_name, F.col("_nb_id")).drop(
            "_nb_id", "_nb_pos", *[f"_nb_{p}" for p in partition])
    frame = F.lit(1) + F.col(f"prev_{ident}").isNotNull().cast("int") + F.col(f"next_{ident}").isNotNull().cast("int")
    return out.withColumn("frame_rows", frame.cast("int")).drop("_pos")
