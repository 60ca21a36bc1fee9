"""Pairing the latest header and device record of each escalation.

Per escalation the latest header row and device row are held, each with an arrived
flag. When both flags are set a pair of the two held rows is emitted and both flags
clear, so the next pair needs a new record on both sides. The rule depends on arrival
order and consumes its input, so it is not a stream-stream join.

In a stream this is keyed state (``applyInPandasWithState``); the state of a key is
released when it emits. In batch the events are range-partitioned by escalation and arrival,
so one with most events spreads over many tasks. A range can't know the flags that its first
escalation starts with, so it is first worked out for all three possible starts; chaining
those results, one for each range, gives every range its true start.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.session import materialize
from starload.streaming.decode import topic_rows

PAIR_SCHEMA = T.StructType([
    T.StructField("escalation_id", T.StringType()),
    T.StructField("header_offset", T.LongType()),
    T.StructField("header_row_no", T.IntegerType()),
    T.StructField("device_offset", T.LongType()),
    T.StructField("device_row_no", T.IntegerType()),
    T.StructField("emit_offset", T.LongType()),
    T.StructField("emit_row_no", T.IntegerType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("header_offset", T.LongType()),
    T.StructField("header_row_no", T.IntegerType()),
    T.StructField("device_offset", T.LongType()),
    T.StructField("device_row_no", T.IntegerType()),
    T.StructField("has_header", T.BooleanType()),
    T.StructField("has_device", T.BooleanType()),
])


def pair_events(decoded: DataFrame) -> DataFrame:
    """Header and device rows with a non-NULL escalation id, tagged by side."""
    h = topic_rows(decoded, "esc_header").select("escalation_id", "msg_offset", "row_no", F.lit("H").alias("side"))
    d = topic_rows(decoded, "esc_device").select("escalation_id", "msg_offset", "row_no", F.lit("D").alias("side"))
    return h.unionByName(d).where(F.col("escalation_id").isNotNull())


def number_pairs(pairs: DataFrame) -> DataFrame:
    """``pair_no`` 1, 2, ... per escalation in emit order (skew-safe dense numbering)."""
    from starload.operators.numbering import dense_number

    numbered = dense_number(pairs, [F.col("emit_offset"), F.col("emit_row_no")], out="pair_no",
                            group=[F.col("escalation_id")])
    return numbered.withColumn("pair_no", F.col("pair_no").cast("int")).select(
        "escalation_id", "pair_no", "header_offset", "header_row_no", "device_offset", "device_row_no")


# Which flag is set before an event: none, the header's or the device's.
NONE, HEADER, DEVICE = range(3)
RANGE_RESULT = ("first_key string, last_key string, range_no int, flags array<int>, emitted array<int>, "
                "header struct<msg_offset: long, row_no: int>, device struct<msg_offset: long, row_no: int>")
PAIR_ROWS = ("escalation_id string, pair_no int, header_offset long, header_row_no int, device_offset long, "
             "device_row_no int")


def after_event(flag: int, side: int) -> tuple[int, bool]:
    """The flag after an event of a side, and whether it emits a pair."""
    return (side, False) if flag in (NONE, side) else (NONE, True)


def _events(batches):
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("escalation_id", "msg_offset", "row_no", "side", "range_no")]
        for key, offset, row, side, number in zip(*columns):
            yield key, (offset, row), HEADER if side == "H" else DEVICE, number


def _range_results(batches):
    """One row for a range: for each flag that its first escalation may start with, the flag
    and the number of pairs that its last one ends with, and that one's last rows."""
    first = key = None
    for now, place, side, number in _events(batches):
        if now != key:
            first = now if key is None else first
            outcomes = [(f, 0) if key is None else (NONE, 0) for f in (NONE, HEADER, DEVICE)]
            key, held = now, {}
        held[side] = place
        outcomes = [(f, n + emits) for flag, n in outcomes for f, emits in [after_event(flag, side)]]
    if key is not None:
        rows = [dict(zip(("msg_offset", "row_no"), held[s])) if s in held else None for s in (HEADER, DEVICE)]
        place = pa.struct([("msg_offset", pa.int64()), ("row_no", pa.int32())])
        values = [(first, pa.string()), (key, pa.string()), (number, pa.int32()), ([f for f, _ in outcomes], pa.list_(pa.int32())),
                  ([n for _, n in outcomes], pa.list_(pa.int32())), (rows[0], place), (rows[1], place)]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values],
                                         ["first_key", "last_key", "range_no", "flags", "emitted", "header", "device"])


def range_starts(results: list) -> dict[int, tuple]:
    """``flag, pairs so far, held rows`` that each range's first escalation starts with."""
    starts, last_key, carried = {}, None, None
    for r in sorted(results, key=lambda r: r["range_no"]):
        start = carried if r["first_key"] == last_key else (NONE, 0, {})
        starts[r["range_no"]] = start
        goes_on = r["first_key"] == r["last_key"]
        held = {side: tuple(row) for side, row in ((HEADER, r["header"]), (DEVICE, r["device"])) if row}
        carried = (r["flags"][start[0]], r["emitted"][start[0]] + (start[1] if goes_on else 0), (start[2] if goes_on else {}) | held)
        last_key = r["last_key"]
    return starts


def pairs_batch(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """All pairs the rule emits over the whole event history, numbered in emit order."""
    order = ["escalation_id", "msg_offset", "row_no"]
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(events.select(*order, "side").repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "range_no", F.spark_partition_id()))
    starts = range_starts(ranges.mapInArrow(_range_results, RANGE_RESULT).collect())  # one row for each range

    def emit(batches):
        key, out = None, []
        for now, place, side, number in _events(batches):
            if now != key:
                flag, pairs, held = starts[number] if key is None else (NONE, 0, {})
                key, held = now, dict(held)
            held[side] = place
            flag, emits = after_event(flag, side)
            if emits:
                pairs += 1
                out.append((key, pairs, *held[HEADER], *held[DEVICE]))
            if len(out) == 10_000:
                yield _pair_rows(out)
                out = []
        yield _pair_rows(out)

    return ranges.mapInArrow(emit, PAIR_ROWS)


def _pair_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
    columns = zip(*rows) if rows else [()] * len(types)
    names = ["escalation_id", "pair_no", "header_offset", "header_row_no", "device_offset", "device_row_no"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def make_pair_state(columns: list[str]):
    """The per-key state function over one key's new events in arrival order. It is
    built in a closure so it ships to Python workers by value."""

    def pair_state(key, pdfs, state):
        if state.exists:
            (ho, hr, do, dr, has_h, has_d) = state.get
        else:
            ho = hr = do = dr = None
            has_h = has_d = False
        events = pd.concat(list(pdfs)).sort_values(["msg_offset", "row_no"])
        out = []
        for off, rno, side in zip(events["msg_offset"], events["row_no"], events["side"]):
            if side == "H":
                ho, hr, has_h = int(off), int(rno), True
            else:
                do, dr, has_d = int(off), int(rno), True
            if has_h and has_d:
                out.append((key[0], ho, hr, do, dr, int(off), int(rno)))
                has_h = has_d = False
        if has_h or has_d:
            state.update((ho, hr, do, dr, has_h, has_d))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=columns)

    return pair_state


def pairs_stream(events: DataFrame) -> DataFrame:
    """Keyed-state pairing of a streaming event frame; emits pairs as they form."""
    return events.groupBy("escalation_id").applyInPandasWithState(
        make_pair_state([f.name for f in PAIR_SCHEMA.fields]), PAIR_SCHEMA, STATE_SCHEMA, "append", "NoTimeout")
