"""Named escalation queries over a folder holding the change messages and lookups.

Each function takes ``(spark, folder)`` and returns a DataFrame computed from the
whole message history: the same dimension and fact functions the stream applies per
micro-batch, here over all messages at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.temporal import since
from starload.functions.text import any_equals
from starload.operators.quality import lookup_audit as audit_lookups
from starload.operators.temporal import row_frame_neighbours
from starload.plans import downtime
from starload.plans import escalations as esc
from starload.session import warehouse_dir
from starload.sources.tables import Tables
from starload.sources.writers import overwrite_table
from starload.streaming.decode import TOPIC_FIELDS, check_messages, decode_messages, topic_field, topic_rows

# Fixed instant and look-back of the change extracts (a parameter, never the clock).
DEFAULT_NOW = "2016-07-01 00:00:00"
DEFAULT_DAYS = 3


class Stream:
    """Decoded messages and dimensions of one input folder, built lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.t = Tables(spark, folder)
        self._rows = None
        self._rejects = None

    @property
    def decoded(self) -> DataFrame:
        if self._rows is None:
            self._rows, self._rejects = decode_messages(self.t.change_messages)
        return self._rows

    @property
    def rejects(self) -> DataFrame:
        self.decoded
        return self._rejects

    def escalations(self, full: bool = False) -> DataFrame:
        return esc.escalation_dimension(self.decoded, self.t.companies, full=full)

    def devices(self, full: bool = False) -> DataFrame:
        return esc.device_dimension(self.decoded, full=full)

    def events(self) -> DataFrame:
        return esc.event_dimension(self.decoded, self.t.companies)

    def availability(self, with_sources: bool = False) -> DataFrame:
        return esc.availability_dimension(self.decoded, self.t.code_values, self.t.config_items, self.t.companies,
                                          with_sources=with_sources)

    def actions(self) -> DataFrame:
        return esc.action_dimension(self.decoded, self.t.code_values, self.t.companies)


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the messages of ``folder`` as a stream and return the stored rows."""
    from starload.streaming.topics import run_decoding

    out = warehouse_dir(spark, folder, "topics")
    return run_decoding(spark, os.path.join(folder, "change_messages*.parquet"), out)[0]


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed messages with the reason they were rejected."""
    return Stream(spark, folder).rejects


def escalation_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Stream(spark, folder).escalations()


def device_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Stream(spark, folder).devices()


def event_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Stream(spark, folder).events()


def availability_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Stream(spark, folder).availability()


def action_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Stream(spark, folder).actions()


def capacity_issue_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return esc.detail_dimension(Stream(spark, folder).decoded, "capacity")


def knowledge_update_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return esc.detail_dimension(Stream(spark, folder).decoded, "knowledge")


def restart_service_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return esc.detail_dimension(Stream(spark, folder).decoded, "restart")


def knowledge_update_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = Stream(spark, folder)
    return esc.knowledge_update_fact(s.decoded, s.escalations(), s.t.code_values)


def restart_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = Stream(spark, folder)
    return esc.restart_fact(s.decoded, s.escalations(), s.t.code_values)


def problem_item_bridge(spark: SparkSession, folder: str) -> DataFrame:
    s = Stream(spark, folder)
    return esc.problem_item_bridge(s.decoded, s.escalations(), s.t.config_items)


# ---------------------------------------------------------------- lookups
def email_person_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed email-to-person lookup, written as a table that stream batches read."""
    t = Tables(spark, folder)
    path = os.path.join(warehouse_dir(spark, folder, "escalations"), "email_person_lookup")
    return overwrite_table(esc.email_person_lookup(t.people).repartition("email_key"), path)


def person_org_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = Stream(spark, folder)
    emails = s.escalations().select(F.col("requester_email").alias("email"))
    return esc.person_org_lookup(emails, s.t.people, s.t.org_nodes)


def latest_action_owner(spark: SparkSession, folder: str) -> DataFrame:
    s = Stream(spark, folder)
    return esc.latest_action_owner(s.escalations(), s.actions(), s.t.people)


def company_alias_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = Stream(spark, folder)
    return esc.company_alias_lookup(s.decoded, s.t.companies)


# Values searched for in every text field of the people table.
MATCH_VALUES = ("T", "L1-03")
PEOPLE_TEXT = ["email", "status", "given_name", "family_name", "employee_no", "org_l1", "org_l2", "org_l3", "org_l4"]


def rows_matching_any_value(spark: SparkSession, folder: str, values=MATCH_VALUES) -> DataFrame:
    """Distinct people rows in which any text field equals one of ``values``."""
    p = Tables(spark, folder).people
    return p.where(any_equals(PEOPLE_TEXT, values)).select("person_key", "email", "status", "org_l1").distinct()


def lookup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Matched, NULL-input and missed lookups per key column of the availability dimension."""
    a = Stream(spark, folder).availability(with_sources=True)
    return audit_lookups(a, [("type_key", "type_code"), ("timeliness_key", "timeliness_code"),
                             ("item_key", "item_name"), ("company_id", "company")])


# ---------------------------------------------------------------- change extracts
def recent_changes(spark: SparkSession, folder: str, now: str = DEFAULT_NOW, days: int = DEFAULT_DAYS) -> DataFrame:
    """Current actions modified in the look-back window before ``now`` (bound included)."""
    a = Stream(spark, folder).actions()
    return a.where(F.col("modified_ts") >= since(now, days)).select("action_id", "escalation_id", "modified_ts")


def children_of_changed(spark: SparkSession, folder: str, now: str = DEFAULT_NOW, days: int = DEFAULT_DAYS) -> DataFrame:
    """Restart details of escalations whose header changed in the window."""
    s = Stream(spark, folder)
    changed = s.escalations().where(F.col("modified_ts") >= since(now, days)).select("escalation_id")
    child = esc.detail_dimension(s.decoded, "restart")
    return child.join(changed, "escalation_id", "left_semi").select("escalation_id", "record_no", "detail")


def changed_family_extract(spark: SparkSession, folder: str, now: str = DEFAULT_NOW,
                           days: int = DEFAULT_DAYS) -> DataFrame:
    """All devices of escalations where the escalation or any of its devices changed."""
    s = Stream(spark, folder)
    start = since(now, days)
    devices = s.devices()
    changed = s.escalations().where(F.col("modified_ts") >= start).select("escalation_id").unionByName(
        devices.where(F.col("modified_ts") >= start).select("escalation_id")).where(
        F.col("escalation_id").isNotNull()).distinct()
    return devices.join(changed, "escalation_id", "left_semi").select("device_id", "escalation_id", "modified_ts")


def device_with_current_header(spark: SparkSession, folder: str) -> DataFrame:
    """Every current device joined to the current version of its escalation header."""
    s = Stream(spark, folder)
    h = s.escalations().select("escalation_id", "escalation_key", "status_code",
                               F.col("modified_ts").alias("header_modified_ts"))
    d = s.devices().select("device_id", "escalation_id", F.col("modified_ts").alias("device_modified_ts"))
    j = d.join(h, "escalation_id", "left")
    return j.select("device_id", "escalation_id", "device_modified_ts",
                    F.coalesce("escalation_key", F.lit(0)).cast("long").alias("escalation_key"), "status_code",
                    "header_modified_ts")


def change_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts of arriving device rows against the stored version."""
    from starload.streaming.changes import classify_device_rows

    c = classify_device_rows(esc.device_rows(Stream(spark, folder).decoded))
    return c.groupBy("class").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def pair_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    from starload.streaming.pairing import pair_events, pairs_batch

    return pairs_batch(pair_events(Stream(spark, folder).decoded))


# ---------------------------------------------------------------- stream reports
def item_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds of downtime per configuration item and month, overlapping outages counted once."""
    s = Stream(spark, folder)
    return downtime.monthly_downtime(downtime.item_outages(s.decoded, s.t.config_items))


BUSINESS_KEYS = {"esc_header": "escalation_id", "esc_device": "device_id", "esc_event": "event_id",
                 "esc_availability": "outage_id", "esc_action": "action_id"}


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries and repeated row versions per topic."""
    s = Stream(spark, folder)
    m = s.t.change_messages
    deliveries = m.groupBy("topic").agg(F.count(F.lit(1)).cast("long").alias("deliveries"),
                                        F.count_distinct("msg_offset").cast("long").alias("messages"))
    rows = s.decoded.groupBy("topic").agg(
        F.count_distinct("msg_offset").cast("long").alias("valid_messages"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.to_json("fields")).cast("long").alias("distinct_rows"))
    j = deliveries.join(rows, "topic", "left")
    return j.select("topic", "deliveries", "messages",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("valid_messages", "rows", "distinct_rows")])


# Width in offsets of the chunks a hot key's history is split into for running maxima.
LATE_CHUNK = 1 << 12


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows arriving after a newer version of the same record.

    The running maximum of earlier modification times is taken in two levels: inside
    offset chunks, and across the chunks' own maxima. A hot key's history therefore
    spreads over many window partitions instead of one.
    """
    decoded = Stream(spark, folder).decoded.where(F.col("topic").isin(*BUSINESS_KEYS))
    rows = decoded.select(
        "topic", topic_field(BUSINESS_KEYS).alias("key"), "msg_offset", "row_no",
        F.try_to_timestamp(topic_field("modified_ts"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"))
    rows = rows.where(F.col("key").isNotNull() & F.col("ts").isNotNull())
    rows = rows.withColumn("chunk", F.floor(F.col("msg_offset") / F.lit(LATE_CHUNK)))
    inside = Window.partitionBy("topic", "key", "chunk").orderBy("msg_offset", "row_no").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.max("ts").over(inside))
    chunk_max = rows.groupBy("topic", "key", "chunk").agg(F.max("ts").alias("_cmax"))
    prior = Window.partitionBy("topic", "key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunk_max.withColumn("_before", F.max("_cmax").over(prior)).drop("_cmax")
    rows = rows.join(chunk_max, ["topic", "key", "chunk"])
    prev = F.greatest("_in", "_before")
    rows = rows.withColumn("_prev", prev).withColumn("_late", F.col("_prev") > F.col("ts"))
    out = rows.groupBy("topic").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("_late")).cast("long").alias("late_rows"),
        F.max(F.when(F.col("_late"), F.unix_timestamp("_prev") - F.unix_timestamp("ts"))).cast("long").alias(
            "max_lag_seconds"),
    )
    return out


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose escalation never arrives as a header, per child topic."""
    s = Stream(spark, folder)
    headers = topic_rows(s.decoded, "esc_header").where(F.col("escalation_id").isNotNull()).select(
        "escalation_id").distinct().withColumn("_has_header", F.lit(True))
    child = s.decoded.where(F.col("topic") != F.lit("esc_header")).select(
        "topic", topic_field("escalation_id").alias("escalation_id"))
    j = child.join(headers, "escalation_id", "left")
    orphan = F.col("escalation_id").isNotNull() & F.col("_has_header").isNull()
    return j.groupBy("topic").agg(
        F.count_if(orphan).cast("long").alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("escalation_id"))).cast("long").alias("orphan_escalations"),
        F.count_if(F.col("escalation_id").isNull()).cast("long").alias("null_parent_rows"),
    )


def open_escalations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Escalations open at the end of each day, from the current escalation rows.

    Each escalation contributes +1 on its opening day and -1 on its closing day; the
    backlog is the running sum over a gap-free day axis, whose length is the calendar
    range, not the row count.
    """
    e = Stream(spark, folder).escalations().where(
        (F.coalesce(F.col("deleted"), F.lit("")) != F.lit("y")) & F.col("opened_ts").isNotNull())
    opened = F.to_date("opened_ts")
    closed = F.to_date("closed_ts")
    deltas = e.select(opened.alias("day"), F.lit(1).alias("delta")).unionByName(
        e.where(F.col("closed_ts").isNotNull()).select(F.greatest(closed, opened).alias("day"), F.lit(-1).alias("delta")))
    per_day = deltas.groupBy("day").agg(F.sum("delta").alias("delta"))
    bounds = e.agg(F.min(opened).alias("lo"), F.max(F.to_date("modified_ts")).alias("hi")).where("lo <= hi")
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, "day", "left").select(
        "day", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long").alias("open_count"))


def event_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Previous and next event of each escalation event in time order."""
    ev = Stream(spark, folder).events().where(F.col("escalation_id").isNotNull())
    out = row_frame_neighbours(ev, ["escalation_id"], [F.col("event_ts").asc_nulls_first(), F.col("event_id")],
                               "event_id")
    return out.select("event_id", "escalation_id", "event_ts", "prev_event_id", "next_event_id", "frame_rows")


def last_modified_per_escalation(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest modification text per escalation and topic, compared as text."""
    timed = [topic for topic, fields in TOPIC_FIELDS.items() if "modified_ts" in fields]
    rows = Stream(spark, folder).decoded.where(F.col("topic").isin(*timed)).select(
        topic_field("escalation_id").alias("escalation_id"), "topic", topic_field("modified_ts").alias("modified_ts"))
    return rows.where(F.col("escalation_id").isNotNull()).groupBy("escalation_id", "topic").agg(
        F.max("modified_ts").alias("max_modified"), F.count(F.lit(1)).cast("long").alias("rows"))


def topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, rows and rejects per topic and publish day."""
    checked = check_messages(Tables(spark, folder).change_messages.dropDuplicates(["msg_offset"]))
    return checked.groupBy("topic", F.to_date("published_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.coalesce(F.sum(F.size("rows")), F.lit(0)).cast("long").alias("rows"),
        F.count("reason").cast("long").alias("rejected"),
    )


# ---------------------------------------------------------------- user functions
def make_yes_no():
    """The user's scalar function: ``y`` for exactly ``t``, ``n`` for exactly ``f``,
    otherwise None. Built in a closure so it ships to Python workers by value."""

    def yes_no(text):
        if text == "t":
            return "y"
        if text == "f":
            return "n"
        return None

    return yes_no


def register_yes_no(spark: SparkSession) -> None:
    """Register the user's ``yes_no`` function for SQL, Arrow-batched."""
    spark.udf.register("yes_no", F.udf(make_yes_no(), T.StringType(), useArrow=True))


def user_function_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the registered ``yes_no`` function from SQL to every current device."""
    register_yes_no(spark)
    Stream(spark, folder).devices().createOrReplaceTempView("current_devices")
    return spark.sql("SELECT device_id, ready_flag, yes_no(ready_flag) AS ready_yn FROM current_devices")


# ---------------------------------------------------------------- snapshots and publishing
SNAPSHOT_RUN_TS = "2016-12-31 00:00:00"
SNAPSHOT_COLUMNS = ["device_key", "device_id", "escalation_id", "item_name", "site_flag", "primary_flag",
                    "modified_ts", "ready_flag"]


def snapshot_write(spark: SparkSession, folder: str, run_ts: str = SNAPSHOT_RUN_TS) -> DataFrame:
    """Save the current devices as a unit-separator text snapshot of one run and read
    it back as text."""
    from starload.sources.snapshots import read_snapshot, write_snapshot

    devices = Stream(spark, folder).devices()
    base = os.path.join(warehouse_dir(spark, folder, "escalations"), "snapshots", "device_dimension")
    path = write_snapshot(devices, base, run_ts)
    return read_snapshot(spark, path, devices.columns).select(*SNAPSHOT_COLUMNS)


def snapshot_diff(spark: SparkSession, folder: str, topic: str = "esc_device") -> DataFrame:
    """Per publish day, the distinct rows that were not in the previous day's snapshot.

    Rows compare by their JSON text, which is exact and treats NULL as equal to NULL;
    each snapshot is shifted onto the next day that has rows and anti-joined, so the
    work is two shuffles of the distinct rows whatever the number of days.
    """
    rows = Stream(spark, folder).decoded.where(F.col("topic") == F.lit(topic))
    snap = rows.select(F.to_date("published_ts").alias("snapshot_day"), F.to_json("fields").alias("_fj"),
                       "fields").dropDuplicates(["snapshot_day", "_fj"])
    days = snap.select("snapshot_day").distinct()
    w = Window.orderBy("snapshot_day")
    following = days.select(F.col("snapshot_day").alias("_prev_day"),
                            F.lead("snapshot_day").over(w).alias("snapshot_day")).where(
        F.col("snapshot_day").isNotNull())
    previous = snap.select(F.col("snapshot_day").alias("_prev_day"), "_fj").join(F.broadcast(following), "_prev_day")
    return snap.join(previous.select("snapshot_day", "_fj"), ["snapshot_day", "_fj"], "left_anti").select(
        "snapshot_day", "fields")


EVENT_FIELDS = TOPIC_FIELDS["esc_event"]


def change_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current events as one message per escalation to a topic sink."""
    from starload.sources.publish import publish_rows, write_topic

    events = Stream(spark, folder).events()
    messages = publish_rows(events, "esc_event", "escalation_id", "event_id", EVENT_FIELDS)
    sink = os.path.join(warehouse_dir(spark, folder, "escalations"), "topics", "esc_event")
    back = write_topic(messages, sink)
    return back.select("topic", F.col("key").alias("msg_key"), "row_count", "value")


TIMED_TOPICS = {"esc_header": "escalation_id", "esc_device": "device_id", "esc_event": "event_id",
                "esc_availability": "outage_id", "esc_action": "action_id", "esc_contact": "contact_id"}
CHILD_TOPICS = ["esc_problem_item", "esc_knowledge", "esc_capacity", "esc_restart"]


def change_poll_extract(spark: SparkSession, folder: str, now: str = DEFAULT_NOW, days: int = DEFAULT_DAYS) -> DataFrame:
    """One poll of the replicated source tables: per table the current rows changed in
    the look-back window (children by their header's time), published as messages of a
    bounded number of rows per topic."""
    from starload.operators.versions import pick_per_key
    from starload.sources.publish import message_rows, publish_batches

    s = Stream(spark, folder)
    start = since(now, days)
    messages = None
    changed_headers = None
    for topic, key in TIMED_TOPICS.items():
        names = TOPIC_FIELDS[topic]
        r = topic_rows(s.decoded, topic).where(F.col(key).isNotNull()).withColumn(
            "_ts", F.try_to_timestamp(F.col("modified_ts"), F.lit("yyyy-MM-dd HH:mm:ss")))
        cur = pick_per_key(r.select(key, *[n for n in names if n != key], "_ts", "msg_offset", "row_no"), [key],
                           [F.col("_ts").isNotNull(), F.coalesce("_ts", F.lit(0).cast("timestamp")),
                            F.col("msg_offset"), F.col("row_no")])
        changed = cur.where(F.col("_ts") >= start)
        if topic == "esc_header":
            changed_headers = changed.select("escalation_id")
        m = message_rows(changed, topic, F.lit(None), "msg_offset", names)
        messages = m if messages is None else messages.unionByName(m)
    for topic in CHILD_TOPICS:
        names = TOPIC_FIELDS[topic]
        r = topic_rows(s.decoded, topic).where(F.col("escalation_id").isNotNull() & F.col("record_no").isNotNull())
        cur = pick_per_key(r.select("escalation_id", "record_no", *names[2:], "msg_offset", "row_no"),
                           ["escalation_id", "record_no"], [F.col("msg_offset"), F.col("row_no")])
        changed = cur.join(changed_headers, "escalation_id", "left_semi")
        m = message_rows(changed, topic, F.lit(None), "msg_offset", names)
        messages = messages.unionByName(m)
    return publish_batches(messages).select("topic", F.lit(None).cast("string").alias("msg_key"), "row_count", "value")


# ---------------------------------------------------------------- the stream
def escalation_mart_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming mart over the consumed messages of ``folder`` from the start and
    return each maintained table's row count."""
    from starload.streaming.mart import run_mart

    out = warehouse_dir(spark, folder, "mart")
    mart = run_mart(spark, os.path.join(folder, "change_messages*.parquet"), folder, out)
    return mart.row_counts()


def escalation_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the status history's stream over the messages of ``folder`` and return its spans."""
    from starload.streaming.history import run_status_history

    out = warehouse_dir(spark, folder, "status-history")
    return run_status_history(spark, os.path.join(folder, "change_messages*.parquet"), out).spans()


def support_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Escalations opened, restored and open per month and support group."""
    from starload.plans.escalation_reports import support_group_report as report

    return report(esc.newest_versions(esc.header_rows(Stream(spark, folder).decoded), ["escalation_id"]))


def escalation_durations(spark: SparkSession, folder: str) -> DataFrame:
    from starload.plans.escalation_facts import escalation_durations as durations

    return durations(Stream(spark, folder).escalations(full=True))


def device_fact(spark: SparkSession, folder: str, run_ts: str = SNAPSHOT_RUN_TS) -> DataFrame:
    from starload.plans.escalation_facts import device_fact as build

    s = Stream(spark, folder)
    return build(s.devices(full=True), s.escalations(full=True), s.t, run_ts)


def escalation_fact(spark: SparkSession, folder: str) -> DataFrame:
    from starload.plans.escalation_facts import escalation_fact as build

    s = Stream(spark, folder)
    return build(s.escalations(full=True), s.availability(), esc.detail_dimension(s.decoded, "capacity", with_type=True), s.t)
