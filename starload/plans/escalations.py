"""Escalation mart jobs over decoded change rows.

Each job is a plain function of DataFrames, so the same code runs on the whole
message history in batch and on one micro-batch inside the stream. A dimension keeps
the newest version of each business key (greatest modification time, unparseable
times lowest, then latest arrival) and numbers keys in order of first arrival. The
version choice is a ``max_by`` aggregate, so a hot escalation with many versions is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions._col import try_cast
from starload.functions.temporal import parse_ts
from starload.functions.text import decode_codes, normalize_flag, sanitize_text
from starload.operators.lookups import (
    NO_MATCH_KEY, NULL_INPUT_KEY, email_key, item_name_key, lookup_any_column, lookup_code, lookup_key,
)
from starload.operators.numbering import dense_number
from starload.operators.versions import pick_per_key
from starload.streaming.decode import topic_field, topic_rows

# Abbreviations of company cities used on the event stream.
CITY_ABBREVIATIONS = {"NRV": "NORVALE", "BRK": "BRIKSTON"}
# Longest description kept on the escalation dimension.
MAX_DESCRIPTION = 100_000
ARRIVAL = ["msg_offset", "row_no"]


def _ts(c: str) -> Column:
    return parse_ts(c).alias(c)


def _long(c: str) -> Column:
    return try_cast(c, "long").alias(c)


def _int(c: str) -> Column:
    return try_cast(c, "int").alias(c)


def newest_versions(rows: DataFrame, keys: list[str], by_time: bool = True) -> DataFrame:
    """One row per key: the newest version, plus ``first_offset``/``first_row_no`` of
    the key's first arrival. Without ``by_time`` the last arrival wins."""
    rank = [F.col("modified_ts").isNotNull(), F.coalesce(F.col("modified_ts"), F.lit(0).cast("timestamp"))] if by_time else []
    rank += [F.col("msg_offset"), F.col("row_no")]
    first = F.min(F.struct("msg_offset", "row_no")).alias("_first")
    picked = pick_per_key(rows, keys, rank, pick="max", extra_aggs=[first])
    return picked.withColumn("first_offset", F.col("_first.msg_offset")).withColumn(
        "first_row_no", F.col("_first.row_no")).drop("_first")


def number_by_first_arrival(df: DataFrame, key_col: str) -> DataFrame:
    """Surrogate keys 1, 2, ... in order of first arrival."""
    return dense_number(df, [F.col("first_offset"), F.col("first_row_no")], out=key_col)


# ---------------------------------------------------------------- typed topic rows
def header_rows(decoded: DataFrame) -> DataFrame:
    r = topic_rows(decoded, "esc_header").where(F.col("escalation_id").isNotNull())
    return r.select(
        *ARRIVAL, "published_ts", "escalation_id", "title", _int("status_code"), _int("type_code"),
        _int("timeliness_code"), "requester_email", "requester_org", _ts("next_meeting_ts"), _ts("discovered_ts"), _ts("engaged_ts"),
        _ts("requested_ts"), _ts("opened_ts"), _ts("restored_ts"), _ts("closed_ts"), _ts("cancelled_ts"),
        "service_id", "incident_id", "change_id", "problem_id",
        sanitize_text("description", MAX_DESCRIPTION, unit_sep_to_space=True).alias("description"),
        "root_cause", "group_name", "owner_email", _ts("modified_ts"), "modified_by",
        normalize_flag("major_flag").alias("major"), normalize_flag("deleted_flag").alias("deleted"), "company",
    )


DEVICE_COLUMNS = ["device_id", "escalation_id", "item_name", "asset_org", "asset_org_id", "support_org",
                  "support_org_id", "portfolio_id", "site_flag", "site_status", "outage_start_ts", "outage_end_ts",
                  "outage_id", "device_type", "primary_flag", "modified_ts", "modified_by", "ready_flag",
                  "instance_id"]


def device_rows(decoded: DataFrame, with_codes: bool = False) -> DataFrame:
    """Typed device rows with two flags normalised; the four code fields only ``with_codes``."""
    codes = ["region_code", "failover_code", "outage_type_code", F.col("timeliness_code").alias("outage_timeliness_code")]
    r = topic_rows(decoded, "esc_device").withColumn("device_id", try_cast("device_id", "long")).where(
        F.col("device_id").isNotNull())
    return r.select(
        *ARRIVAL, "published_ts", "device_id", "escalation_id", "item_name", "asset_org", _long("asset_org_id"),
        "support_org", _long("support_org_id"), _long("portfolio_id"), normalize_flag("site_flag").alias("site_flag"),
        "site_status", _ts("outage_start_ts"), _ts("outage_end_ts"), _long("outage_id"), "device_type",
        normalize_flag("primary_flag").alias("primary_flag"), _ts("modified_ts"), "modified_by", "ready_flag",
        _long("instance_id"), *(codes if with_codes else []),
    )


def event_rows(decoded: DataFrame) -> DataFrame:
    r = topic_rows(decoded, "esc_event").withColumn("event_id", try_cast("event_id", "long")).where(
        F.col("event_id").isNotNull())
    return r.select(
        *ARRIVAL, "event_id", "escalation_id", _ts("event_ts"), "event_type", "description", _ts("modified_ts"),
        "modified_by", "group_name", decode_codes("company", CITY_ABBREVIATIONS).alias("company"),
    )


def availability_rows(decoded: DataFrame) -> DataFrame:
    r = topic_rows(decoded, "esc_availability").withColumn("outage_id", try_cast("outage_id", "long")).where(
        F.col("outage_id").isNotNull())
    return r.select(
        *ARRIVAL, "outage_id", "escalation_id", _ts("start_ts"), _ts("end_ts"), "type_code", "timeliness_code",
        "item_name", _ts("modified_ts"), "modified_by", "report_flag", "company",
    )


def action_rows(decoded: DataFrame) -> DataFrame:
    r = topic_rows(decoded, "esc_action").withColumn("action_id", try_cast("action_id", "long")).where(
        F.col("action_id").isNotNull())
    return r.select(
        *ARRIVAL, "action_id", "escalation_id", _int("action_no"), _int("sub_no"), "owner_email", "status_code",
        _ts("due_ts"), "text", _ts("modified_ts"), "modified_by", "company",
    )


def detail_rows(decoded: DataFrame, topic: str) -> DataFrame:
    """Rows of a detail topic (capacity, knowledge, restart) with a valid key."""
    r = topic_rows(decoded, topic).withColumn("record_no", try_cast("record_no", "int"))
    return r.where(F.col("escalation_id").isNotNull() & F.col("record_no").isNotNull()).select(
        *ARRIVAL, "escalation_id", "record_no", "type_code", "detail")


def problem_item_rows(decoded: DataFrame) -> DataFrame:
    r = topic_rows(decoded, "esc_problem_item").where(F.col("escalation_id").isNotNull())
    return r.select(*ARRIVAL, "escalation_id", "record_no", "item_name")


# ---------------------------------------------------------------- dimensions
ESCALATION_COLUMNS = ["escalation_key", "escalation_id", "title", "status_code", "type_code", "timeliness_code",
                      "requester_email", "opened_ts", "closed_ts", "description", "group_name", "modified_ts",
                      "major", "deleted", "company", "company_id"]


def escalation_dimension(decoded: DataFrame, companies: DataFrame, full: bool = False) -> DataFrame:
    """One current row per escalation with sanitised text, normalised flags and the
    company id. ``full`` keeps every header field (used by the facts)."""
    cur = newest_versions(header_rows(decoded), ["escalation_id"])
    cur = number_by_first_arrival(cur, "escalation_key")
    cur = lookup_any_column(cur, companies, "company", "company_id")
    return cur if full else cur.select(*ESCALATION_COLUMNS)


def device_dimension(decoded: DataFrame, full: bool = False) -> DataFrame:
    """One current row per device. ``full`` keeps the code fields (used by the facts)."""
    cur = newest_versions(device_rows(decoded, with_codes=full), ["device_id"])
    cur = number_by_first_arrival(cur, "device_key")
    return cur if full else cur.select("device_key", *DEVICE_COLUMNS)


EVENT_COLUMNS = ["event_key", "event_id", "escalation_id", "event_ts", "event_type", "description", "modified_ts",
                 "modified_by", "group_name", "company", "company_id"]


def event_dimension(decoded: DataFrame, companies: DataFrame) -> DataFrame:
    """One current row per event, with expanded city abbreviations and the company id."""
    cur = number_by_first_arrival(newest_versions(event_rows(decoded), ["event_id"]), "event_key")
    return lookup_any_column(cur, companies, "company", "company_id").select(*EVENT_COLUMNS)


AVAILABILITY_COLUMNS = ["availability_key", "outage_id", "escalation_id", "start_ts", "end_ts", "type_key",
                        "timeliness_key", "item_key", "modified_ts", "modified_by", "report_flag", "company_id"]


def lookup_item(df: DataFrame, items: DataFrame, name_col: str, out: str = "item_key") -> DataFrame:
    """Configuration item key by trimmed, lower-cased name; NULL or empty -2, no match 0."""
    src = F.col(name_col)
    return lookup_key(df, items, item_name_key(src), item_name_key(F.col("item_name")), F.col("item_key"), out,
                      null_input=src.isNull() | (src == F.lit("")))


def availability_dimension(decoded: DataFrame, codes: DataFrame, items: DataFrame, companies: DataFrame,
                           with_sources: bool = False) -> DataFrame:
    """One current row per outage with type, timeliness, item and company keys."""
    cur = number_by_first_arrival(newest_versions(availability_rows(decoded), ["outage_id"]), "availability_key")
    cur = lookup_code(cur, codes, "outage_type", "type_code", "type_key")
    cur = lookup_code(cur, codes, "timeliness", "timeliness_code", "timeliness_key")
    cur = lookup_item(cur.withColumnRenamed("item_name", "_item_name"), items, "_item_name").withColumnRenamed(
        "_item_name", "item_name")
    cur = lookup_any_column(cur, companies, "company", "company_id")
    if with_sources:
        return cur.select(*AVAILABILITY_COLUMNS, "type_code", "timeliness_code", "item_name", "company")
    return cur.select(*AVAILABILITY_COLUMNS)


ACTION_COLUMNS = ["action_key", "action_id", "escalation_id", "action_no", "sub_no", "owner_email", "status_key",
                  "due_ts", "text", "modified_ts", "modified_by", "company_id"]


def action_dimension(decoded: DataFrame, codes: DataFrame, companies: DataFrame) -> DataFrame:
    """One current row per action with its status key and company id."""
    cur = number_by_first_arrival(newest_versions(action_rows(decoded), ["action_id"]), "action_key")
    cur = lookup_code(cur, codes, "action_status", "status_code", "status_key")
    return lookup_any_column(cur, companies, "company", "company_id").select(*ACTION_COLUMNS)


DETAIL_TOPICS = {"capacity": "esc_capacity", "knowledge": "esc_knowledge", "restart": "esc_restart"}


def detail_dimension(decoded: DataFrame, kind: str, with_type: bool = False) -> DataFrame:
    """Current detail per (escalation, record number); the last arrival wins and keys
    follow first arrival. The type code is dropped unless ``with_type``."""
    key_col = f"{kind}_key"
    cur = newest_versions(detail_rows(decoded, DETAIL_TOPICS[kind]), ["escalation_id", "record_no"], by_time=False)
    cur = number_by_first_arrival(cur, key_col)
    cols = [key_col, "escalation_id", "record_no", "detail"] + (["type_code"] if with_type else [])
    return cur.select(*cols)


# ---------------------------------------------------------------- facts and bridge
def knowledge_update_fact(decoded: DataFrame, escalations: DataFrame, codes: DataFrame) -> DataFrame:
    """Knowledge-update fact: detail key, live escalation key, update-type key."""
    d = detail_dimension(decoded, "knowledge", with_type=True)
    d = lookup_key(d, escalations.where(F.col("deleted") == F.lit("n")), "escalation_id", "escalation_id",
                   "escalation_key", "escalation_key", null_key=NO_MATCH_KEY)
    d = lookup_code(d, codes, "update_type", "type_code", "update_type_key")
    return d.select("knowledge_key", "escalation_id", "record_no", "escalation_key", "update_type_key")


def restart_fact(decoded: DataFrame, escalations: DataFrame, codes: DataFrame) -> DataFrame:
    """Service-restart fact: detail key, escalation key, restart-type key."""
    d = detail_dimension(decoded, "restart", with_type=True)
    d = lookup_key(d, escalations, "escalation_id", "escalation_id", "escalation_key", "escalation_key",
                   null_key=NO_MATCH_KEY)
    d = lookup_code(d, codes, "restart_type", "type_code", "restart_type_key")
    return d.select("restart_key", "escalation_id", "record_no", "escalation_key", "restart_type_key")


def problem_items(decoded: DataFrame, items: DataFrame) -> DataFrame:
    """``escalation_id, item_key, first_offset, first_row_no``: each combination's first arrival."""
    rows = lookup_item(problem_item_rows(decoded), items, "item_name")
    first = F.min(F.struct("msg_offset", "row_no")).alias("_first")
    return rows.groupBy("escalation_id", "item_key").agg(first).select(
        "escalation_id", "item_key", F.col("_first.msg_offset").alias("first_offset"), F.col("_first.row_no").alias("first_row_no"))


def bridge_pairs(numbered: DataFrame, escalations: DataFrame) -> DataFrame:
    """Resolved (escalation, item) pairs of numbered combinations; a pair takes its lowest number.

    Unknown escalations share key 0, so their numbers leave gaps until their headers arrive.
    """
    found = lookup_key(numbered, escalations, "escalation_id", "escalation_id", "escalation_key", "escalation_key",
                       null_key=NO_MATCH_KEY)
    return found.groupBy("escalation_key", "item_key").agg(F.min("bridge_id").alias("bridge_id")).select(
        "bridge_id", "escalation_key", "item_key")


def problem_item_bridge(decoded: DataFrame, escalations: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct resolved (escalation, item) pairs, numbered by their combinations' first arrival."""
    return bridge_pairs(number_by_first_arrival(problem_items(decoded, items), "bridge_id"), escalations)


# ---------------------------------------------------------------- people and organisations
def email_person_lookup(people: DataFrame) -> DataFrame:
    """One preferred person per normalised email: status ascending with NULL last, then
    the highest person key; with the number of people sharing the email."""
    p = people.where(F.col("email").isNotNull()).withColumn("email_key", email_key("email")).select(
        "email_key", "person_key", "status", "org_l1", "org_l2", "org_l3", "org_l4")
    picked = pick_per_key(p, ["email_key"], [F.col("status").isNull(), F.col("status"), -F.col("person_key")],
                          pick="min", extra_aggs=[F.count(F.lit(1)).cast("long").alias("persons")])
    return picked.select("email_key", "person_key", "status", "org_l1", "org_l2", "org_l3", "org_l4", "persons")


def person_org_lookup(emails: DataFrame, people: DataFrame, org_nodes: DataFrame) -> DataFrame:
    """Email to active people to organisation nodes on four level codes.

    People and nodes are joined first (both grow mildly), then grouped per email; one
    node gives its key, none gives 0, several give NULL and ``ambiguous``.
    """
    e = emails.select("email").where(F.col("email").isNotNull()).distinct().withColumn("_ek", email_key("email"))
    active = people.where(F.col("status") == F.lit("A")).select(
        email_key("email").alias("_ek"), "person_key", "org_l1", "org_l2", "org_l3", "org_l4")
    nodes = org_nodes.select("org_key", "org_l1", "org_l2", "org_l3", "org_l4")
    persons = e.join(active, "_ek", "left")
    reached = persons.join(nodes, ["org_l1", "org_l2", "org_l3", "org_l4"], "left")
    g = reached.groupBy("email").agg(
        F.count_distinct("person_key").cast("long").alias("person_count"),
        F.count_distinct("org_key").alias("_nodes"), F.min("org_key").alias("_min_org"))
    return g.select(
        "email", "person_count",
        F.when(F.col("_nodes") == 0, F.lit(NO_MATCH_KEY)).when(F.col("_nodes") == 1, F.col("_min_org")).cast(
            "long").alias("org_key"),
        F.when(F.col("_nodes") == 0, F.lit("none")).when(F.col("_nodes") == 1, F.lit("one")).otherwise(
            F.lit("ambiguous")).alias("outcome"),
    )


def latest_action_owner(escalations: DataFrame, actions: DataFrame, people: DataFrame) -> DataFrame:
    """Owner of each escalation's most recent action, resolved to a person key."""
    latest = pick_per_key(
        actions.where(F.col("escalation_id").isNotNull()).select("escalation_id", "action_id", "owner_email",
                                                                 "modified_ts"),
        ["escalation_id"],
        [F.col("modified_ts").isNotNull(), F.coalesce("modified_ts", F.lit(0).cast("timestamp")), F.col("action_id")],
        pick="max",
    )
    e = escalations.select("escalation_id").join(latest, "escalation_id", "left")
    persons = email_person_lookup(people).select("email_key", "person_key")
    e = lookup_key(e, persons, email_key("owner_email"), F.col("email_key"), F.col("person_key"), "person_key",
                   null_input=F.col("owner_email").isNull())
    return e.select("escalation_id", "action_id", "owner_email", "person_key")


def company_alias_lookup(decoded: DataFrame, companies: DataFrame) -> DataFrame:
    """Every company text seen on the stream with its company id and match counts."""
    texts = decoded.select(topic_field("company").alias("company_text"))
    counted = texts.where(F.col("company_text").isNotNull()).groupBy("company_text").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    from starload.operators.lookups import company_aliases

    aliases = company_aliases(companies)
    matches = F.broadcast(aliases.groupBy("alias").agg(
        F.min("company_id").alias("_id"), F.count_distinct("company_code").cast("long").alias("_matches")))
    j = counted.join(matches, counted["company_text"] == matches["alias"], "left")
    return j.select("company_text", F.coalesce("_id", F.lit(NULL_INPUT_KEY)).cast("long").alias("company_id"),
                    F.coalesce("_matches", F.lit(0)).cast("long").alias("matches"), "rows")
