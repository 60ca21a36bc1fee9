"""Wide escalation facts: the device fact and the escalation fact.

Both are built from current dimension rows. Lookups that depend on the header alone run
once per escalation, and devices then join the result. Every lookup table has one row
for each key, so the facts keep exactly one row per device or escalation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import row_checksum
from starload.functions.temporal import day_key
from starload.functions.text import is_blank, strip_pad
from starload.operators.conform import audit_columns
from starload.operators.lookups import NO_MATCH_KEY, NULL_INPUT_KEY, email_key, item_name_key, lookup_code, lookup_key, lookup_live
from starload.operators.versions import pick_per_key
from starload.plans import escalations as esc
from starload.sources.tables import Tables

# Name written into the audit columns of the facts.
SOURCE_NAME = "escalation_stream"
# The process that all escalations belong to.
PROCESS = "Major Incident Management"

DAYS = {"next_meeting_day": "next_meeting_ts", "discovered_day": "discovered_ts", "engaged_day": "engaged_ts",
        "requested_day": "requested_ts", "opened_day": "opened_ts", "restored_day": "restored_ts",
        "closed_day": "closed_ts", "cancelled_day": "cancelled_ts"}
PERSONS = {"owner_person_key": "owner_email", "creator_person_key": "creator_email",
           "requester_person_key": "requester_email"}
HEADER_CODES = ["status_key", "esc_type_key", "timeliness_key", "engagement_key", "warranty_key"]
HEADER_KEYS = ["group_key", *PERSONS, *HEADER_CODES]
AUDIT_COLUMNS = ["row_checksum", "source_name", "instance_id", "source_modified_ts", "created_by", "created_ts",
                 "job_id", "updated_ts", "deleted"]


def _filled(c: str) -> Column:
    """The trimmed text, NULL if blank."""
    return F.when(~is_blank(c), strip_pad(c))


def lookup_master(df: DataFrame, masters: DataFrame, domain: str, code: Column, out: str,
                  keep: dict[str, str] | None = None) -> DataFrame:
    """Key of a code in one domain of the masters: the lowest that has the code; a NULL
    code gives -2, no match 0. ``keep`` names columns to take along from that master."""
    keep = keep or {}
    rows = masters.where((F.col("domain") == F.lit(domain)) & F.col("code").isNotNull())
    found = pick_per_key(rows.select("code", "master_key", *keep), ["code"], [F.col("master_key")], "min").select(
        F.col("code").alias(f"_code_{out}"), F.col("master_key").alias(f"_key_{out}"),
        *[F.col(c).alias(name) for c, name in keep.items()])
    joined = df.withColumn(f"_of_{out}", code).join(found, F.col(f"_of_{out}") == F.col(f"_code_{out}"), "left")
    key = F.when(F.col(f"_of_{out}").isNull(), NULL_INPUT_KEY).otherwise(F.coalesce(f"_key_{out}", F.lit(NO_MATCH_KEY)))
    return joined.withColumn(out, key.cast("long")).drop(f"_of_{out}", f"_code_{out}", f"_key_{out}")


def lookup_person(df: DataFrame, persons: DataFrame, email: str, out: str) -> DataFrame:
    """Key of the preferred person of an email; blank gives -2, no match 0."""
    return lookup_key(df, persons, email_key(email), "email_key", "person_key", out, null_input=is_blank(email))


def lookup_org(df: DataFrame, org_nodes: DataFrame, org: str, out: str) -> DataFrame:
    """Key of an organisation node given as a number or as text; missing gives -2, no match 0."""
    return lookup_key(df, org_nodes, F.col(org).cast("string"), F.col("org_key").cast("string"), "org_key", out)


def header_keys(headers: DataFrame, t: Tables) -> DataFrame:
    """Current headers with the fields that the stream leaves out, the keys that both
    facts share (`HEADER_KEYS`) and a day key of each time (`DAYS`)."""
    details = t.esc_details.withColumnRenamed("item_name", "application_name")
    extra = [c for c in details.columns if c != "escalation_id"]
    details = pick_per_key(details, ["escalation_id"], [F.col(c) for c in extra], "max")
    h = headers.join(details, "escalation_id", "left")
    h = lookup_master(h, t.esc_masters, "group", _filled("group_name"), "group_key", {"org_id": "_group_org"})
    persons = esc.email_person_lookup(t.people)
    for out, email in PERSONS.items():
        h = lookup_person(h, persons, email, out)
    for domain, out, code in [("esc_status", "status_key", "status_code"), ("esc_type", "esc_type_key", "type_code"),
                              ("timeliness", "timeliness_key", "timeliness_code")]:
        h = lookup_code(h, t.code_values, domain, code, out)
    h = lookup_master(h, t.esc_masters, "engagement", _filled("engagement_code"), "engagement_key")
    h = lookup_master(h, t.esc_masters, "warranty", _filled("warranty_code"), "warranty_key")
    return h.withColumns({day: day_key(ts) for day, ts in DAYS.items()})


def device_fact(devices: DataFrame, headers: DataFrame, t: Tables, run_ts: str,
                earlier: DataFrame | None = None) -> DataFrame:
    """One row per current device with its current header: ids, keys, 10 day keys, a
    count of 1 and 9 audit columns (42 columns).

    Keys of a device whose header never arrived are 0. ``earlier`` is a former result;
    its rows keep their creation values, see `audit_columns`.
    """
    h = header_keys(headers, t).select("escalation_id", "escalation_key", *HEADER_KEYS, *DAYS)
    d = devices.join(h, "escalation_id", "left").withColumns(
        {c: F.coalesce(c, F.lit(NO_MATCH_KEY)).cast("long") for c in ["escalation_key", *HEADER_KEYS]})
    d = lookup_master(d, t.esc_masters, "application", item_name_key(_filled("item_name")), "application_key")
    d = esc.lookup_item(d, t.config_items, "item_name")
    d = lookup_org(d, t.org_nodes, "asset_org_id", "asset_org_key")
    d = lookup_org(d, t.org_nodes, "support_org_id", "support_org_key")
    for domain, code, out in [("region", "region_code", "region_key"), ("failover", "failover_code", "failover_key"),
                              ("outage_type", "outage_type_code", "outage_type_key"),
                              ("timeliness", "outage_timeliness_code", "outage_timeliness_key")]:
        d = lookup_code(d, t.code_values, domain, code, out)
    d = d.withColumns({"outage_start_day": day_key("outage_start_ts"), "outage_end_day": day_key("outage_end_ts"),
                       "device_count": F.lit(1)}).withColumnRenamed("modified_ts", "source_modified_ts")
    business = ["device_id", "device_key", "escalation_id", "escalation_key", "portfolio_id", "application_key",
                "item_key", "asset_org_key", "support_org_key", *HEADER_KEYS, "region_key", "failover_key",
                "outage_type_key", "outage_timeliness_key", *DAYS, "outage_start_day", "outage_end_day", "device_count"]
    d = d.withColumn("row_checksum", row_checksum(*business))
    return audit_columns(d, SOURCE_NAME, "device_fact", run_ts, earlier, ["device_id"]).select(*business, *AUDIT_COLUMNS)


# Elapsed times in whole minutes: from discovery to opening and to engagement, from
# opening to restoration and to closure.
DURATIONS = {"minutes_to_open": ("discovered_ts", "opened_ts"), "minutes_to_engage": ("discovered_ts", "engaged_ts"),
             "minutes_to_restore": ("opened_ts", "restored_ts"), "minutes_to_close": ("opened_ts", "closed_ts")}


def duration(name: str) -> Column:
    """One of `DURATIONS`; a missing time gives NULL."""
    start, end = DURATIONS[name]
    return F.timestamp_diff("MINUTE", F.col(start), F.col(end)).alias(name)


def escalation_durations(headers: DataFrame) -> DataFrame:
    """The four elapsed times of every escalation."""
    return headers.select("escalation_key", "escalation_id", *[duration(name) for name in DURATIONS])


def escalation_fact(headers: DataFrame, availability: DataFrame, capacity: DataFrame, t: Tables) -> DataFrame:
    """One row per current escalation (46 columns): group, service, application, incident,
    change and root cause, persons, organisations, codes, day keys and elapsed times.

    The primary application gives its owner, end day and criticality; the root cause its
    qualifier; the latest outage the user who changed it; the last capacity record its type.
    """
    masters = t.esc_masters
    e = header_keys(headers, t)
    e = lookup_master(e, masters, "service", _filled("service_id"), "service_key")
    e = esc.lookup_item(e, t.config_items, "application_name")
    e = lookup_master(e, masters, "application", item_name_key(_filled("application_name")), "application_key",
                      {"org_id": "_application_org", "grade": "_criticality", "ends_on": "_ends_on"})
    e = lookup_master(e, masters, "criticality", F.col("_criticality"), "criticality_key")
    e = lookup_master(e, masters, "incident", _filled("incident_id"), "incident_key")
    e = lookup_master(e, masters, "change", _filled("change_id"), "change_key")
    e = lookup_master(e, masters, "problem", _filled("problem_id"), "problem_key")
    e = lookup_master(e, masters, "problem", _filled("cause_id"), "cause_key", {"grade": "_qualifier"})
    e = lookup_master(e, masters, "qualifier", F.col("_qualifier"), "cause_qualifier_key")
    e = lookup_master(e, masters, "process", F.lit(PROCESS), "process_key")
    e = lookup_org(e, t.org_nodes, "_application_org", "application_org_key")
    e = lookup_org(e, t.org_nodes, "_group_org", "group_org_key")
    owner = esc.person_org_lookup(e.select(F.col("owner_email").alias("email")), t.people, t.org_nodes).select(
        F.col("email").alias("owner_email"), F.col("org_key").alias("owner_org_key"))
    e = e.join(owner, "owner_email", "left").withColumn(
        "owner_org_key", F.when(F.col("owner_email").isNull(), NULL_INPUT_KEY).otherwise(F.col("owner_org_key")))
    changes = masters.where(F.col("domain") == F.lit("change"))
    e = lookup_live(e, changes, _filled("urgent_change_id"), "code", "master_key", "urgent_change_key")
    e = lookup_person(e, esc.email_person_lookup(t.people), "urgent_email", "urgent_person_key")
    outage = pick_per_key(availability.select("escalation_id", "outage_id", "start_ts", F.col("modified_by").alias("_user")),
                          ["escalation_id"], [F.col("start_ts"), F.col("outage_id")], "max").select("escalation_id", "_user")
    e = lookup_master(e.join(outage, "escalation_id", "left"), masters, "user", _filled("_user"), "user_key")
    last = pick_per_key(capacity.select("escalation_id", "record_no", F.col("type_code").alias("_capacity")),
                        ["escalation_id"], [F.col("record_no")], "max").select("escalation_id", "_capacity")
    e = lookup_code(e.join(last, "escalation_id", "left"), t.code_values, "capacity_type", "_capacity", "capacity_type_key")
    return e.select(
        "escalation_id", "escalation_key", "service_key", F.col("item_key").alias("application_item_key"), "application_key",
        "incident_id", "incident_key", "change_id", "change_key", "problem_id", "problem_key", "cause_id", "cause_key",
        *HEADER_KEYS, *DAYS, *[duration(name) for name in DURATIONS], "process_key", "application_org_key",
        day_key("_ends_on").alias("application_end_day"), "group_org_key", "owner_org_key",
        F.col("closed_ts").isNotNull().cast("int").alias("closed_count"), "criticality_key", "cause_qualifier_key",
        "user_key", "urgent_change_key", "urgent_person_key", "capacity_type_key")
