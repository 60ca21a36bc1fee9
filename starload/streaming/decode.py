"""Decoding change messages into positional rows, with a reject table.

A message value is a JSON array of rows, each row a JSON array of fields by position.
Validation stays in the JVM: the value is parsed as a variant inside a wrapper object
``{"v": <value>, "end": 1}``; the wrapper catches trailing garbage (Spark's JSON
readers stop after the first complete value), the variant schema catches elements
that are not strings or nulls, and an array check catches rows with the wrong field
count. Python-literal and cut-off values do not parse at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import MESSAGE_PAD

# Field names of each change topic, by position.
TOPIC_FIELDS = {
    "esc_header": [
        "escalation_id", "title", "status_code", "type_code", "requester_email", "requester_org", "timeliness_code",
        "next_meeting_ts", "discovered_ts", "engaged_ts", "requested_ts", "opened_ts", "restored_ts", "closed_ts",
        "cancelled_ts", "service_id", "incident_id", "change_id", "problem_id", "description", "root_cause",
        "group_name", "owner_email", "modified_ts", "modified_by", "major_flag", "deleted_flag", "company",
    ],
    "esc_device": [
        "device_id", "escalation_id", "item_name", "asset_org", "asset_org_id", "support_org", "support_org_id",
        "portfolio_id", "site_flag", "region_code", "site_status", "failover_code", "outage_type_code",
        "timeliness_code", "outage_start_ts", "outage_end_ts", "outage_id", "device_type", "primary_flag",
        "modified_ts", "modified_by", "ready_flag", "instance_id",
    ],
    "esc_event": ["event_id", "escalation_id", "event_ts", "event_type", "description", "modified_ts", "modified_by",
                  "group_name", "company"],
    "esc_availability": ["outage_id", "escalation_id", "start_ts", "end_ts", "type_code", "timeliness_code",
                         "item_name", "modified_ts", "modified_by", "report_flag", "company"],
    "esc_action": ["action_id", "escalation_id", "action_no", "sub_no", "owner_email", "status_code", "due_ts", "text",
                   "modified_ts", "modified_by", "company"],
    "esc_problem_item": ["escalation_id", "record_no", "item_name"],
    "esc_knowledge": ["escalation_id", "record_no", "type_code", "detail"],
    "esc_capacity": ["escalation_id", "record_no", "type_code", "detail"],
    "esc_restart": ["escalation_id", "record_no", "type_code", "detail"],
    "esc_contact": ["contact_id", "escalation_id", "email", "role", "notify_flag", "comment", "modified_ts",
                    "modified_by", "company", "org_l1", "org_l2", "source"],
}
FIELD_COUNTS = {t: len(f) for t, f in TOPIC_FIELDS.items()}

# Variant schemas of a well-formed value: rows of text, possibly all NULL, or no rows.
_TEXT_ROWS = ["ARRAY<ARRAY<STRING>>", "ARRAY<ARRAY<VOID>>", "ARRAY<VOID>"]
_END_MARK = 1


def _parsed(value: Column) -> Column:
    wrapped = F.concat(F.lit('{"v":'), value, F.lit(f',"end":{_END_MARK}}}'))
    return F.call_function("try_parse_json", wrapped)


def check_messages(messages: DataFrame) -> DataFrame:
    """Add ``rows`` (array of field arrays, NULL when invalid) and ``reason``."""
    counts = F.create_map(*[x for t, n in FIELD_COUNTS.items() for x in (F.lit(t), F.lit(n))])
    parsed = _parsed(F.col("value"))
    body = F.call_function("variant_get", parsed, F.lit("$.v"), F.lit("variant"))
    end = F.call_function("try_variant_get", parsed, F.lit("$.end"), F.lit("int"))
    rows = F.call_function("try_variant_get", parsed, F.lit("$.v"), F.lit("array<array<string>>"))
    expected = counts[F.col("topic")]
    df = messages.withColumn("_p", parsed).withColumn("_expected", expected)
    reason = (
        F.when(F.col("_expected").isNull(), F.lit("unknown topic"))
        .when(F.col("value").isNull() | F.col("_p").isNull() | ~(end == F.lit(_END_MARK)).eqNullSafe(F.lit(True)),
              F.lit("not json"))
        .when(~F.call_function("schema_of_variant", body).isin(*_TEXT_ROWS), F.lit("not rows of text"))
        .when(~F.forall(rows, lambda r: F.size(r) == F.col("_expected")), F.lit("wrong field count"))
    )
    df = df.withColumn("reason", reason)
    return df.withColumn("rows", F.when(F.col("reason").isNull(), rows)).drop("_p", "_expected")


def clean_fields(arr: Column) -> Column:
    """Strip padding around each field; JSON null and the token ``NULL`` become NULL."""
    def clean(x):
        s = F.btrim(x, F.lit(MESSAGE_PAD))
        return F.when(s != F.lit("NULL"), s)

    return F.transform(arr, clean)


def decode_messages(messages: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split messages into decoded rows and rejects.

    Rows: ``msg_offset, topic, row_no, published_ts, fields`` (row_no 1-based). Rejects:
    ``msg_offset, topic, value, reason``. A message counts once per offset.
    """
    m = messages.dropDuplicates(["msg_offset"]) if dedupe else messages
    checked = check_messages(m)
    rows = checked.where(F.col("reason").isNull()).select(
        "msg_offset", "topic", "published_ts", F.posexplode("rows").alias("_pos", "_row")
    ).select(
        "msg_offset", "topic", (F.col("_pos") + 1).cast("int").alias("row_no"), "published_ts",
        clean_fields(F.col("_row")).alias("fields"),
    )
    rejects = checked.where(F.col("reason").isNotNull()).select("msg_offset", "topic", "value", "reason")
    return rows, rejects


def decoded_rows(messages: DataFrame) -> DataFrame:
    """Decoded rows only."""
    return decode_messages(messages)[0]


def topic_field(name: str | dict[str, str]) -> Column:
    """A field of rows of any topic, found by its position in the row's own topic; NULL
    for topics without it. A dictionary names the field of each topic."""
    names = name if isinstance(name, dict) else {t: name for t, fields in TOPIC_FIELDS.items() if name in fields}
    places = F.create_map(*[F.lit(x) for t, n in names.items() for x in (t, TOPIC_FIELDS[t].index(n))])
    return F.get("fields", places[F.col("topic")])


def topic_rows(decoded: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic with their fields as named text columns, plus arrival order."""
    names = TOPIC_FIELDS[topic]
    return decoded.where(F.col("topic") == F.lit(topic)).select(
        "msg_offset", "row_no", "published_ts",
        *[F.col("fields")[i].alias(n) for i, n in enumerate(names)],
    )
