"""Queries against plain DuckDB statements of what they return, on sf0.01 and on
the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from table_helpers import assert_same_rows, data_folder, duck, rows_of_duck, rows_of_spark
from starload.plans import escalation_queries as eq
from starload.plans import finance_queries as fq
from starload.plans import oracle_sql as sql

CASES = {
    "ledger_balances": (fq.ledger_balances, sql.LEDGER_BALANCES_SQL),
    "dense_keys": (fq.dense_party_keys, sql.DENSE_PARTY_KEYS_SQL),
    "top_open_items": (fq.top_open_items, sql.TOP_OPEN_ITEMS_SQL),
    "rate_as_of": (fq.rate_as_of, sql.RATE_AS_OF_SQL),
    "rate_on_date": (fq.rate_on_date, sql.RATE_ON_DATE_SQL),
    "period_of_date": (fq.period_of_posting, sql.PERIOD_OF_POSTING_SQL),
    "payables_payments": (fq.payables_payments, sql.PAYABLES_PAYMENTS_SQL),
    "code_lists": (fq.code_lists, sql.CODE_LISTS_SQL),
    "fiscal_period_load": (fq.fiscal_period_load, sql.FISCAL_PERIOD_LOAD_SQL),
    "rate_file_load": (fq.rate_file_load, sql.RATE_FILE_LOAD_SQL),
    "ledger_load": (fq.ledger_load, sql.LEDGER_LOAD_SQL),
    "legal_entities": (fq.legal_entities, sql.LEGAL_ENTITIES_SQL),
    "business_segments": (fq.business_segments, sql.BUSINESS_SEGMENTS_SQL),
    "gl_account_load": (fq.gl_account_load, sql.GL_ACCOUNT_LOAD_SQL),
    "gl_account_types": (fq.gl_account_types, sql.GL_ACCOUNT_TYPES_SQL),
    "accounting_transactions": (fq.accounting_transactions, sql.ACCOUNTING_TRANSACTIONS_SQL),
    "rows_matching_any_value": (eq.rows_matching_any_value, sql.ROWS_MATCHING_ANY_VALUE_SQL),
    "email_person_lookup": (eq.email_person_lookup, sql.EMAIL_PERSON_LOOKUP_SQL),
    "distinct_value_counts": (fq.distinct_value_counts, sql.DISTINCT_VALUE_COUNTS_SQL),
    "single_partition_replace": (fq.single_partition_replace, sql.SINGLE_PARTITION_REPLACE_SQL),
    "receivables_payments": (fq.receivables_payments, sql.RECEIVABLES_PAYMENTS_SQL),
    "subledger_activity": (fq.subledger_activity, sql.SUBLEDGER_ACTIVITY_SQL),
    "currency_conversion": (fq.currency_conversion, sql.CURRENCY_CONVERSION_SQL),
    "period_dimension": (fq.period_dimension, sql.PERIOD_DIMENSION_SQL),
    "account_dimension": (fq.account_dimension, sql.ACCOUNT_DIMENSION_SQL),
    "attribute_dimension": (fq.attribute_dimension, sql.ATTRIBUTE_DIMENSION_SQL),
    "unknown_member_usage": (fq.unknown_member_usage, sql.UNKNOWN_MEMBER_USAGE_SQL),
    "message_decode": (eq.message_decode, sql.MESSAGE_DECODE_SQL),
    "escalation_dimension": (eq.escalation_dimension, sql.ESCALATION_DIMENSION_SQL),
    "device_dimension": (eq.device_dimension, sql.DEVICE_DIMENSION_SQL),
    "duplicate_delivery_report": (eq.duplicate_delivery_report, sql.DUPLICATE_DELIVERY_REPORT_SQL),
    "topic_volume": (eq.topic_volume, sql.TOPIC_VOLUME_SQL),
    "orphan_child_rows": (eq.orphan_child_rows, sql.ORPHAN_CHILD_ROWS_SQL),
    "last_modified_per_escalation": (eq.last_modified_per_escalation, sql.LAST_MODIFIED_PER_ESCALATION_SQL),
    "company_alias_lookup": (eq.company_alias_lookup, sql.COMPANY_ALIAS_LOOKUP_SQL),
    "event_dimension": (eq.event_dimension, sql.EVENT_DIMENSION_SQL),
    "action_dimension": (eq.action_dimension, sql.ACTION_DIMENSION_SQL),
    "availability_dimension": (eq.availability_dimension, sql.AVAILABILITY_DIMENSION_SQL),
    "capacity_issue_dimension": (eq.capacity_issue_dimension, sql.CAPACITY_ISSUE_DIMENSION_SQL),
    "knowledge_update_dimension": (eq.knowledge_update_dimension, sql.KNOWLEDGE_UPDATE_DIMENSION_SQL),
    "restart_service_dimension": (eq.restart_service_dimension, sql.RESTART_SERVICE_DIMENSION_SQL),
    "knowledge_update_fact": (eq.knowledge_update_fact, sql.KNOWLEDGE_UPDATE_FACT_SQL),
    "restart_fact": (eq.restart_fact, sql.RESTART_FACT_SQL),
    "problem_item_bridge": (eq.problem_item_bridge, sql.PROBLEM_ITEM_BRIDGE_SQL),
    "recent_changes": (eq.recent_changes, sql.RECENT_CHANGES_SQL),
    "children_of_changed": (eq.children_of_changed, sql.CHILDREN_OF_CHANGED_SQL),
    "changed_family_extract": (eq.changed_family_extract, sql.CHANGED_FAMILY_EXTRACT_SQL),
    "device_with_current_header": (eq.device_with_current_header, sql.DEVICE_WITH_CURRENT_HEADER_SQL),
    "event_neighbours": (eq.event_neighbours, sql.EVENT_NEIGHBOURS_SQL),
    "lookup_audit": (eq.lookup_audit, sql.LOOKUP_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    query, statement = CASES[name]
    path = data_folder(folder)
    actual = query(spark, path)
    expected = rows_of_duck(duck(path), statement)
    assert_same_rows(rows_of_spark(actual), expected)
