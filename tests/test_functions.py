"""Column functions on small built rows, including the NULL and blank cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starload.functions import (
    clean_message_field, composite_key, derive_amounts, guarded_concat, identity_rate, invert_negative_rate, is_blank,
    key_base, key_segment, normalize_flag, row_checksum, sanitize_text,
)


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_blank_means_null_empty_spaces_or_tabs(spark):
    got = one(spark, is_blank("v"), [(None,), ("",), ("  ",), ("\t ",), (" a ",)], "v string")
    assert got == [True, True, True, True, False]


def test_guarded_concat_needs_both_parts(spark):
    rows = [("K1", "PC1"), ("K1", " "), (None, "PC1"), ("\t", "x"), (" K1", "PC1 ")]
    got = one(spark, guarded_concat("a", "b"), rows, "a string, b string")
    assert got == ["K1PC1", None, None, None, " K1PC1 "]


def test_composite_key_is_null_when_a_part_is_null(spark):
    got = one(spark, composite_key("a", "b", sep="---", suffix="---"), [("1010", "0001"), ("1010", None)],
              "a string, b string")
    assert got == ["1010---0001---", None]


def test_key_base_keeps_eighteen_digits_exact(spark):
    got = one(spark, key_base("s"), [("2204101",)], "s string")
    assert got == [220410100000000000]


def test_key_segment_out_of_range_is_null(spark):
    got = one(spark, key_segment("v", "---", 1), [("1010---0001---",), ("?",)], "v string")
    assert got == ["0001", None]


def test_checksum_separates_fields_and_null(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, "")]
    got = one(spark, row_checksum("a", "b"), rows, "a string, b string")
    assert len(set(got)) == 4


def test_negative_rate_is_inverted_and_stays_negative(spark):
    rows = [(Decimal("-4.000000000"),), (Decimal("3.000000000"),), (None,), (Decimal("-3.000000000"),)]
    got = one(spark, invert_negative_rate("r"), rows, "r decimal(18,9)")
    assert got == [Decimal("-0.250000000"), Decimal("3.000000000"), None, Decimal("-0.333333333")]


def test_identity_rate_only_for_equal_currencies(spark):
    rows = [(None, "EUR", "EUR"), (Decimal("0"), "EUR", "EUR"), (Decimal("2"), "EUR", "USD"), (None, None, None)]
    always = one(spark, identity_rate("r", "a", "b"), rows, "r decimal(18,9), a string, b string")
    missing = one(spark, identity_rate("r", "a", "b", only_if_missing=True), rows, "r decimal(18,9), a string, b string")
    assert always == [Decimal(1), Decimal(1), Decimal(2), None]
    assert missing == [Decimal(1), Decimal(1), Decimal(2), None]


def test_derived_amounts_follow_the_stated_rule(spark):
    schema = "l decimal(18,2), t decimal(18,2), g decimal(18,2), tl decimal(18,9), tg decimal(18,9), lg decimal(18,9)"
    rows = [
        (Decimal("10.00"), Decimal("20.00"), None, Decimal("1"), Decimal("0.5"), Decimal("0.25")),
        (Decimal("0.00"), Decimal("20.00"), Decimal("0.00"), Decimal("2"), Decimal("0.5"), Decimal("0.25")),
        (Decimal("10.00"), Decimal("20.00"), Decimal("5.00"), Decimal("1"), None, None),
        (None, Decimal("3.33"), Decimal("1.00"), Decimal("0.333333333"), None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    g, loc = derive_amounts("l", "t", "g", "tl", "tg", "lg")
    got = [(r[0], r[1]) for r in df.select(g, loc).collect()]
    assert got == [
        (Decimal("2.500000"), None),
        (Decimal("10.000000"), Decimal("40.000000")),
        (None, None),
        (None, Decimal("1.110000")),
    ]


def test_sanitize_text_marks_line_breaks_and_cuts(spark):
    got = one(spark, sanitize_text("v", 6, unit_sep_to_space=True), [("a\nb\rc\x1fd",)], "v string")
    assert got == ["a$#$b$"]


def test_flags(spark):
    rows = [("t",), ("f",), ("x",), (None,), ("X",)]
    assert one(spark, normalize_flag("v"), rows, "v string") == ["y", "n", None, None, None]
    assert one(spark, normalize_flag("v", "batch"), rows, "v string") == ["N", "N", "N", "N", "Y"]


def test_message_field_cleaning(spark):
    rows = [(" NULL\t",), ("\r\nabc \n",), (None,), ("null",), ("a NULL",)]
    assert one(spark, clean_message_field(F.col("v")), rows, "v string") == [None, "abc", None, "null", "a NULL"]
