"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from starload.functions.keys import bucket_of, key_base, key_segment, row_checksum, unknown_key
from starload.functions.money import derive_amounts, identity_rate, invert_negative_rate, times_rate
from starload.functions.temporal import day_key, parse_date, parse_ts, reformat_timestamp, since
from starload.functions.text import (
    any_equals,
    classify_like,
    clean_message_field,
    composite_key,
    decode_codes,
    default_if_blank,
    fallback_label,
    flatten_for_text,
    guarded_concat,
    is_blank,
    normalize_flag,
    sanitize_text,
    strip_pad,
)

__all__ = [
    "any_equals", "bucket_of", "classify_like", "clean_message_field", "composite_key", "day_key",
    "decode_codes", "default_if_blank", "derive_amounts", "fallback_label", "flatten_for_text",
    "guarded_concat", "identity_rate", "invert_negative_rate", "is_blank", "key_base", "key_segment",
    "normalize_flag", "parse_date", "parse_ts", "reformat_timestamp", "row_checksum", "sanitize_text",
    "since", "strip_pad", "times_rate", "unknown_key",
]
