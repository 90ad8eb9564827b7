"""Column expressions: field splitting, strict number parsing, buckets and formatting."""

from linemill.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    PROVINCE_DEFAULT,
    PROVINCE_PREFIXES,
    append_field,
    evaluate_once,
    field_at,
    float_text,
    format_record,
    format_tsv,
    has_prefix,
    is_integer_text,
    key_prefix,
    lookup_or_default,
    parse_decimal_float,
    parse_integer,
    province_of,
    split_fields,
)

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "PROVINCE_DEFAULT", "PROVINCE_PREFIXES",
    "append_field", "evaluate_once", "field_at", "float_text", "format_record", "format_tsv", "has_prefix",
    "is_integer_text", "key_prefix", "lookup_or_default", "parse_decimal_float",
    "parse_integer", "province_of", "split_fields",
]
