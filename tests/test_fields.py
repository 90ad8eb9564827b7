"""Field splitting, strict numbers, province buckets and rendering.

The lines and phone numbers here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from linemill.functions import (
    append_field, float_text, format_tsv, parse_decimal_float, parse_integer, province_of, split_fields)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("line, fields", [
    ("a\tb\t\t", ["a", "b"]),
    ("", [""]),
    ("\t\t", []),
    ("\tx", ["", "x"]),
    ("a\t\tb", ["a", "", "b"]),
])
def test_split_tabs(spark, line, fields):
    assert _one(spark, lambda c: split_fields(c, "\t"), line) == fields


@pytest.mark.parametrize("line, fields", [
    ("red fox red", ["red", "fox", "red"]),
    (" Red  fox,", ["", "Red", "", "fox,"]),
    ("fox  ", ["fox"]),
    ("   ", []),
    ("a\tb x", ["a\tb", "x"]),
])
def test_split_spaces(spark, line, fields):
    assert _one(spark, lambda c: split_fields(c, " "), line) == fields


def test_split_comma(spark):
    assert _one(spark, lambda c: split_fields(c, ","), "k2,mug,extra,,") == ["k2", "mug", "extra"]


@pytest.mark.parametrize("text, value", [
    ("12", 12), ("+5", 5), ("-2", -2), ("007", 7), (" 12", None), ("1.5", None), ("x3", None), ("", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("１２", None),
])
def test_parse_integer(spark, text, value):
    assert _one(spark, parse_integer, text) == value


def test_parse_int32_range(spark):
    assert _one(spark, lambda c: parse_integer(c, "int"), "2147483648") is None
    assert _one(spark, lambda c: parse_integer(c, "int"), "-2147483648") == -2147483648


@pytest.mark.parametrize("text, ok", [
    ("12", True), ("7.5", True), ("19.90", True), (" 3 ", True), ("1e3", True), ("-0.5", True), (".5", True),
    ("N/A", False), ("", False), ("inf", False), ("NaN", False), ("1.5f", False), ("0x10", False),
])
def test_parse_decimal_float(spark, text, ok):
    assert (_one(spark, parse_decimal_float, text) is not None) == ok


@pytest.mark.parametrize("phone, bucket", [
    ("13600000001", 0), ("13712345678", 1), ("138", 2), ("13999", 3), ("13", 4), ("+8613600000001", 4),
    ("01000000004", 4), ("", 4),
])
def test_province(spark, phone, bucket):
    assert _one(spark, province_of, phone) == bucket


def test_rendering(spark):
    row = spark.createDataFrame([("a\tb", None, 4.0)], "line string, name string, price float").select(
        append_field("line", "name").alias("out"), format_tsv("line", "name").alias("tsv"),
        float_text("price").alias("p")).first()
    assert row.out == "a\tb\tnull"
    assert row.tsv == "a\tb\tnull"
    assert row.p == "4.0"
