import datetime as dt

import pytest
from pyspark.sql import functions as F

from paymart.functions.parse import parse_integer, parse_month_day_year, parse_number
from paymart.functions.text import clean, upper_ascii_underscored


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("  a b ", "a b"),
        ("\tx\n", "x"),
        (" y ", "y"),
        ("　z ", "z"),
        ("x\u3000", "x"),
        ("!\x7f", "!\x7f"),
        ("é", "é"),
        ("   ", None),
        ("", None),
        (None, None),
    ],
)
def test_clean_strips_unicode_white_space(spark, text, expected):
    assert one(spark, clean, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("123.45", 123.45),
        ("1e3", 1000.0),
        (".5", 0.5),
        ("+5", 5.0),
        ("-5.00", -5.0),
        ("12.345", 12.345),
        (" \n22.33 ", 22.33),
        ("1,000.00", None),
        ("$45.00", None),
        ("n/a", None),
        ("NULL", None),
        ("TBD", None),
        ("inf", None),
        ("nan", None),
        ("1d", None),
        ("0x1p3", None),
        ("1_000", None),
        ("١٢", None),
        ("1e999", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2.9", 2),
        ("-2.9", -2),
        ("1.0", 1),
        ("1.5e1", 15),
        ("2025.0", 2025),
        ("25", 25),
        ("-1", -1),
        ("two", None),
        ("1,000", None),
        ("9223372036854775808", None),
        ("1e30", None),
    ],
)
def test_parse_integer_truncates_toward_zero(spark, text, expected):
    assert one(spark, parse_integer, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5/1/2025", dt.date(2025, 5, 1)),
        ("05/01/2025", dt.date(2025, 5, 1)),
        (" 12/31/2024 ", dt.date(2024, 12, 31)),
        ("02/30/2025", None),
        ("13/01/2025", None),
        ("00/12/2025", None),
        ("05/01/25", None),
        ("2025-05-01", None),
        ("2025/03/04", None),
        ("05/01/2025 extra", None),
        ("1/1/0000", None),
        ("", None),
    ],
)
def test_parse_month_day_year(spark, text, expected):
    assert one(spark, parse_month_day_year, text) == expected


def test_upper_ascii_keeps_non_ascii_letters(spark):
    assert one(spark, upper_ascii_underscored, "Café  Labs ß") == "CAFé__LABS_ß"
