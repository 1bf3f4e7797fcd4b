"""Scalar rules on hand-made values, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlake.functions import (
    age_years,
    as_of_literal,
    null_tokens_to_null,
    parse_amount,
    parse_amount_exact,
    parse_timestamp,
    prefix_key,
    recode,
    safe_ratio,
    stay_days,
    title_case,
    upper_code,
    year_month,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-03-01T23:00:00Z", dt.datetime(2023, 3, 1, 23, 0)),
        ("2023-03-01 23:00", dt.datetime(2023, 3, 1, 23, 0)),
        ("2023-03-01", dt.datetime(2023, 3, 1)),
        ("2020-01-01T10:00:00-03:00", dt.datetime(2020, 1, 1, 13, 0)),
        ("2020-01-01T01:30:00+02:00", dt.datetime(2019, 12, 31, 23, 30)),
        ("2020-01-01T10:00:00.250Z", dt.datetime(2020, 1, 1, 10, 0, 0, 250000)),
        ("bad-date", None),
        ("31/02/2020", None),
        ("2019-13-45T25:00:00Z", None),
        ("2020-02-31", None),
        ("T10:00", None),
        (None, None),
    ],
)
def test_date_rule(spark, text, expected):
    assert one(spark, text, parse_timestamp("v")) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("123.45", 123.45), ("-3.5", -3.5), ("+7", 7.0), ("12,50", 0.0), ("$40.00", 0.0), ("1 200.00", 0.0),
     ("NaN", 0.0), ("inf", 0.0), ("1e3", 0.0), ("1d", 0.0), ("pending", 0.0), (None, 0.0), ("5.", 0.0)],
)
def test_amount_rule(spark, text, expected):
    assert one(spark, text, parse_amount("v")) == expected
    assert float(one(spark, text, parse_amount_exact("v"))) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("o'neil", "O'Neil"), ("mary-jane", "Mary-Jane"), (" ANA ", " Ana "), ("JOÃO", "João"),
     ("da silva", "Da Silva"), ("jose12abc", "Jose12Abc"), (None, None), ("", "")],
)
def test_title_case(spark, text, expected):
    assert one(spark, text, title_case("v")) == expected


@pytest.mark.parametrize("token", ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "#N/A N/A", "-1.#QNAN"])
def test_null_tokens(spark, token):
    assert one(spark, token, null_tokens_to_null("v")) is None


@pytest.mark.parametrize("text", ["na", " NA", "Null", "none", "0"])
def test_near_tokens_stay_text(spark, text):
    assert one(spark, text, null_tokens_to_null("v")) == text


def test_stay_days_whole_periods(spark):
    rows = [
        ("2023-03-01 23:00:00", "2023-03-02 01:00:00", 0),
        ("2023-03-02 00:00:00", "2023-03-05 12:00:00", 3),
        ("2023-02-02 00:00:00", "2023-02-01 00:00:00", 0),
        ("2023-02-02 00:00:00", None, 0),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want long")
    got = df.select(stay_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("s"), "want")
    assert all(r["s"] == r["want"] for r in got.collect())


def test_age_is_not_calendar_age(spark):
    clock = as_of_literal("2024-01-01 00:00:00")
    df = spark.createDataFrame([("2023-01-01", 0), ("1980-06-15", 43), ("1990-01-01", 33)], "d string, want long")
    got = df.select(age_years(F.col("d").cast("timestamp_ntz"), clock).alias("a"), "want").collect()
    assert all(r["a"] == r["want"] for r in got)


def test_recode_and_codes(spark):
    mapping = {"M": "Male", "F": "Female", "O": "Other"}
    assert one(spark, "M", recode("v", mapping, "Unknown")) == "Male"
    assert one(spark, None, recode("v", mapping, "Unknown")) == "Unknown"
    assert one(spark, "m", recode("v", mapping, "Unknown")) == "m"
    assert one(spark, None, upper_code("v", "UNKNOWN")) == "UNKNOWN"
    assert one(spark, "charge", upper_code("v")) == "CHARGE"
    assert one(spark, None, upper_code("v")) is None


def test_prefix_key_keeps_null(spark):
    assert one(spark, "abc", prefix_key(3, "v")) == "3_abc"
    assert one(spark, None, prefix_key(3, "v")) is None


def test_safe_ratio_and_month(spark):
    assert one(spark, 0, safe_ratio(F.lit(5.0), "v"), "v long") == 0.0
    assert one(spark, 4, safe_ratio(F.lit(10.0), "v"), "v long") == 2.5
    assert one(spark, "2023-03-04 00:00:00", year_month(F.col("v").cast("timestamp_ntz"))) == "2023-03"
