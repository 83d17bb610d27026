"""Strict parsing of staged text into Core's types."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.parsing import canonical_event_type, metric_is_invalid, parse_date, parse_metric, parse_timestamp
from strata.functions.predicates import any_blank, is_blank


def one(spark, expr, value, type_name="string"):
    return spark.createDataFrame([(value,)], f"v {type_name}").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("text, expected", [
    ("2026-06-15 10:00:00", dt.datetime(2026, 6, 15, 10)),
    ("2026-06-15T10:00:00", dt.datetime(2026, 6, 15, 10)),
    (" 2026-06-15 10:00:00 ", dt.datetime(2026, 6, 15, 10)),
    ("2026-06-15 10:00:00.1234567", dt.datetime(2026, 6, 15, 10, 0, 0, 123456)),
    ("2026-06-15 10:00:00.5", dt.datetime(2026, 6, 15, 10, 0, 0, 500000)),
    ("2026-06-15 10:00:00+02:00", dt.datetime(2026, 6, 15, 10)),
    ("2026-06-15 10:00:00-0530", dt.datetime(2026, 6, 15, 10)),
    ("2026-06-15 10:00:00Z", dt.datetime(2026, 6, 15, 10)),
    ("2026", None), ("2026-06-15 junk", None), ("not-a-time", None), ("2026-06-15 25:61:00", None),
    ("2026-06-15 10:00:00123", None), ("1781172000", None), ("", None), (None, None), ("N/A", None),
    ("2026-02-30 10:00:00", None),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("2026-06-15", dt.date(2026, 6, 15)), (" 2026-06-15", dt.date(2026, 6, 15)),
    ("2024-02-29", dt.date(2024, 2, 29)), ("2026-02-30", None), ("2026-6-4", None), ("20260614", None),
    ("14/06/2026", None), ("unknown", None), ("2026-06-15 junk", None), ("", None), (None, None),
])
def test_parse_date(spark, text, expected):
    assert one(spark, parse_date, text) == expected


@pytest.mark.parametrize("text, expected, invalid", [
    ("21.50", Decimal("21.5"), False), (" 21.50", Decimal("21.5"), False), ("1e3", Decimal("1000"), False),
    ("-0", Decimal("0"), False), ("+1.5", Decimal("1.5"), False), (".5", Decimal("0.5"), False),
    ("0.0000000015", Decimal("0.000000002"), False), ("-0.0000000015", Decimal("-0.000000002"), False),
    ("12345678901234567890123456789", Decimal("12345678901234567890123456789"), False),
    ("123456789012345678901234567890", None, True), ("1e30", None, True),
    ("NaN", None, True), ("Infinity", None, True), ("n/a", None, True), ("21,5", None, True),
    ("", None, False), ("   ", None, False), (None, None, False),
])
def test_parse_metric(spark, text, expected, invalid):
    assert one(spark, parse_metric, text) == expected
    assert one(spark, metric_is_invalid, text) is invalid


def test_blank_is_only_null_or_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("NULL",), ("x",)], "v string")
    got = [r["b"] for r in df.select(is_blank("v").alias("b")).collect()]
    assert got == [True, True, False, False, False]
    assert df.select(any_blank(["v"]).alias("b")).where("b").count() == 2


def test_canonical_event_type(spark):
    values = ["temp", " TEMP", "TEMP\u00a0", "\uff34\uff25\uff2d\uff30", "TEMP", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["c"] for r in df.select(canonical_event_type(F.col("v")).alias("c")).collect()]
    assert got == ["TEMP", "TEMP", "TEMP", "TEMP", "TEMP", None, ""]
