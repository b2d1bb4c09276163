"""Truth tables for the text conversions used by curation, including odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loantape.functions import parse


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.v for r in df.select("i", fn(F.col("s")).alias("v")).orderBy("i").collect()]


MONEY_CASES = [
    ("1234.5", Decimal("1234.50")),
    (" 7 ", Decimal("7.00")),
    ("\t7\n", Decimal("7.00")),
    ("n/a", None),
    ("555.438715", Decimal("555.44")),
    ("0.005", Decimal("0.01")),
    ("-0.005", Decimal("-0.01")),
    ("22.355000", Decimal("22.36")),
    ("1e3", Decimal("1000.00")),
    ("-12.5", Decimal("-12.50")),
    ("12,5", None),
    ("99999999999999999999999", None),
    ("", None),
    (None, None),
]


def test_money(spark):
    got = _apply(spark, parse.money, [c for c, _ in MONEY_CASES])
    assert got == [e for _, e in MONEY_CASES]


WHOLE_CASES = [
    ("2021", 2021), ("2021.0", 2021), ("3.7", 4), ("-2.5", -3), ("2.5", 3), ("2.4999999", 2),
    ("1e2", 100), (" 7 ", 7), ("UNK", None), ("abc", None), ("99999999999", None), ("0", 0), ("-1", -1), (None, None),
]


def test_whole(spark):
    got = _apply(spark, parse.whole, [c for c, _ in WHOLE_CASES])
    assert got == [e for _, e in WHOLE_CASES]


FLAG_CASES = [
    ("true", True), ("TRUE", True), ("t", True), ("Yes", True), ("y", True), ("1", True),
    ("false", False), ("F", False), ("no", False), ("N", False), ("0", False),
    (" true ", None), ("x", None), ("", None), (None, None), ("2", None),
]


def test_flag(spark):
    got = _apply(spark, parse.flag, [c for c, _ in FLAG_CASES])
    assert got == [e for _, e in FLAG_CASES]


MONTH_YEAR_CASES = [
    ("12/2024", dt.date(2024, 12, 1)), ("1/2024", dt.date(2024, 1, 1)), ("01/2024", dt.date(2024, 1, 1)),
    ("13/2024", None), ("00/2024", None), ("2024-12-17", None), ("11/24", None), ("", None), (None, None),
]


def test_month_year_date(spark):
    got = _apply(spark, parse.month_year_date, [c for c, _ in MONTH_YEAR_CASES])
    assert got == [e for _, e in MONTH_YEAR_CASES]


US_DATE_CASES = [
    ("12-17-2024", dt.date(2024, 12, 17)), ("2-3-2024", dt.date(2024, 2, 3)), ("02-29-2024", dt.date(2024, 2, 29)),
    ("02-30-2024", None), ("02-29-2023", None), ("2024-12-17", None), ("12-17-24", None), (None, None),
]


def test_us_date(spark):
    got = _apply(spark, parse.us_date, [c for c, _ in US_DATE_CASES])
    assert got == [e for _, e in US_DATE_CASES]


@pytest.mark.parametrize("value,expected", [("0.2256", Decimal("0.225600")), ("13.76", Decimal("13.760000")), ("x", None)])
def test_ratio(spark, value, expected):
    assert _apply(spark, parse.ratio, [value]) == [expected]
