"""Cleaning, casting and measure expressions on hand-picked values."""

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.functions import (
    calendar_days, canonical_status, classify_trend, normalize_code, percent_of, safe_double, safe_int,
    safe_timestamp, trim_text,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_strips_unicode_spaces_but_not_tabs(spark):
    vals = [" a ", " b　", " c ", "\td\n", "", None]
    assert one_col(spark, vals, trim_text) == ["a", "b", "c", "\td\n", "", None]


def test_canonical_status(spark):
    vals = [" OPEN ", "completed", " cancelled ", "CANCELED ", "Open - Dup", None]
    assert one_col(spark, vals, canonical_status) == ["Open", "Completed", "cancelled", "Canceled", "Open - Dup", None]


def test_normalize_code(spark):
    assert one_col(spark, [" slo ", "PhF"], normalize_code) == ["SLO", "PHF"]


def test_safe_int_rounds_half_away_and_rejects_junk(spark):
    vals = ["007", "12.5", "-12.5", "1e1", "12.0", "", "x", "N/A", "3000000000", "\t12", " 49　", None]
    assert one_col(spark, vals, safe_int) == [7, 13, -13, 10, 12, None, None, None, None, None, 49, None]


def test_safe_double(spark):
    vals = ["41.5", " -87.7 ", "0", "1.5d", "NaN", "Infinity", "", None]
    assert one_col(spark, vals, safe_double) == [41.5, -87.7, 0.0, None, None, None, None, None]


def test_safe_timestamp_requires_a_full_valid_date(spark):
    vals = ["2024-01-02T03:04:05.000", "2024-01-02 03:04:05", " 2024-01-02", "2024-03",
            "2024-13-45T25:61:00", "0000-00-00T00:00:00", "N/A", "", "2024-02-30", None]
    got = one_col(spark, vals, safe_timestamp)
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2),
                   None, None, None, None, None, None, None]


def test_calendar_days_counts_midnights(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)),
                                (dt.datetime(2024, 1, 2, 0, 0), dt.datetime(2024, 1, 1, 23, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(calendar_days("a", "b")).collect()] == [1, -1]


def test_percent_of_rounds_by_the_exact_double(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 5), (-1, 8), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent_of("a", "b")).collect()]
    assert got == [1.0, 33.33, 66.67, 0.0, -12.5, None]
    assert str(got[3]) == "0.0"


def test_classify_trend(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 1.5), (2.0, 1.5), (1.5, 1.5)], "c double, p double")
    got = [r[0] for r in df.select(classify_trend("c", "p")).collect()]
    assert got == ["No previous year", "Improved", "Worsened", "No change"]
