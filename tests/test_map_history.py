"""The list of maps as typed in: quoting, order, and entries that must fail."""

import datetime as dt

import pytest

from civicpulse.operators.validity import join_as_of
from civicpulse.plans.map_history import map_periods
from civicpulse.sources.seeds import parse_seed_lines
from pyspark.sql import functions as F


def seed(spark, *lines):
    return parse_seed_lines(spark.createDataFrame(list(enumerate(lines, 1)), "line_number long, line string"))


def test_values_are_read_as_typed(spark):
    rows = seed(spark, "effective_from, note ,boundary_version", '2024-01-01,"a, ""b"" c" , " late"', "", "2023-01-01,,early").collect()
    assert {tuple(r) for r in rows} == {("2024-01-01", 'a, "b" c', "late"), ("2023-01-01", None, "early")}


def test_a_map_is_in_force_until_the_next_one(spark):
    rows = map_periods(seed(spark, "boundary_version,effective_from", "b,2024-01-01", "a,2023-01-01")).collect()
    assert {tuple(r) for r in rows} == {("a", dt.date(2023, 1, 1), dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 1), None)}


@pytest.mark.parametrize("line", ["b,2024-02-30", "b,2024-1-1", "a,2024-01-01", "b,2023-01-01", ",2024-01-01", "b,"])
def test_wrong_entries_fail(spark, line):
    with pytest.raises(ValueError, match="list of maps"):
        map_periods(seed(spark, "boundary_version,effective_from", "a,2023-01-01", line))


def test_rows_join_the_version_of_their_time(spark):
    versions = spark.createDataFrame([(1, "x", None, dt.date(2023, 1, 1)), (1, "y", dt.date(2023, 1, 1), dt.date(2024, 1, 1)), (2, "z", dt.date(2023, 1, 1), None)],
                                     "ward int, name string, valid_from date, valid_to date")
    times = [(1, dt.date(2022, 12, 31)), (1, dt.date(2023, 1, 1)), (1, dt.date(2024, 1, 1)), (2, dt.date(2022, 1, 1)), (2, dt.date(2030, 1, 1)), (3, dt.date(2023, 1, 1))]
    joined = join_as_of(spark.createDataFrame(times, "ward int, day date"), versions, "ward", F.col("day"))
    assert {(r["ward"], r["day"], r["version"]["name"]) for r in joined.collect()} == {(*times[0], "x"), (*times[1], "y"), (*times[4], "z")}
