"""Stored ranges give the same pages as a sort of all rows, and a page reads few of them."""

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.operators.ordered_pages import OrderedPages

START = dt.datetime(2024, 1, 1)


def test_pages_equal_slices_of_the_sorted_rows(spark):
    # Every tenth row has no time, and seven rows share each time.
    time = F.when(F.col("id") % 10 > 0, F.lit(START) + F.make_dt_interval(mins=(F.col("id") * 37 % 1000 / 7).cast("int")))
    rows = spark.range(1000).select(time.cast("timestamp_ntz").alias("at"), F.col("id").alias("n"))
    pages = OrderedPages(rows, "at", [F.col("at").asc(), F.col("n").asc()], ranges=16)
    whole = sorted((r["at"], r["n"]) for r in rows.collect() if r["at"])
    for first, last in ((0, None), (31, None), (31, 90), (500, None)):
        start, end = START + dt.timedelta(minutes=first), last and START + dt.timedelta(minutes=last)
        inside = [r for r in whole if r[0] >= start and (end is None or r[0] < end)]
        for offset in (0, 150, 10_000):
            got = [tuple(r) for r in pages.page(start, end, offset, 60).collect()]
            assert got == inside[offset:offset + 60]
    read = pages.page(START, None, 800, 20).select(F.input_file_name().alias("f"))
    assert read.distinct().count() <= 2
