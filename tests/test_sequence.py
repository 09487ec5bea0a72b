"""The bucketed previous-event operator equals a plain sort within each group."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from civicpulse.operators.sequence import previous_in_group


def expected_pairs(rows):
    groups = {}
    for g, ts in rows:
        groups.setdefault(g, []).append(ts)
    out = Counter()
    for g, times in groups.items():
        ordered = sorted(times, key=lambda t: (t is None, t or dt.datetime.min))
        prev = None
        for i, t in enumerate(ordered):
            out[(g, t, prev if i else None)] += 1
            prev = t
    return out


def test_matches_plain_sort_with_ties_nulls_and_gaps(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for g in ["hot", "a", "b", None]:
        n = 400 if g == "hot" else 30
        for _ in range(n):
            r = rng.random()
            if r < 0.05:
                ts = None
            elif r < 0.15:
                ts = base + dt.timedelta(days=3)  # many equal times
            else:
                ts = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 40))
            rows.append((g, ts))
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz")
    got = previous_in_group(df, ["g"], "ts", "prev").collect()
    assert Counter((r["g"], r["ts"], r["prev"]) for r in got) == expected_pairs(rows)


def test_a_crowded_hour_is_spread_over_tasks(spark):
    hour = dt.datetime(2024, 1, 1, 9)
    n = 100_000
    time = F.when(F.col("id") % 3 > 0, F.lit(hour) + F.make_dt_interval(secs=F.col("id") % 1000))  # a third has no time
    rows = spark.range(n).select(F.lit("one address").alias("g"), time.cast("timestamp_ntz").alias("ts"), F.col("id").cast("string").alias("sr"))
    got = previous_in_group(rows, ["g"], "ts", "prev", tiebreak=["sr"])
    held = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == n and max(held) < n / 2
    ordered = sorted(((r["ts"], r["sr"], r["prev"]) for r in got.collect()), key=lambda r: (r[0] is None, r[0] or hour, r[1]))
    assert [r[2] for r in ordered] == [None, *(r[0] for r in ordered[:-1])]
