"""Jobs run again in one warehouse, files that arrive in parts, and exact arithmetic."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from civicpulse.functions import percent_of, safe_int, safe_timestamp
from civicpulse.operators.dimension import change_dates
from civicpulse.plans import  redistricting, volumes
from civicpulse.session import read_parquet
from civicpulse.streaming.raw_stream import LANDED_SCHEMA, current_raw, start_raw_stream
from tests.builders import polygon_json, request, square, write_folder


def test_percentages_round_by_the_exact_double(spark):
    pairs = [(a, b) for b in (7, 800, 20_000) for a in range(-50, b, max(1, b // 3000))]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", percent_of("a", "b").alias("p")).collect()
    for a, b, p in got:
        assert p == float(Decimal(100.0 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)), (a, b)


def test_text_with_a_final_newline_is_no_value(spark):
    row = spark.createDataFrame([("12\n", "2025-01-01\n")], "n string, t string").select(safe_int("n"), safe_timestamp("t")).first()
    assert tuple(row) == (None, None)


def test_a_file_that_arrives_in_parts_is_stored_whole(spark, small_dir, tmp_path):
    rows = read_parquet(spark, small_dir, "request_versions").select(*LANDED_SCHEMA.names)
    name = rows.groupBy("landed_file").count().orderBy(F.desc("count")).first()["landed_file"]
    whole = rows.where(F.col("landed_file") == name)
    for part in range(3):
        (whole.where(F.pmod(F.xxhash64(*LANDED_SCHEMA.names[:5]), F.lit(3)) == part)
         .write.mode("append").partitionBy("landed_file").parquet(str(tmp_path / "landing")))
        start_raw_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")).awaitTermination()
    assert current_raw(spark, str(tmp_path / "state")).count() == whole.count()


def test_every_map_is_loaded_and_every_change_row_counts(spark):
    shape = polygon_json(square(-88.0, 41.0, -87.0, 42.0))
    data = write_folder(spark, [request(sr_number="A")], shapes=[("current", "1", shape), ("old", "1", shape), ("next/1", "2", shape)],
                        changes=[("current", "2023-05-15", None)] * 1001)
    assert redistricting.boundary_load(spark, data).count() == 3
    assert len(change_dates(read_parquet(spark, data, "map_changes"))) == 1001


def test_distinct_address_estimates_are_within_five_percent(spark, medium_dir):
    from civicpulse.sources.tables import fact_table
    exact = {(r[0], r[1]): r[2] for r in fact_table(spark, medium_dir, ["ward", "created_date", "street_address"])
             .where("ward is not null and created_date is not null").groupBy("ward", F.year("created_date"))
             .agg(F.countDistinct("street_address")).collect()}
    for r in volumes.approx_distinct_addresses(spark, medium_dir).collect():
        true = exact[(r["ward"], r["request_year"])]
        assert abs(r["distinct_addresses"] - true) <= 0.05 * true
