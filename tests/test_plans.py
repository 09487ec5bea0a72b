"""Physical plans: pruned scans, pre-shuffle limits, no Python in row paths."""

import pytest

from civicpulse.plans import pipeline, quality, redistricting, repeats, resolution, volumes
from civicpulse.sources.tables import fact_table
from tests.builders import request, write_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,columns", [
    (resolution.slowest_resolution_areas, {"community_area", "sr_type", "created_date", "closed_date"}),
    (volumes.yearly_type_volume, {"created_date", "sr_type", "status"}),
    (quality.check_outside_city_box, {"latitude", "longitude"}),
])
def test_scan_reads_only_needed_columns(spark, small_dir, job, columns):
    df = job(spark, small_dir)
    read = plan_of(df)
    assert "FileScan parquet" in read
    for unused in ("street_name", "police_beat", "x_coordinate", "electricity_grid"):
        assert unused not in read
    for c in columns:
        assert c in read


def test_newest_version_is_limited_before_the_shuffle(spark, small_dir):
    text = resolution.resolution_median_all_groups(spark, small_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [
    resolution.slowest_resolution_areas, repeats.repeat_complaints_by_type, volumes.approx_top_addresses,
    redistricting.redistricting_volume_shift, quality.quality_report,
])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_top_addresses_limits_each_year_before_the_shuffle(spark, small_dir):
    text = volumes.approx_top_addresses(spark, small_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert "WindowGroupLimit" in text


def test_repeat_detection_splits_groups_by_bucket(spark, small_dir):
    text = repeats.repeat_flags_per_request(spark, small_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    window_lines = [ln for ln in text.split("\n") if "Window [lag(" in ln]
    assert window_lines and all("_bucket" in ln for ln in window_lines)


@pytest.mark.parametrize("job, costly", [(pipeline.version_counts, "Aggregate"), (fact_table, "Window")])
def test_requests_landed_once_are_neither_grouped_nor_sorted(spark, job, costly):
    rows = [request(sr_number="A", last_modified_date="2024-01-01T00:00:00.000"),
            request(sr_number=" B", last_modified_date="2024-01-01T00:00:00.000"),
            request(sr_number="B", last_modified_date="2024-01-02T00:00:00.000")]
    result = job(spark, write_folder(spark, rows))
    plan = result._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    once, others = (plan.children().apply(i).toString() for i in range(2))
    assert costly not in once and costly in others
    assert sorted(r["sr_number"] for r in result.collect()) == ["A", "B"]
