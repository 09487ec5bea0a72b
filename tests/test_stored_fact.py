"""Reports read a stored fact table when the session names one."""

from collections import Counter

from civicpulse.plans import pipeline, resolution, volumes
from civicpulse.sources.tables import STORED_FACT_CONF
from tests.builders import request, write_folder


def test_reports_from_stored_fact_equal_rebuilt(spark, small_dir, tmp_path):
    rebuilt = {
        "yearly": Counter(tuple(r) for r in volumes.yearly_type_volume(spark, small_dir).collect()),
        "medians": Counter(tuple(r) for r in resolution.resolution_median_all_groups(spark, small_dir).collect()),
    }
    pipeline.fact_full_build(spark, small_dir, warehouse=str(tmp_path))
    spark.conf.set(STORED_FACT_CONF, str(tmp_path / "fct_service_requests"))
    try:
        stored = {
            "yearly": Counter(tuple(r) for r in volumes.yearly_type_volume(spark, small_dir).collect()),
            "medians": Counter(tuple(r) for r in resolution.resolution_median_all_groups(spark, small_dir).collect()),
        }
        plan = volumes.yearly_type_volume(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        years = resolution.slowest_resolution_areas(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(STORED_FACT_CONF)
    assert stored == rebuilt
    assert "Window" not in plan
    filters = years.split("PartitionFilters: [")[1].split("]")[0]
    assert "202201" in filters and "202512" in filters


def test_full_build_keeps_requests_without_number_or_creation_time(spark, tmp_path):
    created = {"created_date": "2024-01-05T08:00:00.000"}
    rows = [request(sr_number="A", status="Open", last_modified_date="2024-01-05T08:00:00.000", **created),
            request(sr_number="A", status="Completed", last_modified_date="2024-01-06T08:00:00.000", **created),
            request(status="Open", **created), request(sr_number="B", status="Open"), request(sr_number="B", status="Open")]
    fact = pipeline.fact_full_build(spark, write_folder(spark, rows), warehouse=str(tmp_path))
    assert Counter((r["sr_number"], r["status"]) for r in fact.collect()) == {("A", "Completed"): 1, (None, "Open"): 1, ("B", "Open"): 1}
    assert {p.name for p in (tmp_path / "fct_service_requests").glob("created_ym=*")} == {"created_ym=202401", "created_ym=none"}


def test_full_build_samples_no_rows_for_its_layout(spark, monkeypatch):
    written = []
    monkeypatch.setattr(pipeline, "replace_table", lambda df, *_: written.append(df) or df)
    pipeline.fact_full_build(spark, write_folder(spark, [request(sr_number="A")]))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    # Range partitioning runs everything below it once more to find its bounds.
    assert "rangepartitioning" not in plan and "REBALANCE_PARTITIONS_BY_COL" in plan
