"""The in-place ward version rule equals the interval join against a stored dimension."""

import datetime as dt
from collections import Counter

from civicpulse.operators.dimension import build_dimension, change_dates, distinct_wards
from civicpulse.operators.fact import attach_ward_version, latest_per_key, validity_join
from civicpulse.plans import quality
from civicpulse.session import read_parquet
from civicpulse.sources.seeds import read_change_seed
from civicpulse.sources.tables import current_change_dates, fact_table, staged_versions
from tests.builders import request, write_folder
from tests.sqlcheck import assert_same_rows


def test_validity_join_matches_version_rule(spark, small_dir):
    staged = staged_versions(spark, small_dir)
    dates = current_change_dates(spark, small_dir)
    latest = latest_per_key(staged)
    dim = build_dimension(distinct_wards(staged), dates)
    cols = ["sr_number", "ward", "created_date", "ward_version_key", "boundary_version"]
    joined = Counter(tuple(r) for r in validity_join(latest, dim).select(*cols).collect())
    rule = Counter(tuple(r) for r in attach_ward_version(latest, dates).select(*cols).collect())
    assert joined == rule


def test_change_seed_from_csv(spark, tmp_path, small_dir):
    path = tmp_path / "ward_boundary_changes.csv"
    path.write_text("boundary_version,effective_from,note\ncurrent,2023-05-15,\n")
    seed = read_change_seed(spark, str(path))
    assert change_dates(seed) == [dt.date(2023, 5, 15)]
    assert read_parquet(spark, small_dir, "map_changes").count() >= 1


def test_reports_count_the_rows_of_the_full_build(spark):
    time = "2024-01-01T00:00:00.000"
    rows = [request(sr_number="A", ward="1", created_date=time, last_modified_date=time), request(sr_number="B", last_modified_date=time)]
    data = write_folder(spark, rows, changes=[("current", "2023-05-15", None), ("current", "2023-05-15", "typed twice")])
    full = Counter(r["sr_number"] for r in fact_table(spark, data).collect())
    assert full == {"A": 2, "B": 1}
    assert Counter(r["sr_number"] for r in fact_table(spark, data, ["sr_number"]).collect()) == full
    assert_same_rows(quality.check_repeated_request_key(spark, data), data, quality.CHECK_REPEATED_REQUEST_KEY_SQL)
