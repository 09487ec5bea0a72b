"""Analyses on small hand-built inputs with hand-computed answers."""

import datetime as dt

import pytest

from civicpulse.plans import quality, repeats, resolution, volumes
from civicpulse.plans.pipeline import fact_full_build
from tests.builders import request, write_folder

POTHOLE = "Pothole in Street Complaint"


def ts(*a):
    return dt.datetime(*a).isoformat(timespec="milliseconds")


def test_median_lag_skips_missing_years(spark):
    rows = [
        request(sr_number="A1", sr_type=POTHOLE, community_area="7", created_date=ts(2022, 3, 1, 10),
                closed_date=ts(2022, 3, 2, 9), last_modified_date=ts(2022, 3, 2, 9)),
        request(sr_number="A2", sr_type=POTHOLE, community_area="7", created_date=ts(2022, 4, 1, 23, 59),
                closed_date=ts(2022, 4, 3, 0, 1), last_modified_date=ts(2022, 4, 3, 0, 1)),
        request(sr_number="A3", sr_type=POTHOLE, community_area="7", created_date=ts(2024, 5, 1, 8),
                closed_date=ts(2024, 5, 2, 1), last_modified_date=ts(2024, 5, 2, 1)),
        # open request and one outside the types: ignored
        request(sr_number="A4", sr_type=POTHOLE, community_area="7", created_date=ts(2023, 5, 1, 8)),
        request(sr_number="A5", sr_type="pothole in street complaint", community_area="7",
                created_date=ts(2023, 5, 1, 8), closed_date=ts(2023, 5, 9, 8)),
    ]
    d = write_folder(spark, rows)
    got = {r["request_year"]: r for r in resolution.slowest_resolution_areas(spark, d).collect()}
    assert set(got) == {2022, 2024}
    assert (got[2022]["median_resolution_days"], got[2022]["previous_year_median"],
            got[2022]["year_over_year_change"]) == (1.5, None, "No previous year")
    assert (got[2024]["median_resolution_days"], got[2024]["previous_year_median"],
            got[2024]["year_over_year_change"]) == (1.0, 1.5, "Improved")


def test_top_five_cut_after_lag(spark):
    rows = []
    for area in range(1, 8):
        days = area  # area 7 is slowest
        rows.append(request(sr_number=f"S{area}", sr_type=POTHOLE, community_area=str(area),
                            created_date=ts(2023, 1, 1), closed_date=ts(2023, 1, 1 + days)))
    d = write_folder(spark, rows)
    got = resolution.slowest_resolution_areas(spark, d).collect()
    assert [r["community_area"] for r in got] == [7, 6, 5, 4, 3]


def test_repeat_flags_chain_within_three_calendar_days(spark):
    times = [(2024, 1, 1, 0, 0), (2024, 1, 4, 23, 59), (2024, 1, 7, 12, 0), (2024, 1, 11, 0, 0)]
    rows = [request(sr_number=f"R{i}", sr_type="Tree Trim", street_address="1 MAIN ST",
                    created_date=ts(*t), duplicate=(i == 0)) for i, t in enumerate(times)]
    rows.append(request(sr_number="R9", sr_type="Tree Trim", street_address="1 MAIN ST"))  # no creation time
    rows.append(request(sr_number="N1", sr_type="Aircraft Noise Complaint", street_address="1 MAIN ST",
                        created_date=ts(2024, 1, 1)))
    d = write_folder(spark, rows)
    flags = {r["sr_number"]: r["possible_duplicate"] for r in repeats.repeat_flags_per_request(spark, d).collect()}
    assert flags == {"R0": 0, "R1": 1, "R2": 1, "R3": 0, "R9": 0}
    out = repeats.repeat_complaints_by_type(spark, d, min_requests=1).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["total_requests"], r["short_window_repeat_requests"], r["short_window_repeat_ratio_percent"],
            r["official_duplicate_requests"], r["official_duplicate_ratio_percent"]) == (5, 2, 40.0, 1, 20.0)


def test_min_support_threshold(spark):
    rows = [request(sr_number=f"A{i}", sr_type="A", street_address=f"{i} X ST", created_date=ts(2024, 1, 1))
            for i in range(999)]
    rows += [request(sr_number=f"B{i}", sr_type="B", street_address=f"{i} X ST", created_date=ts(2024, 1, 1))
             for i in range(1000)]
    d = write_folder(spark, rows)
    assert [r["sr_type"] for r in repeats.repeat_complaints_by_type(spark, d).collect()] == ["B"]


def test_ward_version_split_at_change_date(spark):
    rows = [
        request(sr_number="W1", ward="7", created_date="2023-05-14T23:59:59.000"),
        request(sr_number="W2", ward="7", created_date="2023-05-15 00:00:00"),
        request(sr_number="W3", ward="7"),
        request(sr_number="W4", created_date="2023-06-01T00:00:00.000"),
    ]
    d = write_folder(spark, rows)
    fact = {r["sr_number"]: r for r in fact_full_build(spark, d).collect()}
    assert fact["W1"]["ward_version_key"] == "7-old" and fact["W1"]["boundary_version"] == "old"
    assert fact["W2"]["ward_version_key"] == "7-current"
    assert fact["W3"]["ward_version_key"] is None and fact["W4"]["ward_version_key"] is None
    missing = [r["sr_number"] for r in quality.check_ward_version_missing(spark, d).collect()]
    assert missing == ["W3"]


def test_latest_version_wins_and_null_keys_form_one_group(spark):
    rows = [
        request(sr_number="K1", status="open", last_modified_date="2024-01-01T00:00:00.000"),
        request(sr_number=" K1 ", status="COMPLETED", last_modified_date="2024-01-03T00:00:00.000"),
        request(sr_number="K1", status="open", last_modified_date=None),
        request(sr_number=None, status="Open", last_modified_date="2024-01-01T00:00:00.000"),
        request(sr_number=None, status="Canceled", last_modified_date="2024-01-02T00:00:00.000"),
    ]
    d = write_folder(spark, rows)
    fact = fact_full_build(spark, d).collect()
    assert sorted((r["sr_number"] or "", r["status"]) for r in fact) == [("", "Canceled"), ("K1", "Completed")]


def test_row_checks_edges(spark):
    rows = [
        request(sr_number="D1", created_date=ts(2024, 1, 1, 10), closed_date=ts(2024, 1, 1, 10)),
        request(sr_number="D2", created_date=ts(2024, 1, 1, 10), closed_date=ts(2024, 1, 1, 9, 59, 59)),
        request(sr_number="G1", latitude="41.64", longitude="-87.95"),
        request(sr_number="G2", latitude="41.63", longitude="-87.7"),
        request(sr_number="G3", latitude="0"),
    ]
    d = write_folder(spark, rows)
    assert [r["sr_number"] for r in quality.check_closed_before_created(spark, d).collect()] == ["D2"]
    assert [r["sr_number"] for r in quality.check_outside_city_box(spark, d).collect()] == ["G2"]
    report = {r["check_name"]: r for r in quality.quality_report(spark, d).collect()}
    assert len(report) == 7
    assert report["closed_date_after_created_date"]["failures"] == 1
    assert report["closed_date_after_created_date"]["status"] == "fail"
    assert report["not_null_community_area"]["status"] == "warn"
    assert report["not_null_sr_number"]["status"] == "pass"


def test_repeated_current_rows_repeat_dimension_keys(spark):
    rows = [request(sr_number="X1", ward="3", created_date=ts(2024, 1, 1))]
    d = write_folder(spark, rows, changes=[("current", "2023-05-15", None), ("current", "2023-06-01", "again"),
                                           ("proposed", "2027-01-01", None)])
    dup = {r["ward_version_key"]: r["n_records"] for r in quality.check_dimension_key_unique(spark, d).collect()}
    assert dup == {"3-old": 2, "3-current": 2}
    assert len(fact_full_build(spark, d).collect()) == 2
    none = write_folder(spark, rows, changes=[("proposed", "2027-01-01", None)])
    assert quality.check_dimension_key_unique(spark, none).count() == 0
    assert fact_full_build(spark, none).first()["ward_version_key"] is None


def test_invalid_change_date_fails(spark):
    d = write_folder(spark, [request(sr_number="X1", ward="3")], changes=[("current", "2023-02-30", None)])
    with pytest.raises(Exception):
        fact_full_build(spark, d).collect()


def test_volume_reports_group_nulls(spark):
    rows = [
        request(sr_number="V1", sr_type=None, status="open", created_date=ts(2024, 2, 3)),
        request(sr_number="V2", sr_type="T", status="Cancelled", created_date=ts(2024, 2, 3)),
        request(sr_number="V3", sr_type="T", status="Open", created_date=ts(2023, 2, 3), closed_date=ts(2023, 3, 3)),
    ]
    d = write_folder(spark, rows)
    vol = {(r["request_year"], r["sr_type"]): r for r in volumes.yearly_type_volume(spark, d).collect()}
    assert vol[(2024, None)]["open_requests"] == 1
    assert vol[(2024, "T")]["other_status_requests"] == 1
    backlog = {r["sr_type"]: r for r in volumes.open_backlog(spark, d).collect()}
    assert backlog["T"]["with_close_date"] == 1 and backlog[None]["open_requests"] == 1
    as_of = dt.datetime(2024, 3, 1)
    stale = {r["sr_number"]: r["age_days"] for r in volumes.stale_open(spark, d, as_of=as_of).collect()}
    assert stale == {"V3": 392}
    stale = {r["sr_number"]: r["age_days"] for r in volumes.stale_open(spark, d, as_of=as_of, days=26).collect()}
    assert stale == {"V1": 27, "V3": 392}
