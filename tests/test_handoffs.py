"""Department hand-offs and version counts on hand-built versions."""

from civicpulse.plans.pipeline import department_handoffs, version_counts
from tests.builders import request, write_folder


def test_handoffs_first_and_newest_department(spark):
    rows = [
        request(sr_number="H1", owner_department="Streets", last_modified_date="2024-01-01T00:00:00.000"),
        request(sr_number="H1", owner_department=" Water ", last_modified_date="2024-01-03T00:00:00.000"),
        request(sr_number="H1", owner_department=None, last_modified_date="2024-01-04T00:00:00.000"),
        # Equal times: the lower name counts as first, the higher as newest.
        request(sr_number="H2", owner_department="B", last_modified_date="2024-01-01T00:00:00.000"),
        request(sr_number="H2", owner_department="A", last_modified_date="2024-01-01T00:00:00.000"),
        request(sr_number="H3", owner_department="Same", last_modified_date="2024-01-01T00:00:00.000"),
        request(sr_number="H3", owner_department="Same", last_modified_date="2024-01-02T00:00:00.000"),
        request(sr_number=None, owner_department="X", last_modified_date="2024-01-01T00:00:00.000"),
        request(sr_number=None, owner_department="Y", last_modified_date="2024-01-02T00:00:00.000"),
    ]
    d = write_folder(spark, rows)
    got = {r["sr_number"]: r for r in department_handoffs(spark, d).collect()}
    assert set(got) == {"H1", "H2"}
    assert (got["H1"]["departments"], got["H1"]["first_department"], got["H1"]["last_department"],
            got["H1"]["versions"]) == (2, "Streets", "Water", 3)
    assert (got["H2"]["first_department"], got["H2"]["last_department"], got["H2"]["versions"]) == ("A", "B", 1)


def test_version_counts_of_requests_landed_once_and_more_often(spark):
    time = "2024-01-0{}T00:00:00.000".format
    rows = [
        request(sr_number="V1", status="Open", last_modified_date=time(1)),
        request(sr_number="V2", status=None, last_modified_date="never"),
        request(sr_number=" V3", status="Open", last_modified_date=time(1)),
        request(sr_number="V3", status="Completed", last_modified_date=time(2)),
        request(sr_number="V3", status="Completed", last_modified_date=time(2)),
        request(sr_number=None, status="Open", last_modified_date=time(1)),
    ]
    counts = version_counts(spark, write_folder(spark, rows)).select("sr_number", "landed_rows", "versions", "statuses").collect()
    assert sorted(map(tuple, counts)) == [("V1", 1, 1, 1), ("V2", 1, 0, 0), ("V3", 3, 2, 2)]
