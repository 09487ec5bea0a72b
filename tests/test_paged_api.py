"""The paged API source: retry rules, paging and slicing."""

import datetime as dt

import pytest

from civicpulse.sources.paged_api import (
    ApiError, RequestApiReader, TimeSlice, fetch_with_retry, record_to_row, time_slices,
)


class Flaky:
    def __init__(self, statuses):
        self.statuses, self.calls = list(statuses), 0

    def __call__(self, *args):
        self.calls += 1
        if self.statuses:
            raise ApiError(self.statuses.pop(0))
        return ["ok"]


def test_four_server_errors_then_success():
    f = Flaky([503, 500, 503, 503])
    assert fetch_with_retry(f, sleep=lambda s: None) == ["ok"] and f.calls == 5


def test_five_server_errors_fail():
    f = Flaky([503] * 5)
    with pytest.raises(ApiError):
        fetch_with_retry(f, sleep=lambda s: None)
    assert f.calls == 5


def test_other_errors_are_not_retried():
    f = Flaky([429])
    with pytest.raises(ApiError):
        fetch_with_retry(f, sleep=lambda s: None)
    assert f.calls == 1


def test_six_rows_in_pages_of_three_take_three_fetches():
    start = dt.datetime(2024, 1, 1)
    # Records made up for the test.
    recs = [{"sr_number": f"SR{i}", "created_date": f"2024-01-01T0{i}:00:00.000"} for i in range(6)]
    calls = []

    def fetch(s, e, limit, offset):
        calls.append(offset)
        return recs[offset:offset + limit]

    reader = RequestApiReader({"start": start.isoformat(), "end": "2024-01-02T00:00:00", "page_size": "3"})
    reader._fetcher = lambda: fetch
    rows = list(reader.read(TimeSlice(start, dt.datetime(2024, 1, 2))))
    assert len(rows) == 6 and calls == [0, 3, 6]


def test_slices_are_half_open_and_cover_the_range():
    s, e = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    parts = time_slices(s, e, 7)
    assert parts[0][0] == s and parts[-1][1] == e
    assert all(a[1] == b[0] for a, b in zip(parts, parts[1:]))


def test_record_keeps_text_as_sent():
    row = record_to_row({"sr_number": 12, "duplicate": True, "location": {"latitude": "41.9"}, "x": 1})
    assert row[0] == "12" and row[18] is True and row[-1] == ("41.9", None, None)


def test_any_slicing_reads_every_record_once():
    # Records made up for the test.
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=37 * i) for i in range(60)]
    recs = [{"sr_number": f"SR{i}", "created_date": t.isoformat()} for i, t in enumerate(times)]

    def fetch(start, end, limit, offset):
        return [r for r, t in zip(recs, times) if start <= t < end][offset:offset + limit]

    for slices, page_size in [("1", "50"), ("5", "7")]:
        reader = RequestApiReader({"start": "2024-01-01T00:00:00", "end": "2024-01-04T00:00:00",
                                   "slices": slices, "page_size": page_size})
        reader._fetcher = lambda: fetch
        rows = [row[0] for part in reader.partitions() for row in reader.read(part)]
        assert rows == [r["sr_number"] for r in recs]
