"""A parallel reader of the city's paged JSON request API.

The API serves request records for a creation-time range, ordered by
(created_date, sr_number), one page of `page_size` records at a time by
offset. This data source cuts the requested range into half-open time slices,
one Spark partition each, and pages through every slice on the executors, so
no record passes through the driver and no record is read twice. Server
errors (HTTP 500 and 503) are retried five times, ten seconds apart; any
other error fails at once.

Usage:
    spark.dataSource.register(RequestApiSource)
    df = (spark.read.format("city_requests_api")
          .option("url", "https://.../resource.json")
          .option("start", "2025-11-15T00:00:00").option("end", "2026-01-06T00:00:00")
          .option("slices", "16").option("page_size", "1000").load())
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from civicpulse.schema import RAW_BUSINESS_COLUMNS, RAW_RECORD_SCHEMA

RETRY_STATUSES = (500, 503)
ATTEMPTS = 5
RETRY_WAIT_SECONDS = 10.0
TS_FORMAT = "%Y-%m-%dT%H:%M:%S"


class ApiError(RuntimeError):
    def __init__(self, status: int, message: str = ""):
        super().__init__(f"HTTP {status} {message}".strip())
        self.status = status


def fetch_with_retry(fetch, *args, attempts: int = ATTEMPTS, wait: float = RETRY_WAIT_SECONDS, sleep=time.sleep):
    """Call fetch(*args); retry only on HTTP 500/503, `attempts` tries in all."""
    for attempt in range(1, attempts + 1):
        try:
            return fetch(*args)
        except ApiError as err:
            if err.status not in RETRY_STATUSES or attempt == attempts:
                raise
            sleep(wait)
    raise AssertionError("unreachable")


def parse_time(text: str | None) -> dt.datetime | None:
    """Creation time of an API record ('YYYY-MM-DDTHH:MM:SS[.fff]' or with a space)."""
    if not text:
        return None
    t = text.strip().replace(" ", "T")
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


class HttpPageFetcher:
    """Pages from an HTTP endpoint taking $where, $order, $limit and $offset."""

    def __init__(self, url: str, token: str | None = None, timeout: float = 60.0):
        self.url, self.token, self.timeout = url, token, timeout

    def __call__(self, start: dt.datetime, end: dt.datetime, limit: int, offset: int) -> list[dict]:
        where = f"created_date >= '{start.strftime(TS_FORMAT)}' AND created_date < '{end.strftime(TS_FORMAT)}'"
        query = urllib.parse.urlencode({"$where": where, "$order": "created_date,sr_number",
                                        "$limit": limit, "$offset": offset})
        req = urllib.request.Request(f"{self.url}?{query}")
        if self.token:
            req.add_header("X-App-Token", self.token)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            raise ApiError(err.code, str(err.reason)) from err


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _flag(v):
    if isinstance(v, bool):
        return v
    return {"true": True, "false": False}.get(v) if isinstance(v, str) else None


def record_to_row(rec: dict) -> tuple:
    """An API record as a tuple in the declared raw schema (text kept as sent)."""
    out = []
    for c in RAW_BUSINESS_COLUMNS:
        v = rec.get(c)
        if c in ("duplicate", "legacy_record"):
            out.append(_flag(v))
        elif c == "location":
            out.append((_text(v.get("latitude")), _text(v.get("longitude")), _text(v.get("human_address")))
                       if isinstance(v, dict) else None)
        else:
            out.append(_text(v))
    return tuple(out)


@dataclass
class TimeSlice(InputPartition):
    start: dt.datetime
    end: dt.datetime


def time_slices(start: dt.datetime, end: dt.datetime, n: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """`n` half-open slices covering [start, end) with no gap or overlap."""
    n = max(1, n)
    span = (end - start) / n
    bounds = [start + span * i for i in range(n)] + [end]
    return [(bounds[i], bounds[i + 1]) for i in range(n) if bounds[i] < bounds[i + 1]]


class RequestApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.start = parse_time(options["start"])
        # An open end is fixed once, here, when the partitions are planned.
        self.end = parse_time(options.get("end")) or dt.datetime.now().replace(microsecond=0)
        self.slices = int(options.get("slices", "8"))
        self.page_size = int(options.get("page_size", "1000"))
        self.max_pages = int(options["max_pages"]) if options.get("max_pages") else None
        self.wait = float(options.get("retry_wait_seconds", RETRY_WAIT_SECONDS))

    def _fetcher(self):
        return HttpPageFetcher(self.options["url"], self.options.get("token"))

    def partitions(self):
        # A global page cap can only be honoured by a single ordered slice.
        n = 1 if self.max_pages else self.slices
        return [TimeSlice(s, e) for s, e in time_slices(self.start, self.end, n)]

    def read(self, partition: TimeSlice):
        fetch = self._fetcher()
        offset, pages = 0, 0
        while self.max_pages is None or pages < self.max_pages:
            page = fetch_with_retry(fetch, partition.start, partition.end, self.page_size, offset, wait=self.wait)
            pages += 1
            for rec in page:
                yield record_to_row(rec)
            if len(page) < self.page_size:
                break
            offset += self.page_size


class RequestApiSource(DataSource):
    """Spark data source 'city_requests_api' (see the module docstring)."""

    @classmethod
    def name(cls) -> str:
        return "city_requests_api"

    def schema(self):
        return RAW_RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RequestApiReader(self.options)
