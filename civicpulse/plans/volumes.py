"""Volume and backlog reports over the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions import calendar_days, local_time, year_of
from civicpulse.operators.sequence import top_k_per_group
from civicpulse.plans.fact_sql import fact_sql
from civicpulse.session import materialize
from civicpulse.sources.tables import fact_table

_YEARLY_COLUMNS = ["created_date", "sr_type", "status"]
_BACKLOG_COLUMNS = ["status", "sr_type", "created_date", "closed_date"]
_FLOW_COLUMNS = ["sr_type", "created_date", "closed_date"]
_STALE_COLUMNS = ["sr_number", "sr_type", "owner_department", "created_date", "status"]
_MONTHLY_COLUMNS = ["created_date", "ward_version_key", "closed_date"]


def yearly_type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per creation year and type, split by canonical status."""
    fact = fact_table(spark, data_dir, _YEARLY_COLUMNS).where(F.col("created_date").isNotNull())
    status = F.col("status")
    return fact.groupBy(year_of("created_date").alias("request_year"), "sr_type").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(status == "Open").alias("open_requests"),
        F.count_if(status == "Completed").alias("completed_requests"),
        F.count_if(status == "Canceled").alias("canceled_requests"),
        F.count_if(status.isNull() | ~status.isin("Open", "Completed", "Canceled")).alias("other_status_requests"),
    )


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests per type, the oldest creation time, and how many open
    requests nonetheless carry a close date."""
    fact = fact_table(spark, data_dir, _BACKLOG_COLUMNS).where(F.col("status") == "Open")
    return fact.groupBy("sr_type").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.min("created_date").alias("oldest_created"),
        F.count("closed_date").alias("with_close_date"),
    )


def backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and calendar month: requests opened, closed, and still open at
    the month's end, from the type's first month to the last of all types.

    A request is open from its creation until its close date, whatever its
    status; one closed before it was created is never open.
    """
    fact = fact_table(spark, data_dir, _FLOW_COLUMNS).where(
        F.col("created_date").isNotNull() & F.col("sr_type").isNotNull())
    groups = materialize(fact.groupBy(
        "sr_type", F.trunc("created_date", "month").alias("opened"), F.trunc("closed_date", "month").alias("closed")
    ).agg(F.count(F.lit(1)).alias("n")), "monthly_flow")
    zero, n = F.lit(0).cast("bigint"), F.col("n")
    event = lambda month, opened, closed, change: F.struct(
        month.alias("month"), opened.alias("opened"), closed.alias("closed"), change.alias("change"))
    events = groups.select("sr_type", F.explode(F.array(
        event(F.col("opened"), n, zero, n),
        event(F.col("closed"), zero, n, zero),
        event(F.when(F.col("closed").isNotNull(), F.greatest("opened", "closed")), zero, zero, -n),
    )).alias("e")).select("sr_type", "e.*").groupBy("sr_type", "month").agg(
        *[F.sum(c).alias(c) for c in ("opened", "closed", "change")])
    last_month = groups.agg(F.max("opened")).first()[0]
    months = groups.groupBy("sr_type").agg(F.min("opened").alias("first")).select("sr_type", F.explode(F.sequence(
        "first", F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("sr_type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(events, ["sr_type", "month"], "left").select(
        "sr_type", "month", F.coalesce("opened", zero).alias("opened_requests"),
        F.coalesce("closed", zero).alias("closed_requests"),
        F.sum(F.coalesce("change", zero)).over(so_far).alias("open_at_end"))


def stale_open(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 6),
               days: int = 30) -> DataFrame:
    """Requests still open more than `days` calendar days after creation, as of `as_of`."""
    fact = fact_table(spark, data_dir, _STALE_COLUMNS)
    age = calendar_days("created_date", local_time(as_of))
    return (fact.where((F.col("status") == "Open") & F.col("created_date").isNotNull())
            .select("sr_number", "sr_type", "owner_department", "created_date", age.alias("age_days"))
            .where(F.col("age_days") > days))


def monthly_ward_version_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and closed requests per creation month and ward version."""
    fact = fact_table(spark, data_dir, _MONTHLY_COLUMNS).where(
        F.col("created_date").isNotNull())
    month = F.trunc(F.to_date("created_date"), "month").alias("created_month")
    return fact.groupBy(month, "ward_version_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("closed_date").alias("closed_requests"),
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str, lg_size: int = 14) -> DataFrame:
    """Estimated number of distinct addresses per recorded ward and year.

    HyperLogLog sketches of 2**lg_size registers merge map-side, so no address
    list is shuffled; they are exact for small groups and stay well within 5% of
    the truth for large ones. The estimate is capped by the exact row count, which it can never exceed.
    """
    fact = fact_table(spark, data_dir, ["ward", "created_date", "street_address"]).where(
        F.col("ward").isNotNull() & F.col("created_date").isNotNull() & F.col("street_address").isNotNull())
    agg = fact.groupBy("ward", year_of("created_date").alias("request_year")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("street_address", lg_size)).alias("_est"),
    )
    return agg.select("ward", "request_year", "requests",
                      F.least(F.col("_est"), F.col("requests")).cast("bigint").alias("distinct_addresses"))


def approx_top_addresses(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per creation year, the k addresses raising the most requests.

    Counts per (year, address) are combined map-side before the shuffle, so a
    hot address costs one partial row per task; the counts are exact, which
    meets any error allowance. The top k per year is then taken with a
    per-year limit that Spark also applies before its shuffle.
    """
    fact = fact_table(spark, data_dir, _TOP_COLUMNS).where(
        F.col("street_address").isNotNull() & F.col("created_date").isNotNull())
    counts = fact.groupBy(year_of("created_date").alias("request_year"), "street_address").agg(
        F.count(F.lit(1)).alias("est_requests"))
    top = top_k_per_group(counts, ["request_year"], [F.col("est_requests").desc(), F.col("street_address")], k, "rank")
    return top.select("request_year", F.col("rank").cast("int").alias("rank"), "street_address", "est_requests")


# --- The same reports in plain SQL over request_versions and map_changes. ---

YEARLY_TYPE_VOLUME_SQL = f"""{fact_sql(_YEARLY_COLUMNS)}
SELECT CAST(year(created_date) AS BIGINT) AS request_year, sr_type, count(*) AS total_requests,
       count(*) FILTER (WHERE status = 'Open') AS open_requests,
       count(*) FILTER (WHERE status = 'Completed') AS completed_requests,
       count(*) FILTER (WHERE status = 'Canceled') AS canceled_requests,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Open', 'Completed', 'Canceled')) AS other_status_requests
FROM fact WHERE created_date IS NOT NULL GROUP BY ALL"""

OPEN_BACKLOG_SQL = f"""{fact_sql(_BACKLOG_COLUMNS)}
SELECT sr_type, count(*) AS open_requests, min(created_date) AS oldest_created,
       count(closed_date) AS with_close_date
FROM fact WHERE status = 'Open' GROUP BY ALL"""

STALE_OPEN_SQL = f"""{fact_sql(_STALE_COLUMNS)}
SELECT * FROM (
  SELECT sr_number, sr_type, owner_department, created_date,
         CAST(date_diff('day', CAST(created_date AS DATE), DATE '2026-01-06') AS INTEGER) AS age_days
  FROM fact WHERE status = 'Open' AND created_date IS NOT NULL
) WHERE age_days > 30"""

MONTHLY_WARD_VERSION_VOLUME_SQL = f"""{fact_sql(_MONTHLY_COLUMNS)}
SELECT CAST(date_trunc('month', created_date) AS DATE) AS created_month, ward_version_key,
       count(*) AS requests, count(closed_date) AS closed_requests
FROM fact WHERE created_date IS NOT NULL GROUP BY ALL"""

_TOP_COLUMNS = ["street_address", "created_date"]

APPROX_TOP_ADDRESSES_SQL = f"""{fact_sql(_TOP_COLUMNS)},
counts AS (
  SELECT CAST(year(created_date) AS BIGINT) AS request_year, street_address, count(*) AS est_requests
  FROM fact WHERE street_address IS NOT NULL AND created_date IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_year ORDER BY est_requests DESC, street_address)
                 AS INTEGER) AS rank
  FROM counts
)
SELECT request_year, rank, street_address, est_requests FROM ranked WHERE rank <= 20"""

BACKLOG_BY_MONTH_SQL = f"""{fact_sql(_FLOW_COLUMNS)},
counted AS (SELECT sr_type, created_date, closed_date FROM fact WHERE created_date IS NOT NULL AND sr_type IS NOT NULL),
months AS (
  SELECT sr_type, CAST(unnest(generate_series(date_trunc('month', min(created_date)),
         (SELECT date_trunc('month', max(created_date)) FROM counted), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM counted GROUP BY sr_type
)
SELECT m.sr_type, m.month,
       count(*) FILTER (WHERE date_trunc('month', c.created_date) = m.month) AS opened_requests,
       count(*) FILTER (WHERE date_trunc('month', c.closed_date) = m.month) AS closed_requests,
       count(*) FILTER (WHERE c.created_date < m.month + INTERVAL 1 MONTH
                          AND (c.closed_date IS NULL OR c.closed_date >= m.month + INTERVAL 1 MONTH)) AS open_at_end
FROM months m JOIN counted c ON c.sr_type = m.sr_type
GROUP BY m.sr_type, m.month"""
