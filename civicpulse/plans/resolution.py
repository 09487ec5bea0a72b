"""Resolution-time analyses: how long requests take to close, where and when.

Resolution days are calendar days from creation to close (the difference of
the two dates), so 23:59 to 00:01 the next day counts as one day and a request
closed before it was created counts negative. Medians are exact, averaging
the two middle values for an even count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions import calendar_days, classify_trend, percent_of, year_of, year_range
from civicpulse.operators.sequence import top_k_per_group
from civicpulse.plans.fact_sql import fact_sql, percent_sql
from civicpulse.session import broadcast_if_small, read_parquet
from civicpulse.sources.tables import fact_table

# The two request types compared by the slowest-areas report.
POTHOLE_AND_GRAFFITI = ["Pothole in Street Complaint", "Graffiti Removal Request"]
_AREA_COLUMNS = ["community_area", "sr_type", "created_date", "closed_date"]
_DEPARTMENT_COLUMNS = ["owner_department", "created_date", "closed_date"]
_TARGET_COLUMNS = ["sr_type", "created_date", "closed_date"]
_WARD_VERSION_COLUMNS = ["ward_version_key", "sr_type", "created_date", "closed_date"]


def _area_medians(fact: DataFrame, types: list[str] | None, first: int, last: int) -> DataFrame:
    """Median resolution days per (community_area, sr_type, request_year) with
    the previous available year's median and the trend."""
    type_filter = F.col("sr_type").isin(types) if types is not None else F.col("sr_type").isNotNull()
    rows = (fact
            .where(F.col("closed_date").isNotNull() & F.col("community_area").isNotNull() & type_filter
                   & year_range("created_date", first, last))
            .select("community_area", "sr_type", year_of("created_date").alias("request_year"),
                    calendar_days("created_date", "closed_date").alias("resolution_days")))
    groups = rows.groupBy("community_area", "sr_type", "request_year").agg(
        F.median("resolution_days").cast("double").alias("median_resolution_days"))
    w = Window.partitionBy("community_area", "sr_type").orderBy("request_year")
    return (groups
            .withColumn("previous_year_median", F.lag("median_resolution_days").over(w))
            .withColumn("year_over_year_change",
                        classify_trend("median_resolution_days", "previous_year_median")))


def slowest_resolution_areas(spark: SparkSession, data_dir: str, types: list[str] | None = None,
                             first_year: int = 2022, last_year: int = 2025, k: int = 5) -> DataFrame:
    """The k community areas with the slowest median resolution per year and
    type (potholes and graffiti by default), with the change from the area's
    previous year. The previous year is taken before the cut, so it need not
    be in its own top k. Ties at the cut go to the lower area number.
    Sorted by year descending, type, then rank."""
    groups = _area_medians(fact_table(spark, data_dir, _AREA_COLUMNS, (first_year, last_year)), types or POTHOLE_AND_GRAFFITI,
                           first_year, last_year)
    top = top_k_per_group(groups, ["request_year", "sr_type"],
                          [F.col("median_resolution_days").desc(), F.col("community_area").asc()], k, "_rank")
    return (top.orderBy(F.col("request_year").desc(), "sr_type", "_rank").drop("_rank")
            .select("community_area", "sr_type", "request_year", "median_resolution_days",
                    "previous_year_median", "year_over_year_change"))


def resolution_median_all_groups(spark: SparkSession, data_dir: str,
                                 first_year: int = 2022, last_year: int = 2025) -> DataFrame:
    """Median resolution days for every community area, type and year in range,
    with the previous available year's median and the trend; no cut."""
    return _area_medians(fact_table(spark, data_dir, _AREA_COLUMNS, (first_year, last_year)), None, first_year, last_year).select(
        "community_area", "sr_type", "request_year", "median_resolution_days",
        "previous_year_median", "year_over_year_change")


def department_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median resolution days per owning department and creation year, with the
    number of requests closed before they were created."""
    fact = fact_table(spark, data_dir, _DEPARTMENT_COLUMNS)
    rows = fact.where(F.col("created_date").isNotNull() & F.col("closed_date").isNotNull())
    return rows.groupBy("owner_department", year_of("created_date").alias("request_year")).agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.median(calendar_days("created_date", "closed_date")).cast("double").alias("median_resolution_days"),
        F.count_if(F.col("closed_date") < F.col("created_date")).alias("negative_durations"),
    )


def resolution_by_ward_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median resolution days per ward version and request type, so the old and
    current boundary periods of a ward can be compared."""
    fact = fact_table(spark, data_dir, _WARD_VERSION_COLUMNS)
    rows = fact.where(F.col("ward_version_key").isNotNull() & F.col("created_date").isNotNull()
                      & F.col("closed_date").isNotNull())
    return rows.groupBy("ward_version_key", "sr_type").agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.median(calendar_days("created_date", "closed_date")).cast("double").alias("median_resolution_days"),
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per type and
    year, for dashboards over the whole history.

    percentile_approx keeps a bounded quantile summary per group and merges
    the summaries map-side, so a huge group costs no more memory than a small
    one. Its rank error is at most 1/accuracy of the group's rows, well inside
    one percent; the returned values are always values of the group.
    """
    fact = fact_table(spark, data_dir, ["sr_type", "created_date", "closed_date"])
    days = calendar_days("created_date", "closed_date")
    rows = fact.where(F.col("sr_type").isNotNull() & F.col("created_date").isNotNull()
                      & F.col("closed_date").isNotNull())
    agg = rows.groupBy("sr_type", year_of("created_date").alias("request_year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("sr_type", "request_year", "n",
                      F.col("_p")[0].cast("int").alias("p50_days"), F.col("_p")[1].cast("int").alias("p90_days"))


def resolution_target_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and creation month, the share of closed requests that took more
    calendar days than the type's target in the resolution_targets table."""
    targets = read_parquet(spark, data_dir, "resolution_targets", ["sr_type", "target_days"]).where(
        F.col("target_days").isNotNull())
    closed = fact_table(spark, data_dir, _TARGET_COLUMNS).where(
        F.col("created_date").isNotNull() & F.col("closed_date").isNotNull())
    late = calendar_days("created_date", "closed_date") > F.col("target_days")
    return closed.join(broadcast_if_small(targets), "sr_type").groupBy(
        "sr_type", F.trunc("created_date", "month").alias("created_month"),
        F.col("target_days").cast("bigint").alias("target_days")).agg(
        F.count(F.lit(1)).alias("closed_requests"), F.count_if(late).alias("breaching_requests"),
    ).withColumn("breach_percent", percent_of("breaching_requests", "closed_requests"))


# --- The same reports in plain SQL over request_versions and map_changes. ---

_DAYS_SQL = "date_diff('day', CAST(created_date AS DATE), CAST(closed_date AS DATE))"
_TREND_SQL = ("CASE WHEN p IS NULL THEN 'No previous year' WHEN m < p THEN 'Improved' "
              "WHEN m > p THEN 'Worsened' ELSE 'No change' END")


def _area_medians_sql(type_filter: str, first: int, last: int) -> str:
    return f"""{fact_sql(_AREA_COLUMNS)},
rows AS (
  SELECT community_area, sr_type, CAST(year(created_date) AS BIGINT) AS request_year, {_DAYS_SQL} AS d
  FROM fact
  WHERE closed_date IS NOT NULL AND community_area IS NOT NULL AND {type_filter}
    AND year(created_date) BETWEEN {first} AND {last}
),
g AS (SELECT community_area, sr_type, request_year, CAST(median(d) AS DOUBLE) AS m FROM rows GROUP BY ALL),
l AS (SELECT *, lag(m) OVER (PARTITION BY community_area, sr_type ORDER BY request_year) AS p FROM g)"""


SLOWEST_RESOLUTION_AREAS_SQL = _area_medians_sql(
    "sr_type IN ('Pothole in Street Complaint', 'Graffiti Removal Request')", 2022, 2025) + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY request_year, sr_type ORDER BY m DESC, community_area) AS rk FROM l)
SELECT community_area, sr_type, request_year, m AS median_resolution_days, p AS previous_year_median,
       {_TREND_SQL} AS year_over_year_change
FROM r WHERE rk <= 5 ORDER BY request_year DESC, sr_type, rk"""

RESOLUTION_MEDIAN_ALL_GROUPS_SQL = _area_medians_sql("sr_type IS NOT NULL", 2022, 2025) + f"""
SELECT community_area, sr_type, request_year, m AS median_resolution_days, p AS previous_year_median,
       {_TREND_SQL} AS year_over_year_change
FROM l"""

DEPARTMENT_RESOLUTION_SQL = f"""{fact_sql(_DEPARTMENT_COLUMNS)}
SELECT owner_department, CAST(year(created_date) AS BIGINT) AS request_year,
       count(*) AS closed_requests, CAST(median({_DAYS_SQL}) AS DOUBLE) AS median_resolution_days,
       count(*) FILTER (WHERE closed_date < created_date) AS negative_durations
FROM fact WHERE created_date IS NOT NULL AND closed_date IS NOT NULL
GROUP BY ALL"""

RESOLUTION_BY_WARD_VERSION_SQL = f"""{fact_sql(_WARD_VERSION_COLUMNS)}
SELECT ward_version_key, sr_type, count(*) AS closed_requests,
       CAST(median({_DAYS_SQL}) AS DOUBLE) AS median_resolution_days
FROM fact WHERE ward_version_key IS NOT NULL AND created_date IS NOT NULL AND closed_date IS NOT NULL
GROUP BY ALL"""

RESOLUTION_TARGET_BREACHES_SQL = f"""{fact_sql(_TARGET_COLUMNS)},
judged AS (
  SELECT f.sr_type, CAST(date_trunc('month', f.created_date) AS DATE) AS created_month, t.target_days,
         date_diff('day', CAST(f.created_date AS DATE), CAST(f.closed_date AS DATE)) > t.target_days AS late
  FROM fact f JOIN resolution_targets t ON t.sr_type = f.sr_type
  WHERE f.created_date IS NOT NULL AND f.closed_date IS NOT NULL AND t.target_days IS NOT NULL
)
SELECT sr_type, created_month, target_days, count(*) AS closed_requests,
       count(*) FILTER (WHERE late) AS breaching_requests,
       {percent_sql("count(*) FILTER (WHERE late)", "count(*)")} AS breach_percent
FROM judged GROUP BY sr_type, created_month, target_days"""
