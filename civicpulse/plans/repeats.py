"""Repeat-complaint analyses: requests of one type raised again at one address.

A request is a quick repeat when the request just before it, of the same type
at exactly the same (trimmed, case-sensitive) address, was created at most
three calendar days earlier. Each request is compared with its immediate
predecessor, so repeats chain. Requests with no creation time sort last and
are never repeats. Aircraft-noise and information-only calls are excluded,
since they are not tied to a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions import calendar_days, percent_of
from civicpulse.operators.sequence import previous_in_group
from civicpulse.plans.fact_sql import fact_sql, percent_sql
from civicpulse.sources.tables import fact_table

# Request types left out of repeat analyses.
NOT_LOCATION_BOUND = ["Aircraft Noise Complaint", "311 INFORMATION ONLY CALL"]
REPEAT_WINDOW_DAYS = 3
REPEAT_COLUMNS = ["sr_number", "sr_type", "street_address", "created_date", "duplicate"]


def _eligible(fact: DataFrame, excluded: list[str]) -> DataFrame:
    return fact.where(F.col("street_address").isNotNull() & F.col("sr_type").isNotNull()
                      & ~F.col("sr_type").isin(excluded))


def flag_repeats(fact: DataFrame, excluded: list[str] | None = None, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per eligible request: previous_created_date in its (address, type)
    sequence, days_since_previous and possible_duplicate (0 or 1). Requests
    created at the same time are taken in request-number order."""
    excluded = NOT_LOCATION_BOUND if excluded is None else excluded
    rows = _eligible(fact, excluded).select(*REPEAT_COLUMNS)
    seq = previous_in_group(rows, ["street_address", "sr_type"], "created_date", "previous_created_date",
                            tiebreak=["sr_number"])
    gap = calendar_days("previous_created_date", "created_date")
    return (seq.withColumn("days_since_previous", gap)
            .withColumn("possible_duplicate", F.when(gap <= days, F.lit(1)).otherwise(F.lit(0))))


def repeat_flags_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: its predecessor at the same address and type, and whether
    it came within three calendar days."""
    return flag_repeats(fact_table(spark, data_dir, REPEAT_COLUMNS)).select(
        "sr_number", "sr_type", "street_address", "created_date", "previous_created_date",
        "days_since_previous", "possible_duplicate")


def repeats_per_address(fact: DataFrame, excluded: list[str] | None = None, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per address and type: requests, quick repeats, official duplicates, and the
    first and last creation times.

    Whether a request is a quick repeat depends on its day alone: all but the first
    of a day are, and the first is if an earlier day is near enough. So requests are
    counted per day before days are compared, however many one address has.
    """
    keys = ["street_address", "sr_type"]
    per_day = _eligible(fact, NOT_LOCATION_BOUND if excluded is None else excluded).groupBy(
        *keys, F.to_date("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("duplicate", F.lit(False))).alias("official"),
        F.min("created_date").alias("first"), F.max("created_date").alias("last"))
    before = F.lag("day").over(Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_last()))
    near = F.coalesce(F.datediff("day", before) <= days, F.lit(False)).cast("int")
    repeats = F.when(F.col("day").isNull(), F.lit(0)).otherwise(F.col("n") - 1 + near)
    return per_day.withColumn("repeats", repeats).groupBy(*keys).agg(
        F.sum("n").alias("total_requests"), F.sum("repeats").alias("short_window_repeat_requests"),
        F.sum("official").alias("official_duplicate_requests"),
        F.min("first").alias("first_created"), F.max("last").alias("last_created"))


def repeat_complaints_by_type(spark: SparkSession, data_dir: str, min_requests: int = 1000) -> DataFrame:
    """Per request type with at least min_requests requests: the share of quick
    repeats at one address beside the share officially marked duplicate,
    highest repeat share first."""
    counts = ["total_requests", "official_duplicate_requests", "short_window_repeat_requests"]
    per_address = repeats_per_address(fact_table(spark, data_dir, REPEAT_COLUMNS))
    per_type = per_address.groupBy("sr_type").agg(*(F.sum(c).alias(c) for c in counts)).where(F.col("total_requests") >= min_requests)
    return per_type.select(
        "sr_type", "total_requests", "official_duplicate_requests",
        percent_of("official_duplicate_requests", "total_requests").alias("official_duplicate_ratio_percent"),
        "short_window_repeat_requests",
        percent_of("short_window_repeat_requests", "total_requests").alias("short_window_repeat_ratio_percent"),
    ).orderBy(F.col("short_window_repeat_ratio_percent").desc(), "sr_type")


def address_repeat_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and types with at least two requests: how many requests, how
    many quick repeats, and the first and last creation times."""
    return repeats_per_address(fact_table(spark, data_dir, REPEAT_COLUMNS)).where(F.col("total_requests") >= 2).select(
        "street_address", "sr_type", "total_requests", "short_window_repeat_requests", "first_created", "last_created")


def repeat_chain_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and type, the longest run of requests each at most three
    calendar days after the one before, and when it began and ended.

    Whether a request continues a run depends on its day alone, so requests
    are counted per day first and runs are built from days, however many
    requests one address has. The earliest of equally long runs is taken. A
    request without a creation time is a run of its own, later than all others.
    """
    keys = ["street_address", "sr_type"]
    days = _eligible(fact_table(spark, data_dir, REPEAT_COLUMNS), NOT_LOCATION_BOUND).groupBy(
        *keys, F.to_date("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("created_date").alias("first"), F.max("created_date").alias("last"))
    in_order = Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_last())
    continues = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) <= REPEAT_WINDOW_DAYS, F.lit(False))
    runs = days.withColumn("starts", F.when(continues, 0).otherwise(1)).withColumn(
        "run", F.sum("starts").over(in_order)).groupBy(*keys, "run").agg(
        F.when(F.max("day").isNull(), F.lit(1)).otherwise(F.sum("n")).cast("bigint").alias("longest_run"),
        F.min("first").alias("run_start"), F.max("last").alias("run_end"))
    best = F.min(F.struct((-F.col("longest_run")).alias("size"), "run", "longest_run", "run_start", "run_end"))
    return runs.groupBy(*keys).agg(best.alias("b")).select(*keys, "b.longest_run", "b.run_start", "b.run_end")


# --- The same reports in plain SQL over request_versions and map_changes. ---

_FLAGGED_SQL = f"""{fact_sql(REPEAT_COLUMNS)},
eligible AS (
  SELECT sr_number, sr_type, street_address, created_date, duplicate FROM fact
  WHERE street_address IS NOT NULL AND sr_type IS NOT NULL
    AND sr_type NOT IN ('Aircraft Noise Complaint', '311 INFORMATION ONLY CALL')
),
seq AS (
  SELECT *, lag(created_date) OVER (PARTITION BY street_address, sr_type
                                    ORDER BY created_date ASC NULLS LAST, sr_number ASC NULLS LAST) AS prev
  FROM eligible
),
flagged AS (
  SELECT *, CASE WHEN date_diff('day', CAST(prev AS DATE), CAST(created_date AS DATE)) <= 3
                 THEN 1 ELSE 0 END AS flag
  FROM seq
)"""


REPEAT_COMPLAINTS_BY_TYPE_SQL = f"""{_FLAGGED_SQL},
t AS (
  SELECT sr_type, count(*) AS total_requests,
         count(*) FILTER (WHERE duplicate) AS official_duplicate_requests,
         CAST(sum(flag) AS BIGINT) AS short_window_repeat_requests
  FROM flagged GROUP BY sr_type HAVING count(*) >= 1000
)
SELECT sr_type, total_requests, official_duplicate_requests,
       {percent_sql('official_duplicate_requests', 'total_requests')} AS official_duplicate_ratio_percent,
       short_window_repeat_requests,
       {percent_sql('short_window_repeat_requests', 'total_requests')} AS short_window_repeat_ratio_percent
FROM t ORDER BY short_window_repeat_ratio_percent DESC, sr_type"""

ADDRESS_REPEAT_HOTSPOTS_SQL = f"""{_FLAGGED_SQL}
SELECT street_address, sr_type, count(*) AS total_requests, CAST(sum(flag) AS BIGINT) AS short_window_repeat_requests,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM flagged GROUP BY ALL HAVING count(*) >= 2"""

REPEAT_FLAGS_PER_REQUEST_SQL = f"""{_FLAGGED_SQL}
SELECT sr_number, sr_type, street_address, created_date, prev AS previous_created_date,
       CAST(date_diff('day', CAST(prev AS DATE), CAST(created_date AS DATE)) AS INTEGER) AS days_since_previous,
       CAST(flag AS INTEGER) AS possible_duplicate
FROM flagged"""

REPEAT_CHAIN_LENGTHS_SQL = f"""{_FLAGGED_SQL},
numbered AS (
  SELECT *, sum(1 - flag) OVER (PARTITION BY street_address, sr_type
                                ORDER BY created_date ASC NULLS LAST, sr_number ASC NULLS LAST
                                ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
),
runs AS (
  SELECT street_address, sr_type, run, count(*) AS longest_run, min(created_date) AS run_start,
         max(created_date) AS run_end
  FROM numbered GROUP BY ALL
)
SELECT street_address, sr_type, longest_run, run_start, run_end FROM runs
QUALIFY row_number() OVER (PARTITION BY street_address, sr_type ORDER BY longest_run DESC, run) = 1"""
