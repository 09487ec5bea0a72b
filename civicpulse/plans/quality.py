"""Data-quality jobs over the fact table and the ward dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import quality as q
from civicpulse.plans.fact_sql import FACT_SQL, fact_sql
from civicpulse.plans.pipeline import ward_dimension
from civicpulse.sources.tables import fact_table

# The fact columns each check reads.
_REPORT_COLUMNS = ["sr_number", "community_area", "closed_date", "created_date", "latitude", "longitude", "ward",
                   "ward_version_key"]
_NULL_KEY_COLUMNS = ["sr_number", "sr_type", "created_date", "last_modified_date"]
_UNKNOWN_VERSION_COLUMNS = ["sr_number", "ward_version_key"]
_AREA_CHECK_COLUMNS = ["sr_number", "created_date", "community_area"]
_CLOSED_COLUMNS = ["sr_number", "created_date", "closed_date"]
_BOX_COLUMNS = ["sr_number", "latitude", "longitude"]
_VERSION_CHECK_COLUMNS = ["sr_number", "ward", "created_date", "ward_version_key"]
_PARENT_COLUMNS = ["sr_number", "parent_sr_number", "duplicate"]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven checks with severity, failure count and pass/warn/fail status."""
    return q.quality_report(fact_table(spark, data_dir, _REPORT_COLUMNS), ward_dimension(spark, data_dir))


def check_null_request_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without a request number."""
    return q.check_not_null(fact_table(spark, data_dir, _NULL_KEY_COLUMNS), "sr_number", _NULL_KEY_COLUMNS)


def check_repeated_request_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request numbers on more than one fact row."""
    return q.check_unique(fact_table(spark, data_dir, ["sr_number"]), "sr_number")


def check_unknown_ward_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose ward version key is not in the ward dimension."""
    return q.check_relationship(fact_table(spark, data_dir, _UNKNOWN_VERSION_COLUMNS),
                                ward_dimension(spark, data_dir),
                                "ward_version_key", ["sr_number", "ward_version_key"])


def check_missing_community_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: fact rows without a community area."""
    fact = fact_table(spark, data_dir, _AREA_CHECK_COLUMNS)
    return q.check_not_null(fact, "community_area", ["sr_number", "created_date"])


def check_closed_before_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests closed strictly before they were created."""
    return (fact_table(spark, data_dir, _CLOSED_COLUMNS)
            .where(q.closed_before_created_condition())
            .select("sr_number", "created_date", "closed_date"))


def check_outside_city_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose coordinates fall outside the city's bounding box."""
    return fact_table(spark, data_dir, _BOX_COLUMNS).where(q.outside_box_condition()).select(*_BOX_COLUMNS)


def check_ward_version_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with a ward but no ward version (a NULL creation time)."""
    return (fact_table(spark, data_dir, _VERSION_CHECK_COLUMNS)
            .where(q.version_missing_condition())
            .select("sr_number", "ward", "created_date"))


def check_dimension_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward version keys found on more than one dimension row."""
    return q.check_unique(ward_dimension(spark, data_dir), "ward_version_key")


def parent_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official duplicates whose parent request is missing, unknown or themselves.

    One left join looks every duplicate's parent up in the fact's request numbers.
    """
    fact = fact_table(spark, data_dir, _PARENT_COLUMNS)
    duplicates = fact.where("duplicate").select("sr_number", "parent_sr_number")
    known = fact.where(F.col("sr_number").isNotNull()).select(
        F.col("sr_number").alias("parent_sr_number"), F.lit(True).alias("_known"))
    problem = (F.when(F.col("parent_sr_number").isNull(), F.lit("missing"))
               .when(F.col("parent_sr_number") == F.col("sr_number"), F.lit("self"))
               .when(F.col("_known").isNull(), F.lit("unknown")))
    return (duplicates.join(known, "parent_sr_number", "left").withColumn("problem", problem)
            .where(F.col("problem").isNotNull()).select("sr_number", "parent_sr_number", "problem"))


# --- The same checks in plain SQL over request_versions and map_changes. ---

QUALITY_REPORT_SQL = f"""{fact_sql(_REPORT_COLUMNS)},
counts AS (
  SELECT 'not_null_sr_number' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM fact WHERE sr_number IS NULL) AS failures
  UNION ALL SELECT 'unique_sr_number', 'error',
         (SELECT count(*) FROM (SELECT sr_number FROM fact WHERE sr_number IS NOT NULL
                                GROUP BY sr_number HAVING count(*) > 1))
  UNION ALL SELECT 'relationships_ward_version_key', 'error',
         (SELECT count(*) FROM fact f WHERE f.ward_version_key IS NOT NULL
            AND f.ward_version_key NOT IN (SELECT ward_version_key FROM dim WHERE ward_version_key IS NOT NULL))
  UNION ALL SELECT 'not_null_community_area', 'warn', (SELECT count(*) FROM fact WHERE community_area IS NULL)
  UNION ALL SELECT 'closed_date_after_created_date', 'error',
         (SELECT count(*) FROM fact WHERE closed_date < created_date)
  UNION ALL SELECT 'coordinates_within_city', 'error',
         (SELECT count(*) FROM fact WHERE latitude IS NOT NULL AND longitude IS NOT NULL
            AND (latitude < 41.64 OR latitude > 42.03 OR longitude < -87.95 OR longitude > -87.52))
  UNION ALL SELECT 'ward_version_assigned', 'error',
         (SELECT count(*) FROM fact WHERE ward IS NOT NULL AND ward_version_key IS NULL)
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts"""

CHECK_NULL_REQUEST_KEY_SQL = f"""{fact_sql(_NULL_KEY_COLUMNS)}
SELECT sr_number, sr_type, created_date, last_modified_date FROM fact WHERE sr_number IS NULL"""

CHECK_REPEATED_REQUEST_KEY_SQL = f"""{fact_sql(["sr_number"])}
SELECT sr_number, count(*) AS n_records FROM fact WHERE sr_number IS NOT NULL
GROUP BY sr_number HAVING count(*) > 1"""

CHECK_UNKNOWN_WARD_VERSION_SQL = f"""{fact_sql(_UNKNOWN_VERSION_COLUMNS)}
SELECT sr_number, ward_version_key FROM fact f WHERE ward_version_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.ward_version_key = f.ward_version_key)"""

CHECK_MISSING_COMMUNITY_AREA_SQL = f"""{fact_sql(_AREA_CHECK_COLUMNS)}
SELECT sr_number, created_date FROM fact WHERE community_area IS NULL"""

CHECK_CLOSED_BEFORE_CREATED_SQL = f"""{fact_sql(_CLOSED_COLUMNS)}
SELECT sr_number, created_date, closed_date FROM fact WHERE closed_date < created_date"""

CHECK_OUTSIDE_CITY_BOX_SQL = f"""{fact_sql(_BOX_COLUMNS)}
SELECT sr_number, latitude, longitude FROM fact
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude < 41.64 OR latitude > 42.03 OR longitude < -87.95 OR longitude > -87.52)"""

CHECK_WARD_VERSION_MISSING_SQL = f"""{fact_sql(_VERSION_CHECK_COLUMNS)}
SELECT sr_number, ward, created_date FROM fact WHERE ward IS NOT NULL AND ward_version_key IS NULL"""

CHECK_DIMENSION_KEY_UNIQUE_SQL = f"""{FACT_SQL}
SELECT ward_version_key, count(*) AS n_records FROM dim WHERE ward_version_key IS NOT NULL
GROUP BY ward_version_key HAVING count(*) > 1"""

PARENT_LINK_CHECK_SQL = f"""{fact_sql(_PARENT_COLUMNS)}
SELECT sr_number, parent_sr_number,
       CASE WHEN parent_sr_number IS NULL THEN 'missing'
            WHEN parent_sr_number = sr_number THEN 'self' ELSE 'unknown' END AS problem
FROM fact f WHERE duplicate
  AND (parent_sr_number IS NULL OR parent_sr_number = sr_number
       OR NOT EXISTS (SELECT 1 FROM fact p WHERE p.sr_number = f.parent_sr_number))"""
