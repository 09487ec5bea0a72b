"""Transform jobs: staging, the ward dimension, the fact table and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.cleaning import trim_text
from civicpulse.operators.dimension import build_dimension, distinct_wards
from civicpulse.operators.staging import staged_expressions
from civicpulse.plans.fact_sql import FACT_SQL, STAGED_REQUESTS_SQL, staged_expressions_sql, trim_sql
from civicpulse.schema import DOUBLE_COLUMNS, FACT_COLUMNS, INT_COLUMNS, TIMESTAMP_COLUMNS
from civicpulse.session import new_work_dir, read_parquet
from civicpulse.sinks import replace_table
from civicpulse.sources.tables import current_change_dates, fact_table, staged_by_landings, staged_versions


def stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw request row cleaned and typed; a lazy view, nothing written."""
    return staged_versions(spark, data_dir)


def ward_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ward dimension over all staged requests (lazy)."""
    return build_dimension(distinct_wards(staged_versions(spark, data_dir)), current_change_dates(spark, data_dir))


def ward_dimension_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the ward dimension table whole and return it as stored."""
    path = f"{warehouse or new_work_dir(spark, 'warehouse')}/dim_ward"
    return replace_table(ward_dimension(spark, data_dir), path)


def fact_full_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the fact table from scratch and return it as stored.

    The table is partitioned by creation month (created_ym), so reports over
    a time range read only the months they need. Rows are rebalanced by month
    before the write: each task writes one or a few months in the order of
    request numbers, and a large month is split over several tasks instead of
    one. Range partitioning would stage every row once more to sample its bounds.
    """
    path = f"{warehouse or new_work_dir(spark, 'warehouse')}/fct_service_requests"
    fact = fact_table(spark, data_dir)
    ym = F.coalesce(F.date_format("created_date", "yyyyMM"), F.lit("none")).alias("created_ym")
    laid_out = fact.select(*FACT_COLUMNS, ym).hint("rebalance", "created_ym").sortWithinPartitions("created_ym", "sr_number")
    stored = replace_table(laid_out, path, ["created_ym"])
    return stored.select(*FACT_COLUMNS)


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column: raw values present, empty after trimming, and
    unreadable (non-empty text that staging turned into NULL).

    All seventeen columns are counted in one pass over the raw table, then
    turned into one row per column.
    """
    raw = read_parquet(spark, data_dir, "request_versions")
    exprs = staged_expressions()
    cols = TIMESTAMP_COLUMNS + INT_COLUMNS + DOUBLE_COLUMNS
    aggs = []
    for c in cols:
        t = trim_text(c)
        aggs += [F.count(c).alias(f"{c}__raw"),
                 F.count_if(t == "").alias(f"{c}__empty"),
                 F.count_if((t != "") & exprs[c].isNull()).alias(f"{c}__failed")]
    wide = raw.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__raw").alias("raw_values"),
                 F.col(f"{c}__empty").alias("empty_values"), F.col(f"{c}__failed").alias("failed_values"))
        for c in cols]))
    return wide.select(stack.alias("s")).select("s.*")


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change audit per request: landings, distinct versions and statuses, and when.

    Counting distinct values takes several entries of memory for every row. A request
    that was landed once needs none: its counts follow from its only row.
    """
    single, several = (part.where(F.col("sr_number").isNotNull()) for part in staged_by_landings(spark, data_dir, carry=["landed_at"]))
    modified, landed = F.col("last_modified_date"), F.col("landed_at")
    once = single.select(
        "sr_number",
        F.lit(1).cast("long").alias("landed_rows"),
        modified.isNotNull().cast("long").alias("versions"),
        modified.alias("first_modified"),
        modified.alias("last_modified"),
        landed.alias("first_landed_at"),
        landed.alias("last_landed_at"),
        F.col("status").isNotNull().cast("long").alias("statuses"),
    )
    return once.unionByName(several.groupBy("sr_number").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("last_modified_date").alias("versions"),
        F.min("last_modified_date").alias("first_modified"),
        F.max("last_modified_date").alias("last_modified"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("status").alias("statuses"),
    ))


def high_water_mark_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: its rows and the greatest creation and modification
    times it holds, the values a cursor or a merge would advance to."""
    raw = read_parquet(spark, data_dir, "request_versions",
                       ["landed_file", "landed_at", "created_date", "last_modified_date"])
    exprs = staged_expressions()
    rows = raw.select("landed_file", "landed_at", exprs["created_date"].alias("created"),
                      exprs["last_modified_date"].alias("modified"))
    return rows.groupBy("landed_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("created").alias("min_created_date"),
        F.max("created").alias("max_created_date"),
        F.max("modified").alias("max_last_modified_date"),
    )


# --- The same jobs in plain SQL over request_versions and map_changes. ---

STAGE_REQUESTS_SQL = f"WITH {STAGED_REQUESTS_SQL}\nSELECT * EXCLUDE (landed_file, landed_at) FROM staged"

FACT_FULL_BUILD_SQL = f"{FACT_SQL}\nSELECT * FROM fact"

WARD_DIMENSION_BUILD_SQL = f"{FACT_SQL}\nSELECT * FROM dim"

VERSION_COUNTS_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT sr_number, count(*) AS landed_rows, count(DISTINCT last_modified_date) AS versions,
       min(last_modified_date) AS first_modified, max(last_modified_date) AS last_modified,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT status) AS statuses
FROM staged WHERE sr_number IS NOT NULL GROUP BY sr_number"""

HIGH_WATER_MARK_BY_FILE_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT landed_file, max(landed_at) AS landed_at, count(*) AS rows, min(created_date) AS min_created_date,
       max(created_date) AS max_created_date, max(last_modified_date) AS max_last_modified_date
FROM staged GROUP BY landed_file"""


def _cast_failures_sql() -> str:
    exprs = staged_expressions_sql()
    parts = []
    for c in TIMESTAMP_COLUMNS + INT_COLUMNS + DOUBLE_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS raw_values, "
            f"count(*) FILTER (WHERE {trim_sql(c)} = '') AS empty_values, "
            f"count(*) FILTER (WHERE {trim_sql(c)} <> '' AND ({exprs[c]}) IS NULL) AS failed_values "
            f"FROM request_versions")
    return "\nUNION ALL\n".join(parts)


STAGING_CAST_FAILURES_SQL = _cast_failures_sql()


def department_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose owning department changed between landed versions.

    Per request number: how many distinct owning departments its versions
    name, the department of its earliest and of its newest version naming
    one (ties between versions of equal time go to the lower, respectively
    higher, department name), and its number of distinct versions. Only
    requests with more than one department are listed. All measures are
    aggregates that combine map-side, so a request with very many versions
    never gathers them in one place.
    """
    staged = staged_versions(spark, data_dir).where(
        F.col("sr_number").isNotNull() & F.col("last_modified_date").isNotNull())
    dep = F.col("owner_department")
    stamped = F.when(dep.isNotNull(), F.struct(F.col("last_modified_date").alias("t"), dep.alias("d")))
    per_request = staged.groupBy("sr_number").agg(
        F.count_distinct(dep).alias("departments"),
        F.min(stamped)["d"].alias("first_department"),
        F.max(stamped)["d"].alias("last_department"),
        F.count_distinct("last_modified_date").alias("versions"),
    )
    return per_request.where(F.col("departments") > 1)


DEPARTMENT_HANDOFFS_SQL = f"""WITH {STAGED_REQUESTS_SQL},
per_request AS (
  SELECT sr_number, count(DISTINCT owner_department) AS departments,
         min(struct_pack(t := last_modified_date, d := owner_department))
           FILTER (WHERE owner_department IS NOT NULL) AS f,
         max(struct_pack(t := last_modified_date, d := owner_department))
           FILTER (WHERE owner_department IS NOT NULL) AS l,
         count(DISTINCT last_modified_date) AS versions
  FROM staged WHERE sr_number IS NOT NULL AND last_modified_date IS NOT NULL
  GROUP BY sr_number
)
SELECT sr_number, departments, f.d AS first_department, l.d AS last_department, versions
FROM per_request WHERE departments > 1"""
