"""Typed access to the tables of a data folder.

A data folder holds one Parquet table per name: request_versions (every landed
raw record), request_json (raw API pages), ward_shapes (boundary records),
map_changes (the boundary change list) and run_cursors (ingestion control).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.cleaning import trim_text
from civicpulse.operators.dimension import change_dates
from civicpulse.operators.fact import attach_ward_version, build_fact, build_fact_columns
from civicpulse.operators.key_filter import split_repeated
from civicpulse.operators.staging import stage_requests
from civicpulse.schema import FACT_COLUMNS, RAW_BUSINESS_COLUMNS

from civicpulse.session import read_parquet

# Session setting naming a stored fact table for reports to read.
STORED_FACT_CONF = "civicpulse.fact.path"


def raw_versions(spark: SparkSession, data_dir: str, with_landing: bool = True) -> DataFrame:
    """Every landed raw record, business columns plus landed_file and landed_at."""
    cols = RAW_BUSINESS_COLUMNS + (["landed_file", "landed_at"] if with_landing else [])
    return spread(read_parquet(spark, data_dir, "request_versions", cols))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before CPU-heavy row work when the scan
    yields fewer partitions than there are cores (a small table in one row
    group); a scan of many files is already spread and is left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def staged_versions(spark: SparkSession, data_dir: str, carry: list[str] | None = None) -> DataFrame:
    """Staged form of every landed raw record."""
    return stage_requests(spread(read_parquet(spark, data_dir, "request_versions")), carry)


def staged_by_landings(spark: SparkSession, data_dir: str, carry: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Staged form of every landed raw record, in two parts: requests that were
    landed once for certain, and all others (see `split_repeated`).

    The raw rows are split before they are staged, so that each is staged once.
    """
    raw = spread(read_parquet(spark, data_dir, "request_versions")).withColumn("_request", trim_text("sr_number"))
    single, several = split_repeated(raw, "_request")
    return stage_requests(single, carry), stage_requests(several, carry)


def map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "map_changes")


def current_change_dates(spark: SparkSession, data_dir: str):
    return change_dates(map_changes(spark, data_dir))


def fact_table(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
               years: tuple[int, int] | None = None) -> DataFrame:
    """The current-state fact table built from scratch over all landed records.

    With `columns`, only those fact columns are built: staging, the shuffle
    and the newest-version choice carry nothing else. Ties between versions
    are then broken on those columns, so the rows are those of one whole
    version, chosen the same way on every run.

    When the session sets `civicpulse.fact.path` to a fact table stored by
    fact_full_build, reports read that table (scan pruning and pushdown
    included) instead of rebuilding it from every raw version. Reports over
    creation years pass them as `years` (first, last): only the stored months
    of these years are read. The caller still filters the rows.
    """
    stored = spark.conf.get(STORED_FACT_CONF, None)
    if stored:
        fact = spark.read.parquet(stored)
        if years:
            month = F.col("created_ym").cast("string")
            fact = fact.where(month.between(f"{years[0]:04d}01", f"{years[1]:04d}12"))
        return fact.select(*(columns or FACT_COLUMNS))
    dates = current_change_dates(spark, data_dir)
    if columns is None:
        # Whole rows are wide: only those that have others to be compared with are sorted and shuffled.
        single, several = staged_by_landings(spark, data_dir)
        return attach_ward_version(single, dates).unionByName(build_fact(several, dates))
    return build_fact_columns(staged_versions(spark, data_dir), dates, columns)
