"""The current-state fact table: newest version of each request plus its ward version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.dimension import ward_version_for, ward_versions_for
from civicpulse.schema import FACT_COLUMNS, STAGED_COLUMNS
from civicpulse.session import broadcast_if_small


# Tie-break among staged rows sharing a key and its newest time: the other
# staged columns in order, so the kept row is the same on every run.
# The location struct is compared field by field, then by whether it is NULL.
FACT_TIEBREAK = [c for c in STAGED_COLUMNS if c not in ("sr_number", "last_modified_date", "location")] + [
    "location.latitude", "location.longitude", "location.human_address", "location IS NULL"]


def _order_key(name: str):
    if name.endswith(" IS NULL"):
        return F.col(name[: -len(" IS NULL")]).isNull().asc()
    return F.col(name).asc_nulls_last()


def latest_per_key(df: DataFrame, key: list[str] | str = "sr_number",
                   version: str = "last_modified_date", tiebreak: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the greatest `version`, NULL lowest.

    NULL keys form one group, as in a GROUP BY. Filtering on row_number() = 1
    lets Spark insert a partial per-key limit before the shuffle, so even a
    key holding a large share of the rows sends one row per map task.
    Rows tied at the top are ordered by `tiebreak` columns (ascending, NULLs
    last), and the first is kept whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(version).desc_nulls_last()] + [_order_key(c) for c in (tiebreak or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def attach_ward_version(df: DataFrame, dates: list[dt.date], keep: list[str] | None = None) -> DataFrame:
    """Add ward_version_key and boundary_version from the change dates.

    Equivalent to the left validity join against the dimension built from
    the same staged rows (see ward_versions_for): one output row per matching
    dimension row, or one row with NULLs when there is none. Columns listed
    in `keep` are carried after the fact columns.
    """
    extra = list(keep or [])
    if len(dates) == 1:
        key, label = ward_version_for(F.col("ward"), F.col("created_date"), dates[0])
        return df.select(*STAGED_COLUMNS, key.alias("ward_version_key"), label.alias("boundary_version"), *extra)
    versions = ward_versions_for(F.col("ward"), F.col("created_date"), dates)
    return (df.select(*STAGED_COLUMNS, *extra, F.explode_outer(versions).alias("_v"))
            .select(*STAGED_COLUMNS, F.col("_v.ward_version_key").alias("ward_version_key"),
                    F.col("_v.boundary_version").alias("boundary_version"), *extra))


def validity_join(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left interval join to a stored ward dimension.

    Matches equal ward and valid_from <= created_date < valid_to, a NULL bound
    being open. The dimension is broadcast when its size is checked to be
    small; otherwise Spark shuffles on ward.
    """
    dim = dimension.select(
        F.col("ward").alias("_d_ward"), "ward_version_key", "boundary_version",
        F.col("valid_from").cast("timestamp_ntz").alias("_d_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("_d_to"),
    )
    dim = broadcast_if_small(dim)
    created = F.col("created_date")
    cond = ((F.col("ward") == F.col("_d_ward"))
            & (F.col("_d_from").isNull() | (F.col("_d_from") <= created))
            & (F.col("_d_to").isNull() | (created < F.col("_d_to"))))
    return facts.select(*STAGED_COLUMNS).join(dim, cond, "left").select(*FACT_COLUMNS)


def build_fact(staged: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Full build: newest staged version per sr_number with its ward version."""
    return attach_ward_version(latest_per_key(staged, tiebreak=FACT_TIEBREAK), dates)


def needed_for(columns: list[str]) -> tuple[list[str], bool, list[str]]:
    """(staged columns to build, whether ward versions are needed, tie-break)
    for a fact restricted to `columns`. Ties are broken on the needed
    columns only, in FACT_TIEBREAK order."""
    wanted = list(dict.fromkeys(columns))
    staged_needed = [c for c in STAGED_COLUMNS if c in wanted]
    versioned = any(c in wanted for c in ("ward_version_key", "boundary_version"))
    needed = list(dict.fromkeys(["sr_number", "last_modified_date"] + staged_needed
                                + (["ward", "created_date"] if versioned else [])))
    tiebreak = [c for c in FACT_TIEBREAK if c.split(".")[0].split(" ")[0] in needed]
    return needed, versioned, tiebreak


def build_fact_columns(staged: DataFrame, dates: list[dt.date], columns: list[str]) -> DataFrame:
    """Only the listed fact columns of the full build (see build_fact), in as many
    rows: several change dates give a request one row each, whatever is listed."""
    wanted = list(dict.fromkeys(columns))
    needed, versioned, tiebreak = needed_for(wanted)
    if len(dates) > 1 and not versioned:
        more = [c for c in ("ward", "created_date") if c not in needed]
        needed, versioned, tiebreak = needed + more, True, tiebreak + more
    latest = latest_per_key(staged.select(*needed), tiebreak=tiebreak)
    if versioned:
        if len(dates) == 1:
            key, label = ward_version_for(F.col("ward"), F.col("created_date"), dates[0])
            latest = latest.select(*needed, key.alias("ward_version_key"), label.alias("boundary_version"))
        else:
            versions = ward_versions_for(F.col("ward"), F.col("created_date"), dates)
            latest = latest.select(*needed, F.explode_outer(versions).alias("_v")).select(
                *needed, F.col("_v.ward_version_key").alias("ward_version_key"),
                F.col("_v.boundary_version").alias("boundary_version"))
    return latest.select(*wanted)
