"""The time-versioned ward dimension.

Every ward seen on a staged request has two versions split at the boundary
change date: '<ward>-old', valid until the change, and '<ward>-current', valid
from it. NULL validity bounds are open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import local_time, version_key
from civicpulse.functions.cleaning import trim_text
from civicpulse.schema import DIMENSION_COLUMNS


def change_dates(changes: DataFrame, version: str = "current") -> list[dt.date]:
    """Dates of the rows of the typed-in change list whose boundary_version equals `version` exactly.

    effective_from must be a valid 'YYYY-MM-DD' date; anything else fails the
    job. One date per matching row, repeats kept, so that a repeated row shows
    up as repeated dimension keys.
    """
    text = trim_text("effective_from")
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    checked = F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid change date: "), F.coalesce(F.col("effective_from"), F.lit("NULL"))))
    ).cast("date")
    return [r["d"] for r in changes.where(F.col("boundary_version") == version).select(checked.alias("d")).collect()]


def distinct_wards(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL staged wards (one partial-aggregated shuffle)."""
    return staged.where(F.col("ward").isNotNull()).select("ward").distinct()


def build_dimension(wards: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Two dimension rows per ward and change date.

    The change dates are a handful of literals, so each ward row is expanded
    in place rather than joined against the change list.
    """
    if not dates:
        return wards.select(
            F.lit(None).cast("string").alias("ward_version_key"), F.col("ward").cast("int"),
            F.lit(None).cast("string").alias("boundary_version"),
            F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        ).where(F.lit(False))
    versions = []
    for d in dates:
        day = F.lit(d).cast("date")
        versions.append(F.struct(F.lit("old").alias("boundary_version"),
                                 F.lit(None).cast("date").alias("valid_from"), day.alias("valid_to")))
        versions.append(F.struct(F.lit("current").alias("boundary_version"),
                                 day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    exploded = wards.select(F.col("ward").cast("int").alias("ward"), F.explode(F.array(*versions)).alias("v"))
    return exploded.select(
        version_key("ward", F.col("v.boundary_version")).alias("ward_version_key"),
        "ward", F.col("v.boundary_version").alias("boundary_version"),
        F.col("v.valid_from").alias("valid_from"), F.col("v.valid_to").alias("valid_to"),
    ).select(*DIMENSION_COLUMNS)


def ward_version_for(ward: Column, created: Column, d: dt.date) -> tuple[Column, Column]:
    """(ward_version_key, boundary_version) that the dimension row of change
    date `d` assigns to a row; both NULL when the ward or creation time is."""
    start = local_time(d)
    known = ward.isNotNull() & created.isNotNull()
    label = F.when(known, F.when(created < start, F.lit("old")).otherwise(F.lit("current")))
    return F.when(known, version_key(ward, label)), label


def ward_versions_for(ward: Column, created: Column, dates: list[dt.date]) -> Column:
    """Array of (ward_version_key, boundary_version) structs that the dimension
    built from `dates` assigns to a row, one per change date.

    The dimension holds every staged ward, so a staged row's ward always has
    its two versions there; which one applies depends only on the creation
    time against the change date. Computing it in place is therefore the
    same as the validity join, without a join. Empty when the ward or the
    creation time is NULL.
    """
    items = []
    for d in dates:
        start = local_time(d)
        label = F.when(created < start, F.lit("old")).otherwise(F.lit("current"))
        items.append(F.struct(version_key(ward, label).alias("ward_version_key"), label.alias("boundary_version")))
    arr = F.array(*items) if items else F.array().cast("array<struct<ward_version_key:string,boundary_version:string>>")
    return F.when(ward.isNotNull() & created.isNotNull(), arr).otherwise(F.array().cast(
        "array<struct<ward_version_key:string,boundary_version:string>>"))
