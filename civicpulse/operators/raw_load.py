"""Loading landed files into the append-only raw table.

A landed row is appended unless a row stored earlier has the same sr_number
and last_modified_date, compared as exact untrimmed text. Loading files one by
one in landing order is the same as keeping, per version key, the rows of
the first file (in landing order) that holds it: later copies find it stored,
and copies within that first file are all appended. That rule needs one
partial-aggregated pass per key instead of a sequential loop over files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.key_filter import bitmap, key_slot, with_membership
from civicpulse.session import broadcast_if_small, materialize

DAILY_PREFIX = "daily_"


def is_daily(file_col: str = "landed_file") -> Column:
    return F.col(file_col).startswith(DAILY_PREFIX)


def file_positions(rows: DataFrame, extra_aggs: list | None = None) -> DataFrame:
    """One row per landed file: landed_file, file_at (its greatest landed_at),
    file_pos (1-based rank by file_at, then landed_file) and daily.

    The ranking window has no partition key, but it runs over the list of
    files, which grows with the number of landings, not with their size.
    """
    files = rows.groupBy("landed_file").agg(F.max("landed_at").alias("file_at"), *(extra_aggs or []))
    w = Window.orderBy("file_at", "landed_file")
    return files.withColumn("file_pos", F.row_number().over(w)).withColumn("daily", is_daily())


def with_positions(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach file_at, file_pos and daily to every landed row."""
    return rows.join(broadcast_if_small(files.select("landed_file", "file_at", "file_pos", "daily")), "landed_file")


def first_appearance(rows: DataFrame, null_safe: bool = False) -> DataFrame:
    """Flag rows (with file_pos) that loading in file order would append.

    Adds `appended` (boolean). With null_safe=False a row with a NULL key
    part is always appended; with null_safe=True NULL counts as a value, so
    such rows are deduplicated across files like any other.

    Only keys that several files hold can make a difference. Rows that a bitmap
    of those keys rules out are appended as they are, without a shuffle.
    """
    key = ["sr_number", "last_modified_date"]
    key_ok = F.col("sr_number").isNotNull() & F.col("last_modified_date").isNotNull()
    keyed = rows if null_safe else rows.where(key_ok)
    landed = keyed.groupBy(*key).agg(F.min("file_pos").alias("_first_pos"), F.max("file_pos").alias("_last_pos"))
    again = materialize(landed.where("_first_pos < _last_pos").select(
        F.col("sr_number").alias("_k_sr"), F.col("last_modified_date").alias("_k_lmd"), "_first_pos"), "landed_again")
    tested = with_membership(rows, bitmap(again, key_slot("_k_sr", "_k_lmd")), key_slot(*key), "_again")
    may_repeat = tested.where("_again").drop("_again")
    if null_safe:
        cond = F.col("sr_number").eqNullSafe(F.col("_k_sr")) & F.col("last_modified_date").eqNullSafe(F.col("_k_lmd"))
    else:
        cond = (F.col("sr_number") == F.col("_k_sr")) & (F.col("last_modified_date") == F.col("_k_lmd"))
    appended = F.col("_first_pos").isNull() | (F.col("_first_pos") == F.col("file_pos"))
    flagged = may_repeat.join(again, cond, "left").withColumn("appended", appended).select(*rows.columns, "appended")
    return tested.where("NOT _again").select(*rows.columns, F.lit(True).alias("appended")).unionByName(flagged)


def anti_join_versions(batch: DataFrame, stored: DataFrame, null_safe: bool = False, other_files: bool = False) -> DataFrame:
    """Rows of `batch` whose (sr_number, last_modified_date) is not stored.

    Without null_safe a key with a NULL part never matches, so such rows are
    always kept. With other_files, only rows stored from another landed_file
    count. The stored side is reduced to distinct keys first.
    """
    file = [F.col("landed_file").alias("_k_file")] if other_files else []
    keys = stored.select(F.col("sr_number").alias("_k_sr"), F.col("last_modified_date").alias("_k_lmd"), *file).distinct()
    if null_safe:
        cond = batch["sr_number"].eqNullSafe(keys["_k_sr"]) & batch["last_modified_date"].eqNullSafe(keys["_k_lmd"])
    else:
        cond = (batch["sr_number"] == keys["_k_sr"]) & (batch["last_modified_date"] == keys["_k_lmd"])
    if other_files:
        cond = cond & (batch["landed_file"] != keys["_k_file"])
    return batch.join(keys, cond, "left_anti")
