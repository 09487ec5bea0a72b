"""What each merge of the fact table inserts and replaces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.dimension import ward_versions_for
from civicpulse.operators.key_filter import split_repeated
from civicpulse.operators.merge import merge_touches
from civicpulse.schema import FACT_COLUMNS, STAGED_COLUMNS


def merge_changes(eligible: DataFrame, prior_fact: DataFrame | None = None) -> DataFrame:
    """One row per request that a merge writes: merge_pos, merge_file, full_build,
    sr_number, `new`, the staged row it writes, and `old`, the one it replaces.

    `old` is NULL for an insert, and rows without a request number are always
    inserted. A merge always writes a newer version than the fact holds, so the row
    before it in merge order is the one replaced. `prior_fact` is the fact before
    the first merge.
    """
    row, merge = F.struct(*STAGED_COLUMNS).alias("new"), ["merge_pos", "merge_file", "full_build"]
    rows = eligible.select(*STAGED_COLUMNS, *merge)
    keyed, unkeyed = rows.where(F.col("sr_number").isNotNull()), rows.where(F.col("sr_number").isNull())
    if prior_fact is not None:
        held = prior_fact.where(F.col("sr_number").isNotNull()).join(keyed.select("sr_number"), "sr_number", "left_semi")
        # A request has a row for each change date; its staged columns are the same in all.
        held = held.select(*STAGED_COLUMNS).dropDuplicates(["sr_number"])
        keyed = keyed.unionByName(held.select("*", F.lit(0).cast("int").alias("merge_pos"), F.lit(None).cast("string").alias("merge_file"),
                                              F.lit(True).alias("full_build")))
    # A request with one row replaces nothing, so only the others are shuffled.
    single, several = split_repeated(keyed, "sr_number")
    replaced = F.lag("new").over(Window.partitionBy("sr_number").orderBy("merge_pos"))
    updates = merge_touches(several).select(*merge, "sr_number", row).withColumn("old", replaced)
    inserts = single.unionByName(merge_touches(unkeyed)).select(*merge, "sr_number", row)
    return inserts.withColumn("old", F.lit(None).cast(updates.schema["old"].dataType)).unionByName(updates).where("merge_pos > 0")


def changed_columns(old: Column, new: Column, dates: list[dt.date]) -> Column:
    """Names of the fact columns whose values differ, in alphabetical order."""

    def value(row: Column, name: str) -> Column:
        if name in STAGED_COLUMNS:
            return row[name]
        return F.transform(ward_versions_for(row["ward"], row["created_date"], dates), lambda v: v[name])

    differs = {name: ~value(old, name).eqNullSafe(value(new, name)) for name in FACT_COLUMNS}
    return F.array_compact(F.array(*(F.when(differs[name], F.lit(name)) for name in sorted(FACT_COLUMNS))))


def change_feed(changes: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The changes in the form that readers of the fact table follow, without the first build."""
    old, new = F.col("old"), F.col("new")
    return changes.where(~F.col("full_build")).select(
        F.col("merge_file").alias("landed_file"), "sr_number",
        F.when(old.isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        old["last_modified_date"].alias("old_last_modified"), new["last_modified_date"].alias("new_last_modified"),
        old["status"].alias("old_status"), new["status"].alias("new_status"),
        F.when(old.isNotNull(), changed_columns(old, new, dates)).alias("changed_columns"))
