"""Joining rows to the version of a record that was valid at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.session import broadcast_if_small


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, time: Column) -> DataFrame:
    """`rows` with `version`, the row of `versions` of the same key for which
    valid_from <= time < valid_to; a NULL bound is open. Rows without one are left out.

    The versions of a key are gathered into one sorted list, so that each row meets
    its key once, however many periods the history has. Keys must not have periods
    that overlap, as then only the first one counts.
    """
    fields = [F.col(c) for c in versions.columns if c not in (key, "valid_from", "valid_to")]
    periods = versions.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", *fields))).alias("periods"))
    valid = F.filter("periods", lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= time)) & (v["valid_to"].isNull() | (time < v["valid_to"])))
    return rows.join(broadcast_if_small(periods), key).withColumn("version", F.get(valid, F.lit(0))).drop("periods").where(F.col("version").isNotNull())
