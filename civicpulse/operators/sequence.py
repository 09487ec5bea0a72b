"""Ordered-sequence operators: previous event in a group, top-k per group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = dt.date(1970, 1, 1)
# Bucket number given to rows with a NULL time, so they sort after all others.
_NULL_BUCKET = 2**62
# Rows of one group and time are spread over this many cells.
PARTS_PER_TIME = 32


def previous_in_group(df: DataFrame, keys: list[str], ts: str, out: str = "previous_ts",
                      tiebreak: list[str] | None = None) -> DataFrame:
    """Add `out`: the `ts` of the row just before each row in its group.

    Rows of a group are ordered by `ts` ascending with NULLs last; the first
    row gets NULL. Equal times are ordered by the `tiebreak` columns
    (ascending, NULLs last) when given, else in any order.

    A plain lag over partitionBy(keys) sends a whole group to one task, and a
    single address can hold a large share of all requests. But only the first of
    the rows with one time follows an earlier time; the others follow that same
    time. So rows are spread by group, time and a hash of their columns, and the
    first of each such cell competes for being the first of its time. The times
    are then compared without the rows: within an hour, and from hour to hour.
    One task holds at most the distinct times of a group in one hour, or the hours
    of a group, or rows that are equal in every column. Keys and times are compared
    as structs, in which NULL equals NULL.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS_PER_TIME))
    cell = F.struct(F.struct(*keys).alias("key"), F.col(ts).alias("at"), part.alias("part"))
    in_cell = Window.partitionBy("_cell").orderBy(ts, *(F.col(c).asc_nulls_last() for c in tiebreak or []))
    rows = df.select(cell.alias("_cell"), *(c for c in df.columns if c not in keys)).withColumn("_place", F.row_number().over(in_cell))

    hour = F.datediff("_cell.at", F.lit(_EPOCH)).cast("long") * 24 + F.hour("_cell.at")
    order = [field for i, c in enumerate(tiebreak or []) for field in (F.col(c).isNull().alias(f"null{i}"), F.col(c).alias(f"value{i}"))]
    firsts = rows.where(F.col("_place") == 1).select(
        "_cell.key", F.coalesce(hour, F.lit(_NULL_BUCKET)).alias("hour_bucket"), "_cell.at", F.struct(*order, "_cell.part").alias("first"))
    times = firsts.repartition("key", "hour_bucket").groupBy("key", "hour_bucket", "at").agg(F.min("first")["part"].alias("part"))
    in_hour = Window.partitionBy("key", "hour_bucket").orderBy("at")
    times = times.withColumn("before", F.lag("at").over(in_hour)).withColumn("place", F.row_number().over(in_hour))
    hours = times.groupBy("key", "hour_bucket").agg(F.max("at").alias("last"))
    hours = hours.select("key", "hour_bucket", F.lag("last").over(Window.partitionBy("key").orderBy("hour_bucket")).alias("hour_before"))
    before = F.when(F.col("place") == 1, F.col("hour_before")).otherwise(F.col("before"))
    leading = times.join(hours, ["key", "hour_bucket"]).select(
        F.struct("key", "at", "part").alias("_cell"), before.alias("_before"), F.lit(True).alias("_leads"))

    previous = F.when(F.col("_leads") & (F.col("_place") == 1), F.col("_before")).otherwise(F.col(ts))
    columns = [F.col(f"_cell.key.{c}").alias(c) if c in keys else F.col(c) for c in df.columns]
    return rows.join(leading, "_cell", "left").select(*columns, previous.alias(out))


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int, rank_col: str | None = None) -> DataFrame:
    """At most k rows per group in `order`; ties at the cut are broken by the
    later order columns, so callers pass a tie-break column last."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)
