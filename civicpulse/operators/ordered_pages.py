"""Pages of a large table in one total order, each read from the rows around it alone.

Skipping to a deep page with an offset gathers every row before it. Here the rows
are stored once in ranges of their order, with the number of rows and the first
and last time of each range. A page then reads only the ranges that hold it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.measures import local_time
from civicpulse.session import new_work_dir


class OrderedPages:
    """`rows` stored in `order`, whose first column must be the time `time`.
    Rows without a time are left out, and rows that are equal in `order` must be equal altogether."""

    def __init__(self, rows: DataFrame, time: str, order: list[Column], ranges: int | None = None):
        spark = rows.sparkSession
        self.time, self.order, self.columns = time, order, rows.columns
        path = new_work_dir(spark, "ordered")
        ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
        placed = rows.where(F.col(time).isNotNull()).repartitionByRange(ranges, *order)
        placed.withColumn("_range", F.spark_partition_id()).write.partitionBy("_range").parquet(f"{path}/rows")
        self.rows = spark.read.schema(f"{rows.schema.toDDL()}, _range int").parquet(f"{path}/rows")
        self.rows.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("first"), F.max(time).alias("last")) \
            .coalesce(1).write.parquet(f"{path}/counts")
        self.counts = spark.read.parquet(f"{path}/counts")

    def page(self, start: dt.datetime, end: dt.datetime | None, offset: int, limit: int) -> DataFrame:
        """Rows offset + 1 to offset + limit of those with start <= time < end; without an end, of all from start."""
        inside = F.col(self.time) >= local_time(start)
        if end is not None:
            inside &= F.col(self.time) < local_time(end)
        chosen, before, seen = [], 0, 0
        for r in self.counts.orderBy("_range").collect():  # one row for each stored range
            if seen >= offset + limit or r["last"] < start or (end is not None and r["first"] >= end):
                continue
            whole = r["first"] >= start and (end is None or r["last"] < end)
            seen += r["n"] if whole else self.rows.where((F.col("_range") == r["_range"]) & inside).count()
            if seen <= offset:
                before = seen
            else:
                chosen.append(r["_range"])
        held = self.rows.where(F.col("_range").isin(chosen) & inside)
        return held.orderBy(*self.order).offset(offset - before).limit(limit).select(*self.columns)
