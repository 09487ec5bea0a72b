"""Versioned state folders for streaming jobs.

Each micro-batch writes its outputs under names carrying its batch id and
records them in a one-row manifest written last. A batch that is replayed
after a failure reads the manifest of the batches before it and overwrites
its own folders, so the replay gives the same state as a clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators.ingest import list_subdirs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("fact_path", T.StringType()),
    T.StructField("dim_path", T.StringType()),
    T.StructField("last_merge_pos", T.LongType()),
    T.StructField("last_file_pos", T.LongType()),
])


class StreamState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def latest_before(self, batch_id: int):
        """The manifest row of the newest batch before `batch_id`, or None."""
        names = [n for n in list_subdirs(self.spark, f"{self.root}/manifest") if n.startswith("batch=")]
        ids = sorted(int(n.split("=", 1)[1]) for n in names)
        earlier = [i for i in ids if i < batch_id]
        if not earlier:
            return None
        return self.spark.read.parquet(f"{self.root}/manifest/batch={earlier[-1]}").first()

    def commit(self, batch_id: int, fact_path: str | None, dim_path: str | None,
               last_merge_pos: int, last_file_pos: int) -> None:
        row = [(batch_id, fact_path, dim_path, last_merge_pos, last_file_pos)]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/manifest/batch={batch_id}")

    def table_upto(self, name: str, batch_id: int) -> DataFrame | None:
        """Rows of a per-batch table written by batches before `batch_id`."""
        names = [n for n in list_subdirs(self.spark, f"{self.root}/{name}") if n.startswith("batch=")]
        if not any(int(n.split("=", 1)[1]) < batch_id for n in names):
            return None
        df = self.spark.read.parquet(f"{self.root}/{name}")
        return df.where(F.col("batch") < batch_id).drop("batch")

    def newest(self, name: str, batch_id: int) -> DataFrame | None:
        """What the newest batch before `batch_id` that wrote to a per-batch table wrote there."""
        ids = [int(n.split("=", 1)[1]) for n in list_subdirs(self.spark, f"{self.root}/{name}") if n.startswith("batch=")]
        earlier = [i for i in ids if i < batch_id]
        return self.spark.read.parquet(f"{self.root}/{name}/batch={max(earlier)}") if earlier else None

    def table_batches(self, name: str, batch_ids: list[int]) -> DataFrame | None:
        """Rows of a per-batch table written by the given batches only (the
        batch column is a partition, so other batches are not read)."""
        if not batch_ids:
            return None
        df = self.spark.read.parquet(f"{self.root}/{name}")
        return df.where(F.col("batch").isin(batch_ids)).drop("batch")

    def write_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
