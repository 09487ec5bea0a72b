"""Streaming jobs: a stopped and resumed stream ends where a single run does."""

from pyspark.sql import functions as F
from civicpulse.session import read_parquet
from civicpulse.streaming.raw_stream import (
    LANDED_SCHEMA, current_raw, start_raw_stream,
)


def _land(spark, data_dir, landing, files):
    rows = read_parquet(spark, data_dir, "request_versions").where(F.col("landed_file").isin(files))
    rows.select(*LANDED_SCHEMA.names).write.mode("append").partitionBy("landed_file").parquet(landing)


def _files(spark, data_dir):
    f = read_parquet(spark, data_dir, "request_versions").groupBy("landed_file").agg(F.max("landed_at").alias("a"))
    return [r["landed_file"] for r in f.orderBy("a", "landed_file").collect()]


def test_raw_stream_replay_adds_nothing(spark, small_dir, tmp_path):
    files = _files(spark, small_dir)
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _land(spark, small_dir, landing, files)
    start_raw_stream(spark, landing, state, ckpt).awaitTermination()
    first = current_raw(spark, state).count()
    # Land the same files again under new folders: a replay of already stored versions.
    read_parquet(spark, small_dir, "request_versions").select(*LANDED_SCHEMA.names).withColumn(
        "landed_file", F.concat(F.lit("z_"), "landed_file")).write.mode("append").partitionBy("landed_file").parquet(landing)
    start_raw_stream(spark, landing, state, ckpt).awaitTermination()
    assert current_raw(spark, state).count() == first
