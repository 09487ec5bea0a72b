"""Streaming jobs over landed raw files.

Landed files arrive in a landing folder, one Parquet folder per file, with the
raw business columns, landed_file and landed_at. A file stream picks them up;
each micro-batch is loaded in landing order (landed_at, then landed_file),
whatever number of files it holds, so the result equals loading one file per
micro-batch.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators import quality as q
from civicpulse.operators.changes import merge_changes
from civicpulse.operators.dimension import build_dimension, distinct_wards
from civicpulse.operators.fact import attach_ward_version
from civicpulse.operators.merge import eligible_rows, merge_files, merge_schedule
from civicpulse.operators.raw_load import anti_join_versions, file_positions, first_appearance, with_positions
from civicpulse.operators.running_checks import add_counts, check_counts, reports_by_merge
from civicpulse.operators.staging import stage_requests
from civicpulse.functions.casting import safe_timestamp
from civicpulse.schema import FACT_COLUMNS, RAW_BUSINESS_COLUMNS, RAW_RECORD_SCHEMA
from civicpulse.session import broadcast_if_small, materialize
from civicpulse.streaming.state import StreamState

log = logging.getLogger(__name__)

LANDED_SCHEMA = T.StructType(RAW_RECORD_SCHEMA.fields + [
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("landed_file", T.StringType()),
])


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed rows (the declared schema, never inferred)."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _positions_after(batch: DataFrame, prior_files: DataFrame | None) -> DataFrame:
    """File list of the batch, numbered after the files already loaded. A file
    of which an earlier batch took a part keeps its number and is `known`."""
    files = file_positions(batch, [F.max(safe_timestamp("last_modified_date")).alias("max_lmd")])
    if prior_files is None:
        return files.withColumn("known", F.lit(False))
    offset = prior_files.agg(F.coalesce(F.max("file_pos"), F.lit(0))).first()[0]
    seen = prior_files.select("landed_file", F.col("file_pos").alias("stored_pos")).distinct()
    return (files.join(seen, "landed_file", "left").withColumn("known", F.col("stored_pos").isNotNull())
            .withColumn("file_pos", F.coalesce("stored_pos", F.col("file_pos") + F.lit(offset))).drop("stored_pos"))


def load_batch(state: StreamState, batch: DataFrame, batch_id: int, null_safe: bool) -> DataFrame:
    """Append one micro-batch to the raw table; returns the batch's files that
    no earlier batch has seen.

    Rows stored by earlier batches from other files are looked up by key; within
    the batch the rows of the first file holding a key are kept. A landed file
    may so arrive in parts, over several batches, and every row of it is stored.
    """
    prior_files = state.table_upto("files", batch_id)
    files = _positions_after(batch, prior_files)
    rows = with_positions(batch.drop("landed_at"), files)
    flagged = first_appearance(rows, null_safe=null_safe).where("appended")
    stored = state.table_upto("raw", batch_id)
    new = flagged if stored is None else anti_join_versions(flagged, stored, null_safe=null_safe, other_files=True)
    state.write_batch("raw", batch_id, new.select(*RAW_BUSINESS_COLUMNS, "landed_file"))
    state.write_batch("files", batch_id, files.drop("known"))
    return files.where(~F.col("known")).drop("known")


def start_raw_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None):
    """Stream landed files into the append-only raw table under state_dir/raw.

    Keys are compared null-safely, so a replayed or resumed micro-batch
    appends nothing new. Returns the started query (availableNow trigger).
    """
    state = StreamState(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        load_batch(state, batch, batch_id, null_safe=True)

    return (landed_stream(spark, landing_dir, max_files_per_trigger).writeStream
            .foreachBatch(process).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def refresh_batch(state: StreamState, batch: DataFrame, batch_id: int, dates: list[dt.date],
                  fail_on_error: bool = False) -> None:
    """Load a micro-batch, then, if it holds daily files, restage, rebuild the
    dimension, merge every daily file of the batch into the fact in landing
    order and report the quality after each of them."""
    spark = batch.sparkSession
    files = load_batch(state, batch, batch_id, null_safe=False)
    prev = state.latest_before(batch_id)
    last_merge = prev["last_merge_pos"] if prev else 0
    prior_fact = spark.read.parquet(prev["fact_path"]) if prev and prev["fact_path"] else None
    all_files = (state.table_upto("files", batch_id + 1).groupBy("landed_file", "file_pos", "daily")
                 .agg(F.max("file_at").alias("file_at"), F.max("max_lmd").alias("max_lmd")))
    if files.where("daily").isEmpty():
        state.commit(batch_id, prev["fact_path"] if prev else None, prev["dim_path"] if prev else None,
                     last_merge, 0)
        return
    mark = prior_fact.agg(F.max("last_modified_date")).first()[0] if prior_fact is not None else None
    schedule = merge_schedule(all_files, after_pos=last_merge, prior_mark=mark, has_fact=prior_fact is not None)
    # Pending rows live in the raw partitions of the batches that delivered
    # the pending files; only those partitions are read.
    files_all = spark.read.parquet(f"{state.root}/files").where(F.col("batch") <= batch_id)
    pending_batches = [r["batch"] for r in files_all.where(F.col("file_pos") > last_merge)
                       .select("batch").distinct().collect()]
    raw = state.table_batches("raw", pending_batches)
    pending = raw.join(broadcast_if_small(schedule.select("landed_file")), "landed_file", "left_semi")
    staged = stage_requests(pending, carry=["landed_file"])
    eligible = materialize(eligible_rows(staged, schedule), "eligible")
    fact_path = f"{state.root}/fact/batch={batch_id}"
    merge_files(eligible, dates, prior_fact).select(*FACT_COLUMNS).write.mode("overwrite").parquet(fact_path)
    # The raw table is append-only, so the wards seen so far are the previous
    # dimension's wards plus those of the rows appended since it was built.
    dim_batch = int(prev["dim_path"].rsplit("=", 1)[1]) if prev and prev["dim_path"] else -1
    new_rows = state.table_batches("raw", list(range(dim_batch + 1, batch_id + 1)))
    wards = distinct_wards(stage_requests(new_rows))
    if dim_batch >= 0:
        wards = wards.unionByName(spark.read.parquet(prev["dim_path"]).select("ward")).distinct()
    dim_path = f"{state.root}/dim/batch={batch_id}"
    build_dimension(wards, dates).write.mode("overwrite").parquet(dim_path)
    report_merges(state, batch_id, eligible, schedule, prior_fact, dates, spark.read.parquet(dim_path))
    merged_to = schedule.where(F.col("merge_pos").isNotNull()).agg(F.max("merge_pos")).first()[0] or last_merge
    state.commit(batch_id, fact_path, dim_path, merged_to, 0)
    failed = (spark.read.parquet(f"{state.root}/quality/batch={batch_id}").where(F.col("status") == "fail").groupBy("landed_file")
              .agg(F.concat_ws(", ", F.sort_array(F.collect_list(F.concat("check_name", F.lit("="), "failures")))).alias("checks"))
              .orderBy("landed_file").collect())
    for row in failed:
        log.warning("quality checks failed after %s: %s", row["landed_file"], row["checks"])
    if failed and fail_on_error:
        raise q.QualityCheckFailed(f"{failed[-1]['landed_file']}: {failed[-1]['checks']}")


def report_merges(state: StreamState, batch_id: int, eligible: DataFrame, schedule: DataFrame, prior_fact: DataFrame | None,
                  dates: list[dt.date], dimension: DataFrame) -> None:
    """Store a quality report for every daily file of the batch.

    What each merge wrote and replaced is counted, and the counts are carried on
    from merge to merge and from batch to batch; the fact table is counted only if
    no earlier batch has stored counts.
    """
    changes = materialize(merge_changes(eligible, prior_fact), "changes")
    written = attach_ward_version(changes.select("merge_pos", "new.*"), dates, keep=["merge_pos"])
    replaced = attach_ward_version(changes.where(F.col("old").isNotNull()).select("merge_pos", "old.*"), dates, keep=["merge_pos"])
    by = ("merge_pos",)
    changed = materialize(check_counts(written, by).unionByName(check_counts(replaced, by, sign=-1)), "check_counts")
    before = state.newest("counts", batch_id)
    if before is None:
        before = check_counts(prior_fact) if prior_fact is not None else changed.drop("merge_pos").limit(0)
    merges = schedule.where(F.col("merge_pos").isNotNull()).select("merge_pos", F.col("merge_file").alias("landed_file"), "merge_at").distinct()
    report = reports_by_merge(before, changed, merges, dimension)
    state.write_batch("quality", batch_id, report.drop("merge_pos").withColumn("batch_id", F.lit(batch_id)))
    state.write_batch("counts", batch_id, add_counts(before, changed.drop("merge_pos")).coalesce(1))


def start_refresh_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                         dates: list[dt.date], max_files_per_trigger: int | None = None,
                         fail_on_error: bool = False):
    """Streaming refresh: raw append per file, and per daily file staging,
    dimension rebuild, fact merge and quality report. One micro-batch runs at
    a time; progress is checkpointed and every state change is keyed by the
    batch id, so a restart neither loads a file twice nor skips one."""
    state = StreamState(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(state, batch, batch_id, dates, fail_on_error)

    return (landed_stream(spark, landing_dir, max_files_per_trigger).writeStream
            .foreachBatch(process).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def quality_reports(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The stored quality reports, seven rows for each daily file."""
    return StreamState(spark, state_dir).table_upto("quality", 2**62)


def current_fact(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The fact table after the last committed micro-batch."""
    st = StreamState(spark, state_dir).latest_before(2**62)
    return spark.read.parquet(st["fact_path"]).select(*FACT_COLUMNS) if st and st["fact_path"] else None


def current_raw(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The raw table after the last committed micro-batch."""
    raw = StreamState(spark, state_dir).table_upto("raw", 2**62)
    return raw.select(*RAW_BUSINESS_COLUMNS, "landed_file") if raw is not None else None


def current_dimension(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The ward dimension after the last committed micro-batch that rebuilt it."""
    st = StreamState(spark, state_dir).latest_before(2**62)
    return spark.read.parquet(st["dim_path"]) if st and st["dim_path"] else None
