"""What merges write and replace."""

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.operators.changes import merge_changes
from civicpulse.schema import STAGED_COLUMNS
from civicpulse.operators.staging import stage_requests
from tests.builders import LANDED, request


def _eligible(spark, writes):
    """Staged rows with the merge that takes them in; `city` holds the partition each starts in."""
    rows = [request(sr_number=key, status=status, last_modified_date=dt.datetime(2024, 1, day).isoformat(timespec="milliseconds"),
                    landed_file=str(merge)) for key, status, day, merge in writes]
    raw = spark.createDataFrame([tuple(r[f.name] for f in LANDED.fields) for r in rows], LANDED).repartition(4)
    staged = stage_requests(raw, carry=["landed_file"]).withColumn("city", F.spark_partition_id().cast("string"))
    return staged.select(*STAGED_COLUMNS, F.col("landed_file").cast("int").alias("merge_pos"), F.col("landed_file").alias("merge_file"),
                         (F.col("landed_file") == "1").alias("full_build"))


def test_only_requests_written_again_are_shuffled(spark):
    once = [(f"c{n}", "Open", 1, 1 + n % 2) for n in range(40)]
    again = [("a", "Open", 1, 1), ("a", "Completed", 3, 2), ("b", "Open", 2, 2), ("b", "Canceled", 3, 2)]
    unnumbered = [(None, "Open", 1, 1), (None, "Open", 2, 1), (None, "Open", 3, 2)]
    found = merge_changes(_eligible(spark, once + again + unnumbered)).withColumn("at", F.spark_partition_id().cast("string")).collect()
    written = {(r["sr_number"], r["merge_pos"], r["new"]["status"].lower(), r["old"] and r["old"]["status"].lower()) for r in found}
    assert len(found) == len(written) == 45
    assert written == {*((k, m, s.lower(), None) for k, s, _, m in once), ("a", 1, "open", None), ("a", 2, "completed", "open"),
                       ("b", 2, "canceled", None), (None, 1, "open", None), (None, 2, "open", None)}
    assert all(r["at"] == r["new"]["city"] for r in found if r["sr_number"] and r["sr_number"].startswith("c"))


def test_rows_of_the_fact_before_are_replaced(spark):
    prior = _eligible(spark, [("a", "Open", 1, 1), ("z", "Open", 1, 1)]).select(*STAGED_COLUMNS)
    found = merge_changes(_eligible(spark, [("a", "Completed", 2, 2), ("b", "Open", 2, 2)]), prior).collect()
    assert {(r["sr_number"], r["new"]["status"].lower(), r["old"] and r["old"]["status"].lower()) for r in found} == {
        ("a", "completed", "open"), ("b", "open", None)}
