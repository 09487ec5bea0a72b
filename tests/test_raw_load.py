"""First appearance of version keys over landed files."""

from pyspark.sql import functions as F

from civicpulse.operators.raw_load import first_appearance


def test_only_keys_of_several_files_are_shuffled(spark):
    keys = [("a", "1", 1), ("a", "1", 1), ("a", "2", 2), ("b", "1", 1), ("b", "1", 3), (None, "1", 1), (None, "1", 2)] + [(f"c{n}", "1", 2) for n in range(40)]
    rows = spark.createDataFrame(keys, "sr_number string, last_modified_date string, file_pos int").repartition(4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = first_appearance(rows.withColumn("before", F.spark_partition_id())).withColumn("after", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r["sr_number"] or "", r["last_modified_date"], r["file_pos"]) for r in found) == sorted((k or "", m, p) for k, m, p in keys)
    assert [(r["sr_number"], r["file_pos"]) for r in found if not r["appended"]] == [("b", 3)]
    assert all(r["before"] == r["after"] for r in found if r["sr_number"] != "b")
