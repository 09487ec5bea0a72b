"""Bitmaps of keys: exact for row numbers, never missing a key otherwise."""

from pyspark.sql import functions as F

from civicpulse.operators.key_filter import bitmap, key_slot, with_membership, split_repeated


def test_row_numbers_are_found_exactly(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 32769, 2**33, 2**33 + 5, 5 * 2**33 + 40_000]
    slots = bitmap(spark.createDataFrame([(n,) for n in numbers], "n long"), F.col("n"))
    asked = sorted({m for n in numbers for m in (n - 1, n, n + 1, n + 8) if m >= 0})
    found = with_membership(spark.createDataFrame([(n,) for n in asked], "n long"), slots, F.col("n"), "kept").where("kept").collect()
    assert sorted(r["n"] for r in found) == numbers


def test_no_key_is_missed(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 != 0, F.col("id")).alias("a"), F.concat(F.lit("k"), "id").alias("b"))
    slots = bitmap(rows.where("b like 'k1%'"), key_slot("a", "b"))
    tested = with_membership(rows, slots, key_slot("a", "b"), "maybe")
    assert tested.count() == 5000 and tested.where("b like 'k1%' and not maybe").count() == 0
    assert tested.where("maybe").count() < 1.1 * rows.where("b like 'k1%'").count()


def test_rows_alone_with_their_key_are_told_apart(spark):
    keys = [("a",), ("a",), *((f"k{n}",) for n in range(50))]
    single, several = split_repeated(spark.createDataFrame(keys, "key string"), "key")
    assert sorted(r["key"] for r in single.collect()) == sorted(k for k, in keys if k != "a")
    assert [r["key"] for r in several.collect()] == ["a", "a"]
