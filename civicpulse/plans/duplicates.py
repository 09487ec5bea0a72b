"""Requests filed as duplicates, traced to the request they go back to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.plans.fact_sql import fact_sql
from civicpulse.session import materialize
from civicpulse.sources.tables import fact_table

_LINK_COLUMNS = ["sr_number", "parent_sr_number"]


def follow_links(links: DataFrame) -> DataFrame:
    """The end of every chain of links, with the number of links followed.

    links: sr_number (unique) and parent. Each pass replaces every link by the
    link of the request it points to, which doubles the reach of all, so a
    chain of a million links takes twenty joins. In any pass some request of an
    open chain gets to its end; once none does, only loops are left. Requests
    in a loop or leading into one get NULL for both values.
    """
    heads = links.select(F.col("sr_number").alias("parent"), F.lit(True).alias("open"))
    state = materialize(links.join(heads, "parent", "left").select(
        "sr_number", F.col("parent").alias("end"), F.lit(1).cast("bigint").alias("steps"),
        F.coalesce("open", F.lit(False)).alias("open")), "links")
    left = state.where("open").count()
    while left:
        reach = state.select(F.col("sr_number").alias("end"), F.col("end").alias("_end"),
                             F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        moved = state.where("open").join(reach, "end").select(
            "sr_number", F.col("_end").alias("end"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("_open").alias("open"))
        state = materialize(state.where(~F.col("open")).unionByName(moved), "links")
        before, left = left, state.where("open").count()
        if left == before:
            break
    done = ~F.col("open")
    return state.select("sr_number", F.when(done, F.col("end")).alias("original_sr_number"),
                        F.when(done, F.col("steps")).alias("chain_length"))


def duplicate_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with a parent: the original its chain of parents ends at,
    the chain's length, and whether that original is a known request."""
    fact = materialize(fact_table(spark, data_dir, _LINK_COLUMNS).where(F.col("sr_number").isNotNull()), "parents")
    links = fact.where(F.col("parent_sr_number") != "").select("sr_number", F.col("parent_sr_number").alias("parent"))
    known = fact.select(F.col("sr_number").alias("original_sr_number"), F.lit(True).alias("_known"))
    return follow_links(links).join(known, "original_sr_number", "left").select(
        "sr_number", "original_sr_number", "chain_length",
        F.coalesce("_known", F.lit(False)).alias("original_known"))


# The same in plain SQL, one link at a time.
DUPLICATE_ORIGINALS_SQL = f"""WITH RECURSIVE {fact_sql(_LINK_COLUMNS).removeprefix("WITH ")},
links AS (SELECT sr_number, parent_sr_number AS parent FROM fact WHERE sr_number IS NOT NULL AND parent_sr_number <> ''),
walk AS (
  SELECT sr_number, parent AS reached, 1 AS steps, [sr_number, parent] AS seen FROM links
  UNION ALL
  SELECT w.sr_number, l.parent, w.steps + 1, list_append(w.seen, l.parent)
  FROM walk w JOIN links l ON l.sr_number = w.reached WHERE NOT list_contains(w.seen[:-2], w.reached)
),
ends AS (SELECT * FROM walk WHERE reached NOT IN (SELECT sr_number FROM links))
SELECT l.sr_number, e.reached AS original_sr_number, CAST(e.steps AS BIGINT) AS chain_length,
       e.reached IS NOT NULL AND e.reached IN (SELECT sr_number FROM fact WHERE sr_number IS NOT NULL) AS original_known
FROM links l LEFT JOIN ends e ON e.sr_number = l.sr_number"""
