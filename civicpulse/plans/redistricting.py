"""Boundary jobs: loading ward maps, parsing them, and assigning requests to wards.

The 'current' map is the one in force from the change date; the 'old' map
before it. Requests record the ward in force when they were created; these
jobs compare that with the ward whose boundary actually contains the point.
"""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions import local_time, percent_of, year_of, year_range
from civicpulse.operators.spatial import assign_wards, geometry_summary, grid_index, load_boundaries
from civicpulse.plans.fact_sql import fact_sql, percent_sql
from civicpulse.session import new_work_dir, read_parquet
from civicpulse.sinks import replace_table
from civicpulse.sources.tables import current_change_dates, fact_table


def boundaries(spark: SparkSession, data_dir: str, map_name: str | None = None) -> DataFrame:
    """Boundary records with integer wards (lazy); one map or both."""
    shapes = read_parquet(spark, data_dir, "ward_shapes")
    if map_name is not None:
        shapes = shapes.where(F.col("map_name") == map_name)
    return load_boundaries(shapes)


def boundary_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write one boundary table per map, each replaced whole, and return all of them.

    Every ward number is checked before anything is written, so a bad record
    fails the job with no table changed.
    """
    loaded = boundaries(spark, data_dir)
    # Raises on a non-integer ward before any write; there are as many rows as maps.
    names = sorted(r["map_name"] for r in loaded.groupBy("map_name").agg(F.count("ward")).collect())
    root = warehouse or new_work_dir(spark, "warehouse")
    out = None
    for name in names:
        table = replace_table(loaded.where(F.col("map_name") == name), f"{root}/ward_boundaries_{quote(name, safe='')}")
        out = table if out is None else out.unionByName(table)
    return loaded if out is None else out


# Grid indexes already built in this process, keyed by session, boundary table
# path, its modification time and the map. The index is a stored table derived
# from the fixed-size ward map, so jobs in one session can share it.
_INDEXES: dict = {}


def ward_index(spark: SparkSession, data_dir: str, map_name: str | None = None):
    """The grid index of one map (or both), built once per session and input."""
    path = os.path.join(data_dir, "ward_shapes.parquet")
    stamp = os.path.getmtime(path) if os.path.exists(path) else None
    key = (spark.sparkContext.applicationId, id(spark._jsparkSession), path, stamp, map_name)
    if stamp is None or key not in _INDEXES:
        index = grid_index(boundaries(spark, data_dir, map_name))
        if stamp is None:
            return index
        _INDEXES[key] = index
    return _INDEXES[key]


def geometry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon, ring and vertex counts and the bounding box of every boundary."""
    return geometry_summary(boundaries(spark, data_dir))


def located_requests(spark: SparkSession, data_dir: str, columns: list[str],
                     years: tuple[int, int] | None = None) -> DataFrame:
    """Fact rows (only `columns` plus the coordinates) having both coordinates."""
    cols = list(dict.fromkeys(columns + ["latitude", "longitude"]))
    return fact_table(spark, data_dir, cols, years).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _point_in_map(spark: SparkSession, data_dir: str, map_name: str, out: str) -> DataFrame:
    index = ward_index(spark, data_dir, map_name)
    pts = located_requests(spark, data_dir, ["sr_number", "ward", "created_date"]).select(
        "sr_number", F.col("ward").alias("recorded_ward"), "created_date", "latitude", "longitude")
    assigned = assign_wards(pts, index, out="_wards")
    return assigned.select("sr_number", "recorded_ward", "created_date",
                           F.explode_outer("_wards").alias(out))


def point_in_current_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located request paired with the current-map ward containing it (NULL if none)."""
    return _point_in_map(spark, data_dir, "current", "current_ward")


def point_in_old_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located request paired with the old-map ward containing it (NULL if none)."""
    return _point_in_map(spark, data_dir, "old", "old_ward")


def _current_pairings(spark: SparkSession, data_dir: str, first_year: int, last_year: int) -> DataFrame:
    """(request_year, recorded ward, current ward) per pairing of a located
    request created in the years with a containing current ward (or NULL)."""
    index = ward_index(spark, data_dir, "current")
    pts = (located_requests(spark, data_dir, ["created_date", "ward"], (first_year, last_year))
           .where(year_range("created_date", first_year, last_year))
           .select(year_of("created_date").alias("request_year"), "ward", "latitude", "longitude"))
    assigned = assign_wards(pts, index, out="_wards")
    return assigned.select("request_year", "ward", F.explode_outer("_wards").alias("current_ward"))


def redistricting_volume_shift(spark: SparkSession, data_dir: str, first_year: int = 2022,
                               last_year: int = 2024) -> DataFrame:
    """Yearly volume per recorded ward against the volume the current map assigns.

    The pairings are counted first; each of these few groups then adds to its
    recorded ward on the historical side and to its current ward on the other. Wards seen only on the current side are left out; a ward
    with no current-map volume gets NULLs, not zero.
    """
    pairs = _current_pairings(spark, data_dir, first_year, last_year).groupBy(
        "request_year", "ward", "current_ward").agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select("request_year", "n", F.explode(F.array(
        F.struct(F.col("ward").alias("w"), F.lit(True).alias("hist")),
        F.struct(F.col("current_ward").alias("w"), F.lit(False).alias("hist")),
    )).alias("s")).where(F.col("s.w").isNotNull())
    counts = sides.groupBy("request_year", F.col("s.w").alias("ward")).agg(
        F.sum(F.when(F.col("s.hist"), F.col("n")).otherwise(0)).alias("historical_request_volume"),
        F.sum(F.when(F.col("s.hist"), 0).otherwise(F.col("n"))).alias("_cur"),
    ).where(F.col("historical_request_volume") > 0)
    current = F.when(F.col("_cur") > 0, F.col("_cur"))
    diff = current - F.col("historical_request_volume")
    return counts.select(
        "request_year", "ward", "historical_request_volume",
        current.alias("current_map_request_volume"),
        diff.alias("volume_difference"),
        percent_of(diff, F.col("historical_request_volume")).alias("volume_difference_percent"),
    ).orderBy("request_year", F.abs(F.col("volume_difference_percent")).desc_nulls_last(), "ward")


def current_map_volume(spark: SparkSession, data_dir: str, first_year: int = 2022,
                       last_year: int = 2024) -> DataFrame:
    """Yearly request volume per current-map ward, whatever ward the requests record."""
    pairs = _current_pairings(spark, data_dir, first_year, last_year).where(F.col("current_ward").isNotNull())
    return pairs.groupBy("request_year", F.col("current_ward").alias("ward")).agg(
        F.count(F.lit(1)).alias("current_map_request_volume"))


def unassigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located requests lying in no current-map ward or in more than one."""
    index = ward_index(spark, data_dir, "current")
    pts = located_requests(spark, data_dir, ["sr_number"]).select("sr_number", "latitude", "longitude")
    assigned = assign_wards(pts, index, out="_wards")
    return (assigned.select("sr_number", "latitude", "longitude", F.size("_wards").cast("bigint").alias("matches"))
            .where(F.col("matches") != 1))


def ward_reassignment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many located requests each old ward passes to each current ward, and
    their share of the old ward's requests. Points in no current ward count
    under NULL; where current wards overlap, a request counts for each."""
    pts = located_requests(spark, data_dir, [])
    old = assign_wards(pts, ward_index(spark, data_dir, "old"), out="_old").select(
        "latitude", "longitude", F.explode("_old").alias("old_ward"))
    both = assign_wards(old, ward_index(spark, data_dir, "current"), out="_current")
    # Rows with the same wards are counted before overlapping wards multiply them.
    groups = both.groupBy("old_ward", F.array_sort("_current").alias("_current")).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.withColumn("_total", F.sum("n").over(Window.partitionBy("old_ward")))
    flows = groups.select("old_ward", "_total", "n", F.explode_outer("_current").alias("current_ward")).groupBy(
        "old_ward", "current_ward").agg(F.sum("n").alias("requests"), F.max("_total").alias("_total"))
    return flows.select("old_ward", "current_ward", "requests",
                        percent_of("requests", "_total").alias("old_ward_percent"))


def map_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and map in force, the share of located requests whose recorded
    ward's boundary in that map actually contains the point."""
    dates = current_change_dates(spark, data_dir)
    index = ward_index(spark, data_dir)
    fact = located_requests(spark, data_dir, ["ward", "created_date"]).where(
        F.col("ward").isNotNull() & F.col("created_date").isNotNull())
    # The earliest change date splits the maps; with no change the current map
    # is the one in force throughout.
    if dates:
        change = local_time(min(dates))
        in_force = F.when(F.col("created_date") < change, F.lit("old")).otherwise(F.lit("current"))
    else:
        in_force = F.lit("current")
    pts = fact.select(year_of("created_date").alias("request_year"), in_force.alias("boundary_version"),
                      "ward", "latitude", "longitude")
    assigned = assign_wards(pts, index, out="_wards", map_col="boundary_version")
    return assigned.groupBy("request_year", "boundary_version").agg(
        F.count(F.lit(1)).alias("located_requests"),
        F.count_if(F.array_contains("_wards", F.col("ward"))).alias("agreeing_requests"),
    ).withColumn("agreement_percent", percent_of("agreeing_requests", "located_requests"))


# --- The same jobs in plain SQL over request_versions, map_changes and ward_shapes. ---
# Containment is stated directly: every ring edge of every ward whose bounding
# box holds the point is tested with the crossing-number rule.

SHAPES_SQL = """shapes AS (
  SELECT map_name, CAST(trim(ward) AS INTEGER) AS ward,
         CASE json_extract_string(the_geom, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(the_geom, '$.coordinates') AS DOUBLE[][][])]
           ELSE CAST(json_extract(the_geom, '$.coordinates') AS DOUBLE[][][][]) END AS g
  FROM ward_shapes
),
rings AS (SELECT map_name, ward, unnest(flatten(g)) AS ring FROM shapes),
edges AS (
  SELECT map_name, ward, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM rings, range(1, len(ring)) AS t(i)
),
boxes AS (
  SELECT map_name, ward, min(least(x1, x2)) AS x0, max(greatest(x1, x2)) AS x9,
         min(least(y1, y2)) AS y0, max(greatest(y1, y2)) AS y9
  FROM edges GROUP BY map_name, ward
)"""


def containing_sql(points: str, map_filter: str) -> str:
    """CTEs ending in `hits`: (pid, ward) for every point of `points` (with
    pid, longitude, latitude) inside a ward of the maps selected by
    `map_filter` (a condition on b.map_name / p columns)."""
    return f"""cand AS (
  SELECT p.pid, p.longitude, p.latitude, b.map_name, b.ward FROM {points} p JOIN boxes b
    ON p.longitude BETWEEN b.x0 AND b.x9 AND p.latitude BETWEEN b.y0 AND b.y9 AND {map_filter}
),
tested AS (
  SELECT c.pid, c.map_name, c.ward,
         sum(CASE WHEN (e.y1 > c.latitude) <> (e.y2 > c.latitude)
                   AND c.longitude < (e.x2 - e.x1) * (c.latitude - e.y1) / (e.y2 - e.y1) + e.x1
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (c.latitude - e.y1) - (e.y2 - e.y1) * (c.longitude - e.x1) = 0
                 AND c.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM cand c JOIN edges e ON e.map_name = c.map_name AND e.ward = c.ward
  GROUP BY c.pid, c.map_name, c.ward
),
hits AS (SELECT pid, map_name, ward FROM tested WHERE crossings % 2 = 1 AND NOT on_edge)"""


def located_sql(columns: list[str], extra_where: str = "TRUE") -> str:
    cols = list(dict.fromkeys(columns + ["latitude", "longitude"]))
    return f"""{fact_sql(cols)},
located AS (
  SELECT row_number() OVER () AS pid, * FROM (SELECT {", ".join(cols)} FROM fact)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {extra_where}
)"""


def _point_in_map_sql(map_name: str, out: str) -> str:
    return f"""{located_sql(["sr_number", "ward", "created_date"])},
{SHAPES_SQL},
{containing_sql("located", f"b.map_name = '{map_name}'")}
SELECT l.sr_number, l.ward AS recorded_ward, l.created_date, h.ward AS {out}
FROM located l LEFT JOIN hits h ON h.pid = l.pid"""


POINT_IN_CURRENT_WARD_SQL = _point_in_map_sql("current", "current_ward")
POINT_IN_OLD_WARD_SQL = _point_in_map_sql("old", "old_ward")

_PAIRINGS_SQL = f"""{located_sql(["created_date", "ward"], "year(created_date) BETWEEN 2022 AND 2024")},
{SHAPES_SQL},
{containing_sql("located", "b.map_name = 'current'")},
pairs AS (
  SELECT CAST(year(l.created_date) AS BIGINT) AS request_year, l.ward, h.ward AS current_ward
  FROM located l LEFT JOIN hits h ON h.pid = l.pid
)"""

REDISTRICTING_VOLUME_SHIFT_SQL = f"""{_PAIRINGS_SQL},
hist AS (SELECT request_year, ward, count(*) AS historical_request_volume FROM pairs
         WHERE ward IS NOT NULL GROUP BY ALL),
cur AS (SELECT request_year, current_ward AS ward, count(*) AS current_map_request_volume FROM pairs
        WHERE current_ward IS NOT NULL GROUP BY ALL)
SELECT h.request_year, h.ward, h.historical_request_volume, c.current_map_request_volume,
       c.current_map_request_volume - h.historical_request_volume AS volume_difference,
       {percent_sql("(c.current_map_request_volume - h.historical_request_volume)", "h.historical_request_volume")} AS volume_difference_percent
FROM hist h LEFT JOIN cur c ON c.request_year = h.request_year AND c.ward = h.ward
ORDER BY h.request_year, abs(volume_difference_percent) DESC NULLS LAST, h.ward"""

CURRENT_MAP_VOLUME_SQL = f"""{_PAIRINGS_SQL}
SELECT request_year, current_ward AS ward, count(*) AS current_map_request_volume FROM pairs
WHERE current_ward IS NOT NULL GROUP BY ALL"""

WARD_REASSIGNMENT_FLOWS_SQL = f"""{located_sql([])},
{SHAPES_SQL},
{containing_sql("located", "b.map_name IN ('old', 'current')")},
olds AS (SELECT pid, ward FROM hits WHERE map_name = 'old'),
totals AS (SELECT ward, count(*) AS n FROM olds GROUP BY ward)
SELECT o.ward AS old_ward, c.ward AS current_ward, count(*) AS requests,
       {percent_sql("count(*)", "any_value(t.n)")} AS old_ward_percent
FROM olds o JOIN totals t ON t.ward = o.ward LEFT JOIN hits c ON c.pid = o.pid AND c.map_name = 'current'
GROUP BY o.ward, c.ward"""

UNASSIGNED_POINTS_SQL = f"""{located_sql(["sr_number"])},
{SHAPES_SQL},
{containing_sql("located", "b.map_name = 'current'")}
SELECT * FROM (
  SELECT l.sr_number, l.latitude, l.longitude, count(h.ward) AS matches
  FROM located l LEFT JOIN hits h ON h.pid = l.pid GROUP BY l.pid, l.sr_number, l.latitude, l.longitude
) WHERE matches <> 1"""

MAP_AGREEMENT_SQL = f"""{located_sql(["ward", "created_date"], "ward IS NOT NULL AND created_date IS NOT NULL")},
{SHAPES_SQL},
forced AS (
  SELECT l.*, CASE WHEN l.created_date < (SELECT CAST(min(CAST(effective_from AS DATE)) AS TIMESTAMP)
                                          FROM map_changes WHERE boundary_version = 'current')
                   THEN 'old' ELSE 'current' END AS boundary_version
  FROM located l
),
{containing_sql("forced", "b.map_name = p.boundary_version AND b.ward = p.ward")}
SELECT CAST(year(f.created_date) AS BIGINT) AS request_year, f.boundary_version,
       count(*) AS located_requests, count(h.pid) AS agreeing_requests,
       {percent_sql("count(h.pid)", "count(*)")} AS agreement_percent
FROM forced f LEFT JOIN hits h ON h.pid = f.pid
GROUP BY ALL"""

GEOMETRY_PARSE_SQL = f"""WITH {SHAPES_SQL},
pos AS (SELECT map_name, ward, g, flatten(flatten(g)) AS p FROM shapes)
SELECT map_name, ward, CAST(len(g) AS INTEGER) AS polygon_count, CAST(len(flatten(g)) AS INTEGER) AS ring_count,
       CAST(len(p) AS BIGINT) AS vertex_count,
       list_min([q[1] for q in p]) AS min_lon, list_min([q[2] for q in p]) AS min_lat,
       list_max([q[1] for q in p]) AS max_lon, list_max([q[2] for q in p]) AS max_lat
FROM pos"""

BOUNDARY_LOAD_SQL = """SELECT map_name, CAST(trim(ward) AS INTEGER) AS ward, the_geom AS geometry_json FROM ward_shapes"""
