"""Wards over the whole history of boundary maps.

The typed-in list of maps says from which day each one is in force. Together with
the wards of every map it makes a dimension with one validity period per ward and
map, to which requests are joined by ward and creation time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.operators.spatial import assign_wards, grid_index
from civicpulse.operators.validity import join_as_of
from civicpulse.plans.fact_sql import fact_sql
from civicpulse.plans.redistricting import SHAPES_SQL, containing_sql
from civicpulse.schema import DIMENSION_COLUMNS
from civicpulse.session import materialize, new_work_dir, read_parquet
from civicpulse.sinks import VersionedTable
from civicpulse.sources.seeds import parse_seed_lines
from civicpulse.sources.tables import fact_table

_FACT_COLUMNS = ["ward", "created_date", "latitude", "longitude"]


def map_periods(maps: DataFrame) -> DataFrame:
    """The period in which each listed map is in force: boundary_version,
    valid_from and valid_to, the day on which the next one takes over.

    An unreadable date fails the job, and so does a version or date that is missing
    or listed twice. The list has a row for each map ever drawn, so ordering it in
    one task is cheap.
    """
    text = F.col("effective_from")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    listed = materialize(maps.select("boundary_version", day.alias("valid_from")), "maps")
    rows, versions, days = listed.agg(F.count("*"), F.countDistinct("boundary_version"), F.countDistinct("valid_from")).first()
    if not rows == versions == days:
        raise ValueError("the list of maps has an invalid date, or a map or date that is missing or listed twice")
    return listed.withColumn("valid_to", F.lead("valid_from").over(Window.orderBy("valid_from")))


def map_history_dimension(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The ward dimension over all maps, stored as a whole: one row per ward and
    listed map. A map whose wards are not known yet still ends the one before it."""
    periods = map_periods(parse_seed_lines(read_parquet(spark, data_dir, "map_seed")))
    wards = read_parquet(spark, data_dir, "map_history_shapes", ["boundary_version", "ward"])
    dimension = wards.join(periods, "boundary_version").withColumn("ward_version_key", F.concat_ws("-", "ward", "boundary_version"))
    table = VersionedTable(spark, f"{warehouse or new_work_dir(spark, 'warehouse')}/dim_ward_maps")
    return table.replace(dimension.select(*DIMENSION_COLUMNS))


def map_history_volume(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Requests of every ward under each map while it was in force, as recorded on
    the requests and as their locations say.

    Recorded wards are counted by day first, so the join to the stored dimension
    sees a row for each ward and day and not for each request. Locations meet a
    grid index of the wards of the map in force.
    """
    dimension = map_history_dimension(spark, data_dir, warehouse)
    fact = fact_table(spark, data_dir, _FACT_COLUMNS).where(F.col("created_date").isNotNull())
    by_day = fact.where(F.col("ward").isNotNull()).groupBy("ward", F.to_date("created_date").alias("day")).agg(F.count("*").alias("n"))
    recorded = (join_as_of(by_day, dimension, "ward", F.col("day")).groupBy(F.col("version.ward_version_key").alias("ward_version_key"))
                .agg(F.sum("n").alias("recorded")))

    shapes = read_parquet(spark, data_dir, "map_history_shapes")
    index = grid_index(shapes.select(F.col("boundary_version").alias("map_name"), F.col("ward").cast("int").alias("ward"), F.col("the_geom").alias("geometry_json")))
    maps = dimension.select("boundary_version", "valid_from", "valid_to").distinct().collect()  # one row for each map
    created = F.col("created_date")
    in_force = F.coalesce(F.lit(None).cast("string"), *(
        F.when((created >= F.lit(m["valid_from"])) & (F.lit(m["valid_to"]).isNull() | (created < F.lit(m["valid_to"]))), F.lit(m["boundary_version"]))
        for m in maps))
    points = fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("latitude", "longitude", in_force.alias("map"))
    placed = assign_wards(points.where(F.col("map").isNotNull()), index, out="wards", map_col="map")
    located = (placed.select("map", F.explode("wards").alias("ward")).groupBy(F.concat_ws("-", "ward", "map").alias("ward_version_key"))
               .agg(F.count("*").alias("located")))
    return (dimension.join(recorded, "ward_version_key", "left").join(located, "ward_version_key", "left")
            .select("boundary_version", "ward", "valid_from", F.coalesce("recorded", F.lit(0)).alias("recorded_requests"),
                    F.coalesce("located", F.lit(0)).alias("located_requests")))


# --- The same in plain SQL over map_seed, map_history_shapes and the fact. ---

_DIMENSION_SQL = """fields AS (
  SELECT line_number, list_transform(regexp_extract_all(line, ' *("([^"]|"")*"|[^,]*)(,|$)', 1),
                                     lambda f: trim(CASE WHEN starts_with(f, '"') THEN replace(substr(trim(f), 2, length(trim(f)) - 2), '""', '"') ELSE f END)) AS f
  FROM map_seed
),
header AS (SELECT f AS names FROM fields ORDER BY line_number LIMIT 1),
maps AS (
  SELECT f[list_position(names, 'boundary_version')] AS boundary_version,
         CAST(f[list_position(names, 'effective_from')] AS DATE) AS valid_from
  FROM fields, header WHERE line_number > (SELECT min(line_number) FROM fields)
),
periods AS (SELECT *, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to FROM maps),
history AS (
  SELECT CAST(s.ward AS VARCHAR) || '-' || s.boundary_version AS ward_version_key, s.ward, s.boundary_version, p.valid_from, p.valid_to
  FROM map_history_shapes s JOIN periods p ON p.boundary_version = s.boundary_version
)"""

MAP_HISTORY_DIMENSION_SQL = f"WITH {_DIMENSION_SQL}\nSELECT * FROM history"

_MAP_SHAPES_SQL = SHAPES_SQL.replace("map_name, CAST(trim(ward) AS INTEGER) AS ward", "boundary_version AS map_name, ward").replace("ward_shapes", "map_history_shapes")

MAP_HISTORY_VOLUME_SQL = f"""{fact_sql(_FACT_COLUMNS)},
{_DIMENSION_SQL},
dated AS (
  SELECT row_number() OVER () AS pid, f.ward, f.latitude, f.longitude, p.boundary_version
  FROM fact f JOIN periods p ON f.created_date >= p.valid_from AND (p.valid_to IS NULL OR f.created_date < p.valid_to)
),
{_MAP_SHAPES_SQL},
{containing_sql("dated", "b.map_name = p.boundary_version")}
SELECT h.boundary_version, h.ward, h.valid_from,
       (SELECT count(*) FROM dated d WHERE d.boundary_version = h.boundary_version AND d.ward = h.ward) AS recorded_requests,
       (SELECT count(*) FROM hits x WHERE x.map_name = h.boundary_version AND x.ward = h.ward) AS located_requests
FROM history h"""
