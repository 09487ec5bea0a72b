"""Point-in-polygon assignment of requests to ward boundaries.

Ward shapes are GeoJSON Polygons or MultiPolygons (longitude first). A point
is inside a ward when it lies inside an outer ring and outside that ring's
holes, the boundary itself excluded. The test is the crossing-number rule: a
ray from the point towards +x crosses the rings an odd number of times
(M. Shimrat, "Algorithm 112: Position of point relative to polygon", CACM
1962), and the point lies on no edge.

Spark has no spatial join, and a theta join on containment would compare
every point with every ward. Instead the shapes are turned into a grid
index: for each cell of a fixed grid and each ward whose outline can matter
there, the edges lying in the cell's latitude band and reaching its right
side. A cell that no edge touches is wholly inside or wholly outside the
ward, so it keeps only a 'full' flag (or is dropped). Points then equi-join
the index on their cell and run the test on a handful of edges. The index
depends on the map and the cell size only, never on the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.casting import strict_int
from civicpulse.session import materialize

# The grid has about this many cells along the longer side of the map's
# bounding box, so the index size depends on the map's shape, not its scale.
CELLS_ACROSS = 128
# The index is broadcast only while its estimated size stays below this many
# bytes (about 40 bytes per cell row and 32 per stored edge); above it the
# points and the index are shuffled on the cell instead.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"


def parse_geometry(the_geom: Column) -> Column:
    """GeoJSON text to polygons -> rings -> positions -> [x, y].

    A Polygon becomes a one-polygon list. Anything that is not a valid
    Polygon or MultiPolygon (unknown type, unreadable coordinates, a ring
    with fewer than four positions or not closed, a position without two
    numbers) fails the job.
    """
    gtype = F.get_json_object(the_geom, "$.type")
    coords = F.get_json_object(the_geom, "$.coordinates")
    polys = (F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON_TYPE)))
             .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_TYPE)))
    def ring_ok(r):
        return (F.size(r) >= 4) & (r[0] == F.element_at(r, -1)) & F.forall(
            r, lambda p: (F.size(p) >= 2) & p[0].isNotNull() & p[1].isNotNull())

    valid = (polys.isNotNull() & (F.size(polys) > 0)
             & F.forall(polys, lambda poly: (F.size(poly) > 0) & F.forall(poly, ring_ok)))
    return F.when(valid, polys).otherwise(F.raise_error(
        F.concat(F.lit("invalid boundary geometry: "), F.substring(F.coalesce(the_geom, F.lit("NULL")), 1, 80)))
    ).cast(MULTIPOLYGON_TYPE)


def load_boundaries(shapes: DataFrame) -> DataFrame:
    """(map_name, ward, geometry_json) with the ward text read strictly as an integer."""
    return shapes.select("map_name", strict_int("ward", "ward").alias("ward"),
                         F.col("the_geom").alias("geometry_json"))


def geometry_summary(boundaries: DataFrame) -> DataFrame:
    """Polygon, ring and vertex counts and the bounding box of each boundary."""
    polys = parse_geometry(F.col("geometry_json"))
    with_geom = boundaries.select("map_name", "ward", polys.alias("g"))
    positions = F.flatten(F.flatten(F.col("g")))
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    return with_geom.select(
        "map_name", "ward",
        F.size("g").cast("int").alias("polygon_count"),
        F.size(F.flatten(F.col("g"))).cast("int").alias("ring_count"),
        F.size(positions).cast("bigint").alias("vertex_count"),
        F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"),
    )


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """One row per ring edge: map_name, ward, x1, y1, x2, y2, and the ward's
    least longitude (west_x)."""
    g = boundaries.select("map_name", "ward", parse_geometry(F.col("geometry_json")).alias("g"))
    west = F.array_min(F.transform(F.flatten(F.flatten("g")), lambda p: p[0]))
    rings = g.select("map_name", "ward", west.alias("west_x"), F.explode(F.flatten("g")).alias("ring"))
    n = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, n - 1).alias("a"), F.slice("ring", 2, n - 1).alias("b"))
    e = rings.select("map_name", "ward", "west_x", F.explode(pairs).alias("e"))
    return e.select("map_name", "ward", "west_x",
                    F.col("e.a")[0].alias("x1"), F.col("e.a")[1].alias("y1"),
                    F.col("e.b")[0].alias("x2"), F.col("e.b")[1].alias("y2"))


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _crossings(edges: Column, px: Column, py: Column) -> Column:
    """Number of edges a ray from (px, py) towards +x crosses."""
    def step(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return acc + F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))
    return F.aggregate(edges, F.lit(0), step)


def _on_edge(edges: Column, px: Column, py: Column) -> Column:
    """Whether (px, py) lies exactly on one of the edges."""
    def hit(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0)
                & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))
    return F.exists(edges, hit)


def contains(entry: Column, px: Column, py: Column) -> Column:
    """Whether an index entry (full flag and edges) contains the point."""
    edges = entry["edges"]
    return entry["full"] | (((_crossings(edges, px, py) % 2) == 1) & ~_on_edge(edges, px, py))


class WardIndex:
    """A grid index of ward boundaries, the cell size it was built with, and
    its measured size (cell rows, stored edges)."""

    def __init__(self, cells: DataFrame, cell: float, rows: int = 0, edges: int = 0):
        self.cells, self.cell, self.rows, self.edges = cells, cell, rows, edges

    def estimated_bytes(self) -> int:
        return 40 * self.rows + 32 * self.edges


def grid_index(boundaries: DataFrame, cell: float | None = None) -> WardIndex:
    """Grid index: one row per (map_name, cx, cy) with entries, an array of
    struct<ward, full, edges> for the wards the cell's points must be tested
    against. Without `cell`, the size is the map's longer side / CELLS_ACROSS
    (one small aggregate over the edges). The edges and the finished index
    are materialized once, since the index is sized and then joined."""
    edges = materialize(boundary_edges(boundaries))
    if cell is None:
        box = edges.agg(F.min(F.least("x1", "x2")), F.max(F.greatest("x1", "x2")),
                        F.min(F.least("y1", "y2")), F.max(F.greatest("y1", "y2"))).first()
        span = max((box[1] - box[0]) if box[0] is not None else 0.0, (box[3] - box[2]) if box[2] is not None else 0.0)
        cell = span / CELLS_ACROSS if span > 0 else 1.0
    e = edges.withColumnRenamed("west_x", "_wx0")
    cy = F.explode(F.sequence(_cell(F.least("y1", "y2"), cell), _cell(F.greatest("y1", "y2"), cell)))
    e = e.select("*", cy.alias("cy"))
    cx = F.explode(F.sequence(_cell(F.col("_wx0"), cell), _cell(F.greatest("x1", "x2"), cell)))
    e = e.select("*", cx.alias("cx"))
    cell_x1 = (F.col("cx") + 1) * F.lit(cell)
    touches_cell = F.least("x1", "x2") <= cell_x1
    per_cell = e.groupBy("map_name", "ward", "cx", "cy").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.count_if(touches_cell).alias("_touching"),
    )
    cx_mid = (F.col("cx") + F.lit(0.5)) * F.lit(cell)
    cy_mid = (F.col("cy") + F.lit(0.5)) * F.lit(cell)
    centre_inside = (_crossings(F.col("edges"), cx_mid, cy_mid) % 2) == 1
    boundary = F.col("_touching") > 0
    entries = per_cell.where(boundary | centre_inside).select(
        "map_name", "cx", "cy",
        F.struct(F.col("ward"), (~boundary).alias("full"),
                 F.when(boundary, F.col("edges")).otherwise(
                     F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")).alias("edges")
                 ).alias("entry"))
    cells = materialize(entries.groupBy("map_name", "cx", "cy").agg(F.collect_list("entry").alias("entries")))
    size = cells.agg(F.count(F.lit(1)),
                     F.sum(F.aggregate("entries", F.lit(0), lambda acc, x: acc + F.size(x["edges"])))).first()
    return WardIndex(cells, cell, int(size[0] or 0), int(size[1] or 0))


def assign_wards(points: DataFrame, index: WardIndex, lon: str = "longitude", lat: str = "latitude",
                 out: str = "wards", map_col: str | None = None) -> DataFrame:
    """Add `out`: the wards of the index whose geometry contains each point.

    `index` must hold one map (or pass map_col, the name of a point column
    that selects the map per point). Points left-join the index on their cell,
    so points outside every cell keep an empty list; the join is a broadcast
    hash join when the index is checked to be small.
    """
    cell = index.cell
    idx = index.cells.select(F.col("map_name").alias("_map"), F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), "entries")
    if index.estimated_bytes() <= MAX_BROADCAST_BYTES:
        idx = F.broadcast(idx)
    p = points.withColumn("_pcx", _cell(F.col(lon), cell)).withColumn("_pcy", _cell(F.col(lat), cell))
    cond = (p["_pcx"] == idx["_cx"]) & (p["_pcy"] == idx["_cy"])
    if map_col is not None:
        cond = cond & (p[map_col] == idx["_map"])
    joined = p.join(idx, cond, "left")
    px, py = F.col(lon), F.col(lat)
    matched = F.coalesce(F.transform(F.filter(F.col("entries"), lambda e: contains(e, px, py)),
                                     lambda e: e["ward"]), F.array().cast("array<int>"))
    return joined.withColumn(out, matched).drop("_pcx", "_pcy", "_map", "_cx", "_cy", "entries")
