"""Point-in-polygon assignment on hand-made shapes, and the redistricting rules."""

import json

import pytest

from civicpulse.operators.spatial import assign_wards, geometry_summary, grid_index, load_boundaries
from civicpulse.plans import redistricting
from tests.builders import polygon_json, request, square, write_folder

# A square with a square hole, and a concave part with a notch at the top.
MULTI = json.dumps({"type": "MultiPolygon", "coordinates": [
    [square(0, 0, 10, 10), square(4, 4, 6, 6)],
    [[[20, 0], [30, 0], [30, 10], [25, 5], [20, 10], [20, 0]]],
]})
INSIDE = [(1, 1), (2, 4), (22, 5)]
OUTSIDE = [(5, 5), (25, 8), (15, 5)]
ON_BOUNDARY = [(0, 5), (10, 10), (4, 5)]


def _boundaries(spark, geoms):
    shapes = spark.createDataFrame([("current", w, g) for w, g in geoms], "map_name string, ward string, the_geom string")
    return load_boundaries(shapes)


@pytest.mark.parametrize("cell", [0.7, 1.0, 3.0, 50.0, None])
def test_hole_concave_and_boundary_cases(spark, cell):
    index = grid_index(_boundaries(spark, [("9", MULTI)]), cell=cell)
    pts = INSIDE + OUTSIDE + ON_BOUNDARY
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "longitude double, latitude double")
    got = {(r["longitude"], r["latitude"]): r["wards"] for r in assign_wards(df, index).collect()}
    for p in INSIDE:
        assert got[(float(p[0]), float(p[1]))] == [9], p
    for p in OUTSIDE + ON_BOUNDARY:
        assert got[(float(p[0]), float(p[1]))] == [], p


def test_overlapping_polygons_give_several_wards(spark):
    geoms = [("1", polygon_json(square(0, 0, 10, 10))), ("2", polygon_json(square(5, 5, 15, 15)))]
    index = grid_index(_boundaries(spark, geoms), cell=2.0)
    df = spark.createDataFrame([(7.0, 7.0), (1.0, 1.0), (20.0, 20.0)], "longitude double, latitude double")
    got = {(r[0], r[1]): sorted(r["wards"]) for r in assign_wards(df, index).collect()}
    assert got == {(7.0, 7.0): [1, 2], (1.0, 1.0): [1], (20.0, 20.0): []}


def test_geometry_summary_counts_and_box(spark):
    row = geometry_summary(_boundaries(spark, [("09", MULTI)])).first()
    assert (row["ward"], row["polygon_count"], row["ring_count"], row["vertex_count"]) == (9, 2, 3, 16)
    assert (row["min_lon"], row["min_lat"], row["max_lon"], row["max_lat"]) == (0.0, 0.0, 30.0, 10.0)


def test_invalid_geometry_fails(spark):
    bad = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1]]]})
    with pytest.raises(Exception):
        geometry_summary(_boundaries(spark, [("1", bad)])).collect()


def test_boundary_load_fails_without_writing_on_bad_ward(spark, tmp_path):
    d = write_folder(spark, [request(sr_number="A")], shapes=[("current", " 07 ", polygon_json(square(0, 0, 1, 1))),
                                                              ("old", "x7", polygon_json(square(0, 0, 1, 1)))])
    with pytest.raises(Exception):
        redistricting.boundary_load(spark, d, warehouse=str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_boundary_load_reads_padded_wards(spark, tmp_path):
    d = write_folder(spark, [request(sr_number="A")], shapes=[("current", " 07 ", polygon_json(square(0, 0, 1, 1))),
                                                              ("old", "7", polygon_json(square(0, 0, 2, 2)))])
    rows = redistricting.boundary_load(spark, d, warehouse=str(tmp_path)).collect()
    assert sorted((r["map_name"], r["ward"]) for r in rows) == [("current", 7), ("old", 7)]
    assert (tmp_path / "ward_boundaries_current").exists() and (tmp_path / "ward_boundaries_old").exists()


def test_redistricting_null_and_drop_rules(spark):
    # Ward 1 covers x in [0, 10), ward 2 covers [10, 20); ward 3 exists only on paper.
    shapes = [("current", "1", polygon_json(square(0, 40, 10, 50))),
              ("current", "2", polygon_json(square(10, 40, 20, 50))),
              ("current", "3", polygon_json(square(100, 40, 110, 50)))]
    rows = []
    for i in range(4):  # recorded ward 1, located in ward 1
        rows.append(request(sr_number=f"a{i}", ward="1", latitude="45", longitude="5", created_date="2023-01-01"))
    rows.append(request(sr_number="b0", ward="2", latitude="45", longitude="5", created_date="2023-01-01"))
    for i in range(2):  # recorded ward 4, which the map does not have, located in ward 2
        rows.append(request(sr_number=f"c{i}", ward="4", latitude="45", longitude="15", created_date="2023-01-01"))
    rows.append(request(sr_number="d0", ward="1", latitude="45", longitude="50", created_date="2023-01-01"))
    d = write_folder(spark, rows, shapes=shapes)
    got = {r["ward"]: r for r in redistricting.redistricting_volume_shift(spark, d).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1]["historical_request_volume"], got[1]["current_map_request_volume"], got[1]["volume_difference"],
            got[1]["volume_difference_percent"]) == (5, 5, 0, 0.0)
    assert (got[2]["historical_request_volume"], got[2]["current_map_request_volume"],
            got[2]["volume_difference_percent"]) == (1, 2, 100.0)
    assert got[4]["current_map_request_volume"] is None and got[4]["volume_difference_percent"] is None
    unassigned = {r["sr_number"]: r["matches"] for r in redistricting.unassigned_points(spark, d).collect()}
    assert unassigned == {"d0": 0}


def test_grid_join_plan_has_no_nested_loop_and_no_python(spark, small_dir):
    df = redistricting.point_in_current_ward(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
