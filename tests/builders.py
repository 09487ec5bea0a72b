"""Tiny data folders built by tests: request rows, boundary shapes and change rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import types as T

from civicpulse.schema import RAW_RECORD_SCHEMA

LANDED = T.StructType(RAW_RECORD_SCHEMA.fields + [T.StructField("landed_file", T.StringType()),
                                                  T.StructField("landed_at", T.TimestampNTZType())])


def request(**fields):
    """One raw request row; unspecified fields are NULL."""
    row = {f.name: None for f in LANDED.fields}
    row.update({"landed_file": "daily_20240101", "landed_at": dt.datetime(2024, 1, 1, 2, 0)})
    row.update(fields)
    return row


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def polygon_json(*rings):
    return json.dumps({"type": "Polygon", "coordinates": list(rings)})


def write_folder(spark, requests, shapes=None, changes=None, cursors=None, json_records=None) -> str:
    """Write the given rows as a data folder of Parquet tables; returns its path."""
    d = tempfile.mkdtemp(prefix="civicpulse-data-")
    spark.createDataFrame([tuple(r[f.name] for f in LANDED.fields) for r in requests], LANDED) \
        .write.parquet(os.path.join(d, "request_versions.parquet"))
    changes = changes if changes is not None else [("current", "2023-05-15", None)]
    spark.createDataFrame(changes, "boundary_version string, effective_from string, note string") \
        .write.parquet(os.path.join(d, "map_changes.parquet"))
    shapes = shapes or [("current", "1", polygon_json(square(-88.0, 41.0, -87.0, 42.0)))]
    spark.createDataFrame(shapes, "map_name string, ward string, the_geom string") \
        .write.parquet(os.path.join(d, "ward_shapes.parquet"))
    cursors = cursors if cursors is not None else [("requests_daily", dt.datetime(2024, 1, 1))]
    spark.createDataFrame(cursors, "pipeline_name string, last_run_date timestamp_ntz") \
        .write.parquet(os.path.join(d, "run_cursors.parquet"))
    recs = json_records or []
    spark.createDataFrame([(dt.datetime(2024, 1, 2), 0, r) for r in recs],
                          "fetched_at timestamp_ntz, page_offset bigint, record string") \
        .write.parquet(os.path.join(d, "request_json.parquet"))
    return d
