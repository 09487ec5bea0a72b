"""Results do not depend on the session time zone: all times are local wall-clock values."""

import pytest

from civicpulse.plans import resolution, volumes
from tests.sqlcheck import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (resolution.slowest_resolution_areas, resolution.SLOWEST_RESOLUTION_AREAS_SQL),
    (volumes.stale_open, volumes.STALE_OPEN_SQL),
])
def test_far_time_zone_gives_the_same_rows(spark, small_dir, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same_rows(job(spark, small_dir), small_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
