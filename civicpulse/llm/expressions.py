"""Helper for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` and the
    functions inside it use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
