"""Staging: one typed, cleaned row per raw request row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import (
    canonical_status, normalize_code, safe_double, safe_int, safe_timestamp, trim_text,
)
from civicpulse.schema import (
    DOUBLE_COLUMNS, INT_COLUMNS, STAGED_COLUMNS, TIMESTAMP_COLUMNS, TRIMMED_TEXT_COLUMNS,
)


def staged_expressions() -> dict:
    """Staged column name -> expression over the raw columns."""
    exprs = {}
    for c in TRIMMED_TEXT_COLUMNS:
        exprs[c] = trim_text(c)
    for c in TIMESTAMP_COLUMNS:
        exprs[c] = safe_timestamp(c)
    for c in INT_COLUMNS:
        exprs[c] = safe_int(c)
    for c in DOUBLE_COLUMNS:
        exprs[c] = safe_double(c)
    exprs["duplicate"] = F.col("duplicate")
    exprs["legacy_record"] = F.col("legacy_record")
    exprs["parent_sr_number"] = trim_text("parent_sr_number")
    exprs["location"] = F.col("location")
    exprs["status"] = canonical_status("status")
    exprs["sr_type"] = trim_text("sr_type")
    exprs["sr_short_code"] = normalize_code("sr_short_code")
    return exprs


def stage_requests(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Clean and type raw request rows; row-preserving, duplicates kept.

    Text is trimmed, status and code are canonicalised, and times and numbers
    are cast, with unreadable values becoming NULL. `carry` lists raw columns
    (such as landed_file) to pass through after the 37 staged ones.
    """
    exprs = staged_expressions()
    cols = [exprs[c].alias(c) for c in STAGED_COLUMNS]
    cols += [F.col(c) for c in (carry or [])]
    return raw.select(*cols)
