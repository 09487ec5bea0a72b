"""Column expressions used by the jobs: cleaning, safe casts and measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from civicpulse.functions.cleaning import canonical_status, normalize_code, trim_text
from civicpulse.functions.casting import safe_double, safe_int, safe_timestamp, strict_int
from civicpulse.functions.measures import (
    calendar_days,
    classify_trend,
    local_time,
    percent_of,
    version_key,
    year_of,
    year_range,
)

__all__ = [
    "calendar_days", "canonical_status", "classify_trend", "local_time", "normalize_code", "percent_of",
    "safe_double", "safe_int", "safe_timestamp",
    "strict_int", "trim_text", "version_key", "year_of", "year_range",
]
