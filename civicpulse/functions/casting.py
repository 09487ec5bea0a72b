"""Safe and strict casts from API text to typed values.

Safe casts turn unreadable text into NULL and never drop a row. Each one
first checks the trimmed text against a strict pattern, because Spark's own
casts are more lenient (they accept '2024-03' as a timestamp and strip tabs
before reading a number).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.cleaning import trim_text

# The patterns end in \z, because $ would also match before a final newline.
# A calendar date, optionally followed by 'T' or a space and a time of day
# with an optional fraction of a second.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"
# A decimal number with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# An integer written in decimal, optionally zero-padded.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# An integer of at most nine digits, which always fits in 32 bits.
SHORT_INTEGER_PATTERN = r"^[+-]?\d{1,9}\z"


def _guarded(c, pattern: str) -> Column:
    t = trim_text(c)
    return F.when(t.rlike(pattern), t)


def safe_timestamp(c) -> Column:
    """Local time from 'YYYY-MM-DD[(T| )HH:MM:SS[.f]]'; anything else is NULL."""
    return _guarded(c, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def safe_int(c) -> Column:
    """32-bit integer from a decimal number, rounded half away from zero.

    '12.5' gives 13 and '1e1' gives 10. Text that is not a number, or a value
    outside the 32-bit range, gives NULL. The decimal(38,0) step does the
    rounding (HALF_UP on the magnitude); plain short integers, the common
    case, skip it.
    """
    t = trim_text(c)
    return (F.when(t.rlike(SHORT_INTEGER_PATTERN), t.cast("int"))
            .otherwise(F.when(t.rlike(NUMBER_PATTERN), t).try_cast("decimal(38,0)").try_cast("int")))


def safe_double(c) -> Column:
    """Double from a decimal number; anything else is NULL."""
    return _guarded(c, NUMBER_PATTERN).try_cast("double")


def strict_int(c, what: str = "value") -> Column:
    """Integer from text that must be one: fails the job on anything else.

    Surrounding spaces and leading zeros are allowed.
    """
    t = trim_text(c)
    ok = t.rlike(INTEGER_PATTERN) & t.try_cast("int").isNotNull()
    return F.when(ok, t.try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer {what}: "), F.coalesce(_as_text(c), F.lit("NULL"))))
    ).cast("int")


def _as_text(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
