"""Measures and labels shared by the analyses."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(value) -> Column:
    """A timestamp_ntz literal of a Python date or naive datetime.

    Written as text and cast, so the wall-clock value is kept whatever the
    session or process time zone is.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_days(start, end) -> Column:
    """Signed number of midnights between two times: 23:59 to 00:01 is 1."""
    return F.datediff(_col(end), _col(start))


def year_of(c) -> Column:
    """Calendar year as a bigint."""
    return F.year(_col(c)).cast("bigint")


def year_range(c, first: int, last: int) -> Column:
    """Inclusive range of calendar years, written as a half-open time range.

    A range on the raw column (unlike year(c)) can be pushed to the scan and
    used for partition pruning.
    """
    lo = _dt.datetime(first, 1, 1)
    hi = _dt.datetime(last + 1, 1, 1)
    col = _col(c)
    return (col >= local_time(lo)) & (col < local_time(hi))


def percent_of(part, whole) -> Column:
    """100 * part / whole in double precision, rounded half away from zero to
    two decimals by the exact value of that double.

    Spark's round() on a double goes through its decimal text, so
    100*201/20000 (1.0049999...) would give 1.01, and x * 100 is itself rounded.
    The fraction of the ratio times 2**60 is a whole number without any loss, so
    the hundredths are counted in whole numbers. NULL when whole is 0 or NULL.
    """
    ratio = F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))
    size = F.abs(ratio)
    fraction = ((size - F.floor(size)) * F.lit(float(2**60))).cast("bigint").cast("decimal(20,0)")
    hundredths = F.call_function("div", fraction * F.lit(100) + F.lit(2**59), F.lit(2**60).cast("decimal(20,0)"))
    return F.signum(ratio) * (F.floor(size) * F.lit(100) + hundredths) / F.lit(100.0) + F.lit(0.0)


def classify_trend(current, previous) -> Column:
    """'No previous year', 'Improved' (lower), 'Worsened' (higher) or 'No change'."""
    cur, prev = _col(current), _col(previous)
    return (F.when(prev.isNull(), F.lit("No previous year"))
            .when(cur < prev, F.lit("Improved"))
            .when(cur > prev, F.lit("Worsened"))
            .otherwise(F.lit("No change")))


def version_key(ward, label) -> Column:
    """Ward version key such as '7-old' or '7-current'."""
    return F.concat_ws("", _col(ward).cast("string"), F.lit("-"), _col(label))
