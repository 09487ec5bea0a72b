"""SQL statements of the staging and fact-building rules, for cross-checking.

They restate, in plain SQL over the tables request_versions and map_changes,
what stage_requests and build_fact compute, so tests can compare the
DataFrame jobs with an independent SQL engine. Each report module appends its
own final SELECT to FACT_SQL.
"""

from civicpulse.functions.cleaning import TRIM_CHARACTERS
from civicpulse.functions.casting import NUMBER_PATTERN, TIMESTAMP_PATTERN
from civicpulse.operators.fact import FACT_TIEBREAK, needed_for
from civicpulse.schema import (
    DOUBLE_COLUMNS, INT_COLUMNS, STAGED_COLUMNS, TIMESTAMP_COLUMNS, TRIMMED_TEXT_COLUMNS,
)

# The trim set as a SQL string expression built from code points.
TRIM_SET_SQL = " || ".join(f"chr({ord(c)})" for c in TRIM_CHARACTERS)


def _trim(c: str) -> str:
    return f"trim({c}, {TRIM_SET_SQL})"


def staged_expressions_sql() -> dict:
    """Staged column name -> SQL expression over the raw columns."""
    ts_re = TIMESTAMP_PATTERN.removeprefix("^").removesuffix(r"\z")
    num_re = NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z")
    exprs = {}
    for c in TRIMMED_TEXT_COLUMNS:
        exprs[c] = _trim(c)
    for c in TIMESTAMP_COLUMNS:
        exprs[c] = (f"CASE WHEN regexp_full_match({_trim(c)}, '{ts_re}') "
                    f"THEN try_cast({_trim(c)} AS TIMESTAMP) END")
    for c in INT_COLUMNS:
        exprs[c] = (f"CASE WHEN regexp_full_match({_trim(c)}, '{num_re}') "
                    f"THEN try_cast(round(try_cast({_trim(c)} AS DOUBLE)) AS INTEGER) END")
    for c in DOUBLE_COLUMNS:
        exprs[c] = (f"CASE WHEN regexp_full_match({_trim(c)}, '{num_re}') "
                    f"THEN try_cast({_trim(c)} AS DOUBLE) END")
    exprs["duplicate"] = "duplicate"
    exprs["legacy_record"] = "legacy_record"
    exprs["parent_sr_number"] = _trim("parent_sr_number")
    exprs["location"] = "location"
    exprs["status"] = (f"CASE lower({_trim('status')}) WHEN 'open' THEN 'Open' WHEN 'completed' THEN 'Completed' "
                       f"WHEN 'canceled' THEN 'Canceled' ELSE {_trim('status')} END")
    exprs["sr_type"] = _trim("sr_type")
    exprs["sr_short_code"] = f"upper({_trim('sr_short_code')})"
    return exprs


def trim_sql(c: str) -> str:
    return _trim(c)


def _staged_select_list() -> str:
    exprs = staged_expressions_sql()
    return ",\n    ".join(f"{exprs[c]} AS {c}" for c in STAGED_COLUMNS)


# One staged row per raw row of request_versions (landing columns carried).
STAGED_REQUESTS_SQL = f"""staged AS (
  SELECT
    {_staged_select_list()},
    landed_file, landed_at
  FROM request_versions
)"""

def tiebreak_sql(tiebreak: list[str]) -> str:
    """ORDER BY items breaking ties on the given columns, as latest_per_key does."""
    return _tiebreak_sql(tiebreak)


def _tiebreak_sql(tiebreak: list[str]) -> str:
    return ", ".join([f"({c}) ASC" if c.endswith(" IS NULL") else f"{c} ASC NULLS LAST" for c in tiebreak]
                     or ["1"])

def fact_sql(columns: list[str] | None = None) -> str:
    """Staging, the ward dimension (every staged ward x each 'current' change
    row) and the fact: newest version per sr_number, left-joined to the
    dimension on ward and validity. With `columns`, ties between versions are
    broken on those columns only, as fact_table(..., columns) does. Ends
    inside a WITH list: append ", name AS (...)" or a SELECT."""
    tiebreak = FACT_TIEBREAK if columns is None else needed_for(columns)[2]
    return _FACT_SQL_TEMPLATE.replace("<TIEBREAK>", _tiebreak_sql(tiebreak))


_FACT_SQL_TEMPLATE = f"""WITH {STAGED_REQUESTS_SQL},
changes AS (
  SELECT CAST(effective_from AS DATE) AS change_date FROM map_changes WHERE boundary_version = 'current'
),
wards AS (SELECT DISTINCT ward FROM staged WHERE ward IS NOT NULL),
dim AS (
  SELECT CAST(w.ward AS VARCHAR) || '-old' AS ward_version_key, w.ward, 'old' AS boundary_version,
         CAST(NULL AS DATE) AS valid_from, c.change_date AS valid_to
  FROM wards w, changes c
  UNION ALL
  SELECT CAST(w.ward AS VARCHAR) || '-current', w.ward, 'current', c.change_date, CAST(NULL AS DATE)
  FROM wards w, changes c
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number
                                 ORDER BY last_modified_date DESC NULLS LAST, <TIEBREAK>) AS rn
    FROM staged) WHERE rn = 1
),
fact AS (
  SELECT {", ".join("l." + c for c in STAGED_COLUMNS)}, d.ward_version_key, d.boundary_version
  FROM latest l LEFT JOIN dim d
    ON l.ward = d.ward
   AND (d.valid_from IS NULL OR CAST(d.valid_from AS TIMESTAMP) <= l.created_date)
   AND (d.valid_to IS NULL OR l.created_date < CAST(d.valid_to AS TIMESTAMP))
)"""




FACT_SQL = fact_sql()


def timestamp_sql(col: str) -> str:
    """SQL form of the staging rule that reads a text column as a local time."""
    ts_re = TIMESTAMP_PATTERN.removeprefix("^").removesuffix(r"\z")
    return f"CASE WHEN regexp_full_match({_trim(col)}, '{ts_re}') THEN try_cast({_trim(col)} AS TIMESTAMP) END"


def percent_sql(part: str, whole: str) -> str:
    """SQL form of 100 * part / whole, rounded by the exact value of the double."""
    x = f"(100.0 * CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE))"
    hundredths = f"((CAST((abs({x}) - floor(abs({x}))) * 1152921504606846976 AS HUGEINT) * 100 + 576460752303423488) // 1152921504606846976)"
    return f"sign({x}) * (floor(abs({x})) * 100 + CAST({hundredths} AS DOUBLE)) / 100.0 + CAST(0.0 AS DOUBLE)"
