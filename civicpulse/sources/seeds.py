"""Typed-in seed files, such as the boundary change list kept as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE_SEED_SCHEMA = "boundary_version string, effective_from string, note string"


def read_change_seed(spark: SparkSession, path: str) -> DataFrame:
    """The boundary change list from a CSV file with a header, read against a
    declared schema (dates stay text until the dimension build checks them)."""
    return spark.read.csv(path, schema=CHANGE_SEED_SCHEMA, header=True)


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Rows of a typed-in CSV file that is kept as a table of lines (line_number, line).

    The first line names the columns, in any order. A value may stand in double
    quotes, where two of them mean one; spaces around values are dropped. All
    columns are text, and blank lines are no rows.
    """
    filled = lines.where(F.trim("line") != "")
    header = filled.orderBy("line_number").first()
    if header is None:
        raise ValueError("the seed has no header line")
    names = [name.strip().strip('"').strip() for name in header["line"].split(",")]
    schema = ", ".join(f"`{name}` string" for name in names)
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "mode": "FAILFAST"}
    rows = filled.where(F.col("line_number") > header["line_number"]).select(F.from_csv("line", schema, options).alias("row"))
    return rows.select(*(F.trim(F.col("row")[name]).alias(name) for name in names))
