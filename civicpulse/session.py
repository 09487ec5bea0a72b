"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension-like inputs are broadcast only below this many rows; above it the
# join falls back to a shuffle join that adaptive execution can still split.
DEFAULT_BROADCAST_ROWS = 200_000


def work_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster it must be set to a folder every executor can reach. In
    local mode, when it is unset, a fresh temporary folder is created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work root for one run of a job."""
    return note_made(f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")


# Folders that this process has made. Only these are ever deleted.
_MADE: set[str] = set()
# Intermediate tables of the open `temporary_tables` blocks, innermost last.
_TEMPORARY: list[list[str]] = []


def note_made(path: str) -> str:
    """Remember a new folder, which nothing had written to before, as made by this process."""
    _MADE.add(path)
    return path


def made_under(path: str) -> list[str]:
    """The folders below `path` that this process has made and not deleted."""
    return sorted(folder for folder in _MADE if folder.startswith(f"{path}/"))


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has made, or a part of one."""
    if not any(path == folder or path.startswith(f"{folder}/") for folder in _MADE):
        raise ValueError(f"not made by this process: {path}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _MADE.discard(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `materialize` stores inside the block when it ends.
    What the block returns must be stored elsewhere by then."""
    _TEMPORARY.append([])
    try:
        yield
    finally:
        for path in _TEMPORARY.pop():
            delete_made(spark, path)


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute `df` once and cut its lineage: it is written as a Parquet table
    in a new folder under the shared work root and read back, so later jobs
    (and retries after a lost executor) read the stored result instead of
    recomputing it. Unlike an eager checkpoint, the data is computed once."""
    path = new_work_dir(df.sparkSession, name)
    if _TEMPORARY:
        _TEMPORARY[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint `df` only when it has at most `max_rows` rows.

    Counting reads at most max_rows + 1 rows, so the check is cheap even when
    the answer is no. Above the bound the plain DataFrame is returned and
    Spark chooses a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def read_parquet(spark: SparkSession, data_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally only some columns."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet") if "://" not in data_dir
                            else f"{data_dir.rstrip('/')}/{table}.parquet")
    return df.select(*columns) if columns else df
