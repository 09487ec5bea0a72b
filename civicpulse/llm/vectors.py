"""Vectors as exact integers, and their distributed sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.textbatch import map_batches

UNITS = 256  # integer steps to one
# Components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 2**27


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def in_rows(values: np.ndarray, n: int) -> np.ndarray:
    """`values` as `n` rows, which may be none."""
    return values.reshape(n, len(values) // max(n, 1))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of floor(UNITS * x)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return in_rows(np.clip(np.floor(UNITS * values), -LARGEST, LARGEST).astype(np.int64), len(column))


def to_binary(rows: np.ndarray) -> pa.Array:
    """Every row of a matrix as one binary value."""
    data = np.ascontiguousarray(rows)
    ends = np.arange(len(data) + 1, dtype=np.int32) * np.int32(data[0].nbytes if len(data) else 0)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def from_binary(column: pa.Array, kind: str) -> np.ndarray:
    """The matrix behind `to_binary`, with numbers of type `kind`."""
    return in_rows(np.frombuffer(b"".join(column.to_pylist()), kind), len(column))


def add_up(rows: DataFrame, groups: int, width: int,
           numbered: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> tuple[np.ndarray, np.ndarray]:
    """Count and exact sum of the vectors in each of `groups` groups.

    `numbered` gives, for a batch, group numbers, vectors and how often each
    counts (-1 takes one out). Every task adds up its own rows first, so at most
    `groups` rows for each task are shuffled and `groups` reach the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(groups, dtype=np.int64), np.zeros((groups, width), dtype=np.int64)
        for batch in batches:
            for group, vectors, times in numbered(batch):
                order = np.argsort(group, kind="stable")
                first = np.flatnonzero(np.diff(group[order], prepend=-1))
                if len(first):
                    total[group[order][first]] += np.add.reduceat((vectors * times[:, None])[order], first, axis=0)
                    count[group[order][first]] += np.add.reduceat(times[order], first)
        some = np.flatnonzero(count.astype(bool) | total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))],
                                         names=["group", "n", "total"])

    parts = map_batches(rows, partial, "group long, n long, total array<long>")
    sums = parts.groupBy("group").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(width))).alias("total"))
    count, total = np.zeros(groups, dtype=np.int64), np.zeros((groups, width), dtype=np.int64)
    for row in sums.collect():
        count[row["group"]], total[row["group"]] = row["n"], row["total"]
    return count, total
