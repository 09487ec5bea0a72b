"""Compression of vectors to one code for each of their parts.

A vector is cut into equal parts, and every part position has a codebook of
entries that is refined in rounds. A row keeps, for each of its parts, the
nearest entries in order with a lower bound on each one's distance, and one more
bound for all other entries. After a round, every bound shrinks by what the
entries have moved. A part whose own entry is still closer than every bound keeps
its code without a search; where a kept entry may have come closer, the kept ones
are compared exactly, and only if the outer bound fails are all entries. The
number of kept entries follows what the batch before needed.

Distances that decide are exact integers. Bounds are rounded down and movements
up, so rounding never changes a code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from civicpulse.llm.textbatch import map_batches
from civicpulse.llm.vectors import add_up, from_binary, is_finite, to_binary, whole_numbers
from civicpulse.session import materialize, read_parquet

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Entries kept for each part at first, and at least, besides its own.
KEPT, KEPT_AT_LEAST = 8, 2
ROWS = 1024  # vectors that are compared at a time
STEPS = 16  # bounds count sixteenths of a unit
UNBOUNDED = 2**16 - 1

STATE = ["vec_id", "label", "numbers", "near", "bounds", "code", "error"]
CODES = ["vec_id", "label", "code", "error"]


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances over the last axis."""
    return ((x - entries) ** 2).sum(axis=-1)


def lower_bound(distance: np.ndarray) -> np.ndarray:
    """Lengths in steps, rounded down and cut to 16 bits."""
    return np.clip(np.floor(STEPS * np.sqrt(distance)) - 1, 0, UNBOUNDED).astype(np.int64)


def upper_bound(distance: np.ndarray) -> np.ndarray:
    return np.ceil(STEPS * np.sqrt(distance)).astype(np.int64) + 1


@dataclass
class Coded:
    """Parts (one row each) with their nearest entries in order and the bounds."""

    near: np.ndarray  # (parts, kept + 1), the code first
    bounds: np.ndarray  # (parts, kept + 1), one for each entry after the first and one for all others
    error: np.ndarray  # exact squared distance to the code's entry


def search(x: np.ndarray, place: np.ndarray, books: np.ndarray, kept: int) -> Coded:
    """Compare parts `x` at positions `place` with all entries of their codebooks."""
    distance = squared(x[:, None, :], books[place])
    order = np.argsort(distance, axis=1, kind="stable")  # equal distances: smaller number first
    ordered = np.take_along_axis(distance, order, axis=1)
    bounds = np.full((len(x), kept + 1), UNBOUNDED)
    rest = lower_bound(ordered[:, 1:kept + 2])
    bounds[:, :rest.shape[1]] = rest
    near = np.pad(order[:, :kept + 1], ((0, 0), (0, max(0, kept + 1 - order.shape[1]))), mode="edge")
    return Coded(near, bounds, ordered[:, 0])


def refresh(x: np.ndarray, place: np.ndarray, old: Coded, books: np.ndarray, moved: np.ndarray) -> Coded:
    """Codes for moved entries, from those of the round before; `moved` bounds how far each entry went."""
    near = old.near.copy()
    shrink = np.hstack([moved[place[:, None], near[:, 1:]], moved.max(axis=1)[place][:, None]])
    bounds = np.maximum(old.bounds - shrink, 0)
    error = squared(x, books[place, near[:, 0]])
    close = bounds <= upper_bound(error)[:, None]
    lost = np.flatnonzero(close[:, -1])
    unsure = np.flatnonzero(close.any(axis=1) & ~close[:, -1])
    distance = squared(x[unsure][:, None, :], books[place[unsure][:, None], near[unsure]])
    order = np.lexsort((near[unsure], distance), axis=1)
    distance = np.take_along_axis(distance, order, axis=1)
    near[unsure], error[unsure] = np.take_along_axis(near[unsure], order, axis=1), distance[:, 0]
    bounds[unsure, :-1] = lower_bound(distance[:, 1:])
    found = search(x[lost], place[lost], books, near.shape[1] - 1)
    near[lost], bounds[lost], error[lost] = found.near, found.bounds, found.error
    # Keep as many entries from now on as nearly all parts have needed.
    kept = min(max(KEPT_AT_LEAST, int(np.quantile(close[:, :-1].sum(axis=1), 0.95))), near.shape[1] - 1)
    outer = bounds[:, kept:].min(axis=1, keepdims=True)
    return Coded(near[:, :kept + 1], np.hstack([bounds[:, :kept], outer]), error)


def start_books(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as (part, entry, component)."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()
    numbers = whole_numbers(first.column(0).combine_chunks())
    return numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2)


def code_vectors(vectors: DataFrame, books: np.ndarray, kept: int = KEPT) -> DataFrame:
    """Code every vector with a search through all entries, and keep the state."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                numbers = whole_numbers(rows.column(2))
                yield state_rows(rows, numbers, search(*cut(numbers, len(books)), books, kept))

    return map_batches(vectors, code, state_schema(vectors))


def recode_vectors(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Bring the codes of `state` in line with entries that have moved."""

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                widths = pc.binary_length(part.column(3)).to_numpy()
                for width in np.unique(widths):  # rows that keep equally many entries
                    rows = part.filter(pa.array(widths == width))
                    numbers, near, bounds = (from_binary(rows.column(i), kind).astype(np.int64) for i, kind in ((2, "<i4"), (3, "u1"), (4, "<u2")))
                    x, place = cut(numbers, len(books))
                    old = Coded(near.reshape(len(x), -1), bounds.reshape(len(x), -1), np.zeros(0))
                    yield state_rows(rows, numbers, refresh(x, place, old, books, moved))

    return map_batches(state, recode, state.schema)


def cut(numbers: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """All parts of all vectors as rows, and the position of each in its vector."""
    return numbers.reshape(len(numbers) * parts, -1), np.tile(np.arange(parts), len(numbers))


def state_rows(rows: pa.RecordBatch, numbers: np.ndarray, coded: Coded) -> pa.RecordBatch:
    n = len(numbers)
    return pa.RecordBatch.from_arrays(
        [rows.column(0), rows.column(1), to_binary(numbers.astype("<i4")), to_binary(coded.near.astype("u1").reshape(n, -1)),
         to_binary(coded.bounds.astype("<u2").reshape(n, -1)), to_binary(coded.near[:, 0].astype("u1").reshape(n, -1)),
         pa.array(coded.error.reshape(n, -1).sum(axis=1))], names=STATE)


def state_schema(vectors: DataFrame) -> StructType:
    fields = [StructField(name, LongType() if name == "error" else BinaryType()) for name in STATE[2:]]
    return StructType([*vectors.select("vec_id", "label").schema, *fields])


def refine(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every used entry moved to the floor of the mean of its parts, and how far each one went."""
    parts, entries, width = books.shape

    def coded_parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        x, place = cut(from_binary(batch.column(0), "<i4").astype(np.int64), parts)
        yield place * entries + from_binary(batch.column(1), "u1").reshape(-1), x, np.ones(len(x), dtype=np.int64)

    count, total = add_up(state.select("numbers", "code"), parts * entries, width, coded_parts)
    new = np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], books.reshape(-1, width)).reshape(books.shape)
    went = squared(new, books)
    return new, np.where(went > 0, upper_bound(went), 0)


def compress_vectors(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest entry of its parts' codebooks.

    Returns the codes (vec_id, label, code with one byte for each part, and
    error, the summed squared distance) and the codebooks as an array (part,
    entry, component) of at most 256 entries for each part.

    NULL and empty vectors, those with a NULL or infinite component or none that
    is a number, and those that cannot be cut into equal parts or differ in
    length from the one with the smallest id have no code. Rows with equal or
    NULL ids are coded each for itself; only ties in the choice of the first
    entries look at the vectors. Equal distances go to the smaller number.
    Without any vector left, there are no codes and no entries.
    """
    vectors = (table.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
               .where(is_finite(F.col("vector")) & (F.size("vector") > 0) & (F.size("vector") % parts == 0)))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select(F.size("vector")).first()
    if first is None:
        return table.sparkSession.createDataFrame([], StructType([f for f in state_schema(vectors) if f.name in CODES])), np.zeros((parts, 0, 0), dtype=np.int64)
    vectors = vectors.where(F.size("vector") == first[0])
    books = start_books(vectors, parts, entries)
    state = materialize(code_vectors(vectors, books), "vector-codes")
    for _ in range(rounds):
        books, moved = refine(state, books)
        recoded = recode_vectors(state, books, moved)
        state = materialize(recoded, "vector-codes")
    return state.select(*CODES), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the whole embeddings table: codes in hexadecimal, the error of each
    vector and of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_parquet(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
