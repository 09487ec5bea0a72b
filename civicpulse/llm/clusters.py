"""Clusters of vectors around centroids, decided on compressed vectors.

Every component is compressed to the few-bit number of its cell; the middles of
a vector's cells stand for it, and how far they lie from the vector is stored
with them. For each round's centroids, lookup tables give the distance from every
cell, which add up to the distance of the middles and so to an interval of the
vector's distance from each centroid. Only where the intervals of several
centroids overlap are the numbers of the full vector fetched and those centroids
compared exactly.

Sums are carried from round to round: each pass also recalls the decision for the
centroids before, and only vectors that change their cluster are taken out of one
sum and put into the other. Nothing but the compressed table is stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.textbatch import map_batches
from civicpulse.llm.vectors import add_up, from_binary, is_finite, to_binary, whole_numbers
from civicpulse.session import materialize, read_parquet

CLUSTERS, ROUNDS, COMPONENTS = 40, 5, 64
CELL_BITS = 5
# Vectors from which the borders of the cells are taken. They decide how often full
# vectors are fetched, never the result.
SAMPLE = 4096
ROWS = 2048  # vectors that are compared at a time

COMPRESSED = "vec_id long, cells binary, apart double, numbers binary"


@dataclass
class Cells:
    borders: np.ndarray  # (component, cells - 1), ascending
    middles: np.ndarray  # (component, cells)

    @classmethod
    def fit(cls, numbers: np.ndarray, bits: int = CELL_BITS) -> Cells:
        """Cells that hold about equally many of the given numbers each."""
        n = 2**bits
        return cls(np.quantile(numbers, np.arange(1, n) / n, axis=0).T, np.quantile(numbers, (np.arange(n) + 0.5) / n, axis=0).T)

    def compress(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of every component, and the distance of each vector from the middles of its cells."""
        cells = np.stack([np.searchsorted(b, column, side="right") for b, column in zip(self.borders, numbers.T)], axis=1)
        return cells.astype("u1"), np.linalg.norm(numbers - self.middles[np.arange(len(self.middles)), cells], axis=1)


@dataclass
class Centroids:
    numbers: np.ndarray  # (centroid, component)
    cells: Cells

    def __post_init__(self):
        # Squared distance from each cell's middle to each centroid, by component.
        self.tables = (self.cells.middles[:, :, None] - self.numbers.T[:, None, :]) ** 2
        self.between = np.linalg.norm(self.numbers[:, None, :].astype(float) - self.numbers[None, :, :], axis=2)

    def nearest(self, cells: np.ndarray, apart: np.ndarray, full: FullVectors) -> np.ndarray:
        """Number of every vector's nearest centroid, the smaller of equally near ones."""
        distance = np.zeros((len(cells), len(self.numbers)))
        for table, column in zip(self.tables, cells.T):
            distance += table[column]
        best = distance.argmin(axis=1)
        # A vector's squared distances from two centroids differ by what those of its
        # middles do, give or take twice its distance from them times that of the two.
        beyond = distance - distance.min(axis=1, keepdims=True)
        possible = beyond <= 2 * apart[:, None] * self.between[best] + 1e-9 * distance + 1e-3
        unsure = np.flatnonzero(possible.sum(axis=1) > 1)
        row, centroid = np.nonzero(possible[unsure])
        exact = ((full.fetch(unsure)[row] - self.numbers[centroid]) ** 2).sum(axis=1)
        order = np.lexsort((centroid, exact, row))
        best[unsure] = centroid[order][np.flatnonzero(np.diff(row, prepend=-1))]
        return best


class FullVectors:
    """The full vectors of a batch, read row by row where they are needed."""

    def __init__(self, column: pa.Array, components: int):
        self.column, self.components = column, components

    def fetch(self, rows: np.ndarray) -> np.ndarray:
        return from_binary(self.column.take(pa.array(rows)), "<i4").astype(np.int64).reshape(len(rows), self.components)


def blocks(batch: pa.RecordBatch, components: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, FullVectors]]:
    """Compressed rows in blocks: the rows, their cells, their distances from the middles, and the full vectors."""
    for first in range(0, batch.num_rows, ROWS):
        rows = batch.slice(first, ROWS)
        yield rows, from_binary(rows.column(1), "u1"), rows.column(2).to_numpy(), FullVectors(rows.column(3), components)


def seed_order(vec_id: Column) -> Column:
    """Order in which vectors are taken as first centroids; those without an id come last."""
    return F.asc_nulls_last(F.sha2(F.concat(F.lit("2:"), vec_id.cast("string")), 256))


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to its nearest centroid after `rounds` rounds.

    Returns (vec_id, cluster, distance), the distance squared, and the centroids as
    an array. Both count in whole steps of 1/256.

    NULL vectors, those of another length than `components` and those with a NULL,
    infinite or undefined component have no cluster. Equally near centroids: the
    smaller number. Rows with equal or NULL ids are assigned each for itself. With
    fewer vectors than `clusters`, each starts a centroid; with none, there are no rows.
    """
    spark = table.sparkSession
    vectors = (table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
               .where(is_finite(F.col("vector")) & (F.size("vector") == components)))
    sample = vectors.orderBy(seed_order(F.col("vec_id")), "vector").limit(max(clusters, SAMPLE)).select("vector").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, components), dtype=np.int64)
    numbers = whole_numbers(sample.column(0).combine_chunks())
    cells = Cells.fit(numbers)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = whole_numbers(batch.column(1))
            numbers_of_cells, apart = cells.compress(full)
            yield pa.RecordBatch.from_arrays([batch.column(0), to_binary(numbers_of_cells), pa.array(apart), to_binary(full.astype("<i4"))],
                                             names=["vec_id", "cells", "apart", "numbers"])

    compressed = materialize(map_batches(vectors, compress, COMPRESSED), "compressed")
    before, now = None, Centroids(numbers[:clusters], cells)
    count, total = np.zeros(len(now.numbers), dtype=np.int64), np.zeros(now.numbers.shape, dtype=np.int64)
    for _ in range(rounds):
        more, change = add_up(compressed, len(now.numbers), components, changes(before, now))
        count, total = count + more, total + change
        new = np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], now.numbers)
        before, now = now, Centroids(new, cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, cell, apart, full in blocks(batch, components):
                cluster = now.nearest(cell, apart, full)
                distance = ((full.fetch(np.arange(len(cluster))) - now.numbers[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return map_batches(compressed, assign, "vec_id long, cluster int, distance long"), now.numbers


def changes(before: Centroids | None, now: Centroids):
    """What moves between clusters when the centroids `before` become `now`; at first, everything joins one."""
    components = now.numbers.shape[1]

    def moved(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, cells, apart, full in blocks(batch, components):
            new = now.nearest(cells, apart, full)
            old = before.nearest(cells, apart, full) if before else np.full(len(new), -1)
            rows = np.flatnonzero(new != old)
            vectors, times = full.fetch(rows), np.ones(len(rows), dtype=np.int64)
            yield new[rows], vectors, times
            if before:
                yield old[rows], vectors, -times

    return moved


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the whole embeddings table, with the summed distances of each
    cluster and of all, and a digest of each vector's centroid."""
    assigned, centroids = cluster_vectors(read_parquet(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    assigned = materialize(assigned, "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest())
            for c, numbers in enumerate(centroids.tolist())]
    # One row for each centroid.
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
