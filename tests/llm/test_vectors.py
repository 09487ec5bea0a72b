"""Vector compression and clustering against plain versions that compare everything exactly."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from civicpulse.llm import clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster string"


def random_rows(n, components=64, seed=4):
    """Vectors around a few centres, with ties, copies and one far outlier; made up for the test."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.15, (6, components))
    made = np.round((centres[rng.integers(0, 6, n)] + rng.normal(0, 0.05, (n, components))) * 64) / 64
    made[n // 2:n // 2 + 9] = made[0]
    made[-1] = 40.0
    return [(i * 3, v.tolist(), None if i % 7 == 0 else i % 3, "x", "y") for i, v in enumerate(made.astype(np.float32))]


def odd_rows(components=64):
    """Rows that are left out, and two that are not: one without an id, and a repeated one."""
    one = [0.25] * components
    return [(900_001, None, 1, "x", "y"), (900_002, [None] + one[1:], 1, "x", "y"), (900_003, [float("nan")] + one[1:], 1, "x", "y"),
            (900_004, [float("-inf")] + one[1:], 1, "x", "y"), (900_005, [], 1, "x", "y"), (900_006, one[:components - 1], 1, "x", "y"),
            (None, one, None, "x", "y"), (900_007, one, 2, "x", "y"), (900_007, one, 2, "x", "y")]


def usable(rows, components=64):
    return [r for r in rows if r[1] and len(r[1]) == components and all(x is not None and np.isfinite(x) for x in r[1])]


def whole(rows):
    return np.floor(256 * np.array([r[1] for r in rows], dtype=np.float64)).astype(np.int64)


def assign(x, entries):
    distance = ((x[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def means(x, nearest, entries):
    return np.array([x[nearest == e].sum(axis=0) // (nearest == e).sum() if (nearest == e).any() else old for e, old in enumerate(entries)])


def plain_codes(rows, parts=16, entries=64, rounds=2):
    x, codes, errors, books = whole(rows), [], 0, []
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))[:entries]
    for part in np.split(x, parts, axis=1):
        book = part[first]
        for _ in range(rounds):
            book = means(part, assign(part, book)[0], book)
        nearest, distance = assign(part, book)
        codes.append(nearest)
        books.append(book)
        errors = errors + distance
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("n", [5, 700])
def test_codes_equal_an_exact_search(spark, n):
    rows = random_rows(n) + odd_rows()
    kept = usable(rows)
    codes, errors, books = plain_codes(kept)
    found, found_books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert np.array_equal(found_books, books)
    want = Counter((r[0], r[2], bytes(c.astype("u1")), int(e)) for r, c, e in zip(kept, codes, errors))
    assert Counter((r["vec_id"], r["label"], bytes(r["code"]), r["error"]) for r in found.collect()) == want


def test_codes_follow_entries_that_move_far():
    rng = np.random.default_rng(2)
    x, place = rng.integers(-90, 90, (3000, 4)), rng.integers(0, 2, 3000)
    books = rng.integers(-90, 90, (2, 32, 4))
    coded = vector_codes.search(x, place, books, 6)
    for reach in (0, 2, 15, 60):
        new = books + rng.integers(-reach, reach + 1, books.shape)
        moved = vector_codes.upper_bound(vector_codes.squared(new, books))
        coded, books = vector_codes.refresh(x, place, coded, new, moved), new
        exact = vector_codes.search(x, place, books, 6)
        assert np.array_equal(coded.near[:, 0], exact.near[:, 0]) and np.array_equal(coded.error, exact.error)


def test_no_vectors_give_no_codes_and_no_clusters(spark):
    for rows in ([], odd_rows()[:5]):
        table = spark.createDataFrame(rows, SCHEMA)
        codes, books = vector_codes.compress_vectors(table)
        assert codes.collect() == [] and books.size == 0
        assert clusters.cluster_vectors(table)[0].collect() == []


@pytest.mark.parametrize("n", [5, 900])
def test_clusters_equal_exact_rounds(spark, n):
    rows = random_rows(n, seed=8) + odd_rows()
    kept = usable(rows)
    x = whole(kept)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, hashlib.sha256(f"2:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))
    centroids = x[first[:40]]
    for _ in range(5):
        centroids = means(x, assign(x, centroids)[0], centroids)
    nearest, distance = assign(x, centroids)
    found, found_centroids = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert np.array_equal(found_centroids, centroids)
    want = Counter((r[0], int(c), int(d)) for r, c, d in zip(kept, nearest, distance))
    assert Counter(tuple(r) for r in found.collect()) == want


def test_full_vectors_are_fetched_only_where_intervals_overlap():
    rng = np.random.default_rng(3)
    cells = clusters.Cells.fit(rng.integers(0, 1000, (4000, 8)))
    far = rng.integers(0, 50, (400, 8)) + 950 * rng.integers(0, 2, (400, 1))
    centroids = clusters.Centroids(np.array([[0] * 8, [1000] * 8]), cells)

    class NeverNeeded(clusters.FullVectors):
        def fetch(self, rows):
            assert not len(rows)
            return np.zeros((0, 8), dtype=np.int64)

    assert np.array_equal(centroids.nearest(*cells.compress(far), NeverNeeded(None, 8)), (far[:, 0] > 500).astype(int))
