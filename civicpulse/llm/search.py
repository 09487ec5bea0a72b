"""Exact BM25 search over a sharded inverted index with block-max pruning.

Every task indexes its own documents as a shard and stores it. A search sends a
block of queries to all shards, together with statistics over all documents, so
that scores from different shards compare. Inside a shard, the documents are cut
into small blocks, and each common term keeps its greatest weight in every block.
Postings of rare terms are few and are added up first; with the maxima of the
common terms, they bound what a block's documents can score. The best bounds are
scored first, and blocks whose bound falls below the k-th best score, as in WAND,
are skipped. Common terms are in so many documents and queries that both steps are
matrix products over many queries. These are rounded, so they only choose
documents, whose scores are then computed exactly. Some shards are searched first,
and their k-th best score is where the others start. The best of all shards are
merged into the exact top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.textbatch import group_ends, hashed_words, map_batches, slices
from civicpulse.session import materialize, read_parquet

K1, B = 1.2, 0.75
TOP = 10
BLOCK_DOCS = 32
FIRST_BLOCKS = 8
COMMON_TERMS = 256
COMMON_SHARE = 0.05
SHARD_CHARS = 16_000_000
HASHED_CHARS = 1_000_000
QUERIES_AT_ONCE = 4000
QUERIES_IN_MATRIX = 512
NO_ID = -2**63

INDEX = "shard long, doc_ids binary, lengths binary, terms binary, sizes binary, postings binary, counts binary, n_docs long, n_words long"


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `count` numbers from each start, in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def term_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms, texts, counts), one for each term of each text, and the words of
    each text. Words are hashed for a group of texts at a time, which bounds memory."""
    found = []
    for first, last in group_ends(texts, HASHED_CHARS):
        hashes, owner = hashed_words([(t or "").lower() for t in texts[first:last]])
        terms, place = np.unique(hashes, return_inverse=True)
        pairs, counts = np.unique(place * (last - first) + owner, return_counts=True)
        found.append((terms[pairs // (last - first)], pairs % (last - first) + first, counts, np.bincount(owner, minlength=last - first)))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, dtype=np.uint64), *[np.zeros(0, dtype=np.int64)] * 3)


def layout(term: np.ndarray, doc: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """An order of documents that puts like ones side by side, by the common
    term that marks each most and by length: block maxima are then tighter."""
    _, place, sizes = np.unique(term, return_inverse=True, return_counts=True)
    common = np.isin(place, np.argsort(-sizes, kind="stable")[:COMMON_TERMS])
    weight = (count * np.log1p(len(length) / sizes[place]))[common]
    by_weight = np.lexsort((weight, doc[common]))
    strongest = np.full(len(length), -1)
    strongest[doc[common][by_weight]] = place[common][by_weight]  # the last one written is the greatest
    return np.lexsort((length, strongest))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Inverted index of every whole text, one row per shard of documents. The
    arrays lie in binary columns, postings by term and then document. The index
    is stored, so that every later read sees the same shards."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, max_chars=SHARD_CHARS)):
            term, doc, count, length = term_counts(batch.column(1).to_pylist())
            order = layout(term, doc, count, length)
            doc = np.argsort(order)[doc]
            by_term = np.lexsort((doc, term))
            terms, sizes = np.unique(term, return_counts=True)
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)[order]
            arrays = [ids.astype("<i8"), length[order].astype("<i4"), terms.astype("<u8"), sizes.astype("<i4"),
                      doc[by_term].astype("<i4"), count[by_term].astype("<i4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([task + number]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays), pa.array([len(ids)]), pa.array([int(length.sum())])],
                names=[c.split()[0] for c in INDEX.split(", ")])

    return materialize(map_batches(docs.select(F.col(doc_id).cast("long"), F.col(text)), index, INDEX), "index")


class Queries(NamedTuple):
    """Queries side by side: the terms of query i lie from starts[i] to starts[i + 1],
    as places in the sorted array of all their terms, each with its count."""

    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class Shard:
    """One shard of the index, weighted by global statistics, for queries over the sorted `terms`.

    Terms in few of its documents are rare and keep their postings. The others
    are common and lie in a matrix of scores, with the maxima of each block."""

    def __init__(self, row: dict, weight: np.ndarray, terms: np.ndarray, mean_length: float):
        self.ids, length = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i4")
        all_terms, sizes = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["sizes"], "<i4").astype(np.int64)
        first = np.cumsum(sizes) - sizes
        place = np.searchsorted(terms, all_terms)
        used = np.flatnonzero(place < len(terms))
        used = used[terms[place[used]] == all_terms[used]]  # only what the queries ask for
        self.number = np.full(len(terms), -1)
        self.number[place[used]] = np.arange(len(used))
        at, self.sizes = spread(first[used], sizes[used]), sizes[used]
        self.docs = np.frombuffer(row["postings"], "<i4")[at].astype(np.int64)
        count = np.frombuffer(row["counts"], "<i4")[at]
        norm = K1 * (1 - B + B * length / mean_length)
        owner = np.repeat(np.arange(len(used), dtype=np.int32), self.sizes)
        self.scores = count * (K1 + 1) / (count + norm[self.docs]) * weight[place[used]][owner]
        self.first = np.cumsum(self.sizes) - self.sizes
        # The same postings by document and then term.
        small = self.docs.astype(np.uint16) if len(self.ids) < 2**16 else self.docs
        by_doc = np.argsort(small, kind="stable")
        self.doc_terms, self.doc_scores = owner[by_doc], self.scores[by_doc]
        self.doc_sizes = np.bincount(self.docs, minlength=len(self.ids))
        self.doc_first = np.cumsum(self.doc_sizes) - self.doc_sizes

        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        common = np.flatnonzero(self.sizes > COMMON_SHARE * len(self.ids))
        self.column = np.full(len(used), -1)
        self.column[common] = np.arange(len(common))
        at = spread(self.first[common], self.sizes[common])
        matrix = np.zeros((self.blocks * BLOCK_DOCS, len(common)), dtype=np.float32)
        matrix[self.docs[at], self.column[owner[at]]] = self.scores[at]
        self.common = matrix.reshape(self.blocks, BLOCK_DOCS, len(common))
        self.most = self.common.max(axis=1)
        # Sums of positive 32-bit numbers are off by no more than this share.
        self.slack = (len(common) + 8) * 2.0**-23

    def search(self, queries: Queries, k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, documents and scores of the best `k` that share a term with it and score `least` or more."""
        for first in range(0, len(least), QUERIES_IN_MATRIX):
            last = min(first + QUERIES_IN_MATRIX, len(least))
            span = slice(queries.starts[first], queries.starts[last])
            terms = self.number[queries.terms[span]]
            here = terms >= 0
            owner = np.repeat(np.arange(last - first), np.diff(queries.starts[first:last + 1]))[here]
            yield from self._search(owner, terms[here], queries.counts[span][here], k, least[first:last])

    def _search(self, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int,
                least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n, column = len(least), self.column[terms]
        asked = np.zeros((n, self.common.shape[2]), dtype=np.float32)
        asked[owner[column >= 0], column[column >= 0]] = counts[column >= 0]
        scores = np.zeros((n, self.blocks, BLOCK_DOCS), dtype=np.float32)
        rare, rare_counts = terms[column < 0], counts[column < 0]
        ends = np.searchsorted(owner[column < 0], np.arange(n + 1))
        for q in range(n):
            those = rare[ends[q]:ends[q + 1]]
            sizes = self.sizes[those]
            at = spread(self.first[those], sizes)
            scores[q] = np.bincount(self.docs[at], self.scores[at] * np.repeat(rare_counts[ends[q]:ends[q + 1]], sizes),
                                    minlength=self.blocks * BLOCK_DOCS).reshape(self.blocks, BLOCK_DOCS)

        # What a block's documents can score at most. The most promising blocks
        # are scored first, and their k-th best score rules out most others.
        bound = (scores.max(axis=2) + asked @ self.most.T) * (1 + self.slack)
        promising = min(self.blocks, max(FIRST_BLOCKS, -(-k // BLOCK_DOCS)))
        best = np.argpartition(-bound, promising - 1, axis=1)[:, :promising]
        chosen = np.zeros(bound.shape, dtype=bool)
        np.put_along_axis(chosen, best, True, axis=1)
        chosen &= (bound > 0) & (bound >= least[:, None])
        self._add_common(scores, asked, chosen)
        found = (scores[np.arange(n)[:, None], best] * np.take_along_axis(chosen, best, axis=1)[:, :, None]).reshape(n, -1)
        floor = np.maximum(least, np.partition(found, -k, axis=1)[:, -k] * (1 - self.slack)) if found.shape[1] >= k else least
        self._add_common(scores, asked, (bound > 0) & (bound >= floor[:, None]) & ~chosen)

        scores = scores.reshape(n, -1)
        query, doc = np.nonzero((scores > 0) & (scores >= (floor * (1 - self.slack))[:, None]))
        cuts, starts = np.searchsorted(query, np.arange(n + 1)), np.searchsorted(owner, np.arange(n + 1))
        times = np.zeros(len(self.sizes))
        for q in range(n):
            docs = doc[cuts[q]:cuts[q + 1]]
            if len(docs) > k:
                rough = scores[q, docs]
                docs = docs[rough >= np.partition(rough, -k)[-k] * (1 - 2 * self.slack)]
            those = slice(starts[q], starts[q + 1])
            times[terms[those]] = counts[those]
            exact = self._exact(docs, times)
            times[terms[those]] = 0
            docs, exact = docs[exact >= least[q]], exact[exact >= least[q]]
            order = np.lexsort((self.ids[docs], -exact))[:k]
            yield self.ids[docs[order]], exact[order]

    def _add_common(self, scores: np.ndarray, asked: np.ndarray, chosen: np.ndarray) -> None:
        """Add what common terms score in the chosen blocks of each query."""
        for block in np.flatnonzero(chosen.any(axis=0)):
            rows = np.flatnonzero(chosen[:, block])
            scores[rows, block] += asked[rows] @ self.common[block].T

    def _exact(self, docs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores of `docs` in full precision, summed in the order of terms, so that equal texts score the same in all shards."""
        if not len(docs):
            return np.zeros(0)
        sizes = self.doc_sizes[docs]
        at = spread(self.doc_first[docs], sizes)
        return np.bincount(np.repeat(np.arange(len(docs)), sizes), self.doc_scores[at] * times[self.doc_terms[at]], minlength=len(docs))


def term_statistics(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many documents of the whole index each of `terms` (sorted) occurs."""
    wanted = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, at, _ = np.intersect1d(np.frombuffer(row["terms"], "<u8"), wanted.value, True, True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.frombuffer(row["sizes"], "<i4")[at], pa.int64())],
                                                 names=["term", "n"])

    counted = map_batches(index.select("terms", "sizes"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"] % 2**64: r["n"] for r in counted.toLocalIterator()}


def search_index(index: DataFrame, queries: DataFrame, k: int = TOP, at_once: int = QUERIES_AT_ONCE,
                 query_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The exact `k` best documents for every whole query text.

    Returns query_id, doc_id, score and rank (from 1). Equal scores rank by
    doc_id. A word that a query repeats counts as often. Queries that share no
    word with any document, NULL and empty ones among them, have no rows. Rows
    with equal ids are documents and queries of their own, but queries of the same
    words are searched once. About `at_once` different queries are sent to the
    executors at a time, so the memory for them has a bound; every such block of
    queries meets all shards.
    """
    spark = index.sparkSession

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            term, query, count, _ = term_counts(batch.column(1).to_pylist())
            order = np.lexsort((term, query))
            cuts = np.searchsorted(query[order], np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([a.tobytes() for a in np.split(values[order], cuts)], pa.binary()) for values in (term, count))],
                names=["query_id", "terms", "counts"])

    parsed = materialize(map_batches(queries.select(F.col(query_id).cast("long"), F.col(text)), parse,
                                     "query_id long, terms binary, counts binary"), "queries")
    # Copies of a query, however many, are one search.
    different = materialize(parsed.select("terms", "counts").distinct().withColumn("number", F.monotonically_increasing_id()), "searches")
    shards, n_docs, n_words = index.agg(F.count("*"), F.sum("n_docs"), F.sum("n_words")).first()
    is_first = F.pmod(F.xxhash64("shard"), F.lit(max(1, round(shards**0.5)))) == 0
    blocks = -(-different.count() // at_once)
    found = []
    for b in range(blocks):
        rows = different.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == b).collect()
        if not rows:
            continue
        terms = np.frombuffer(b"".join(r["terms"] for r in rows), "<u8")
        distinct, place = np.unique(terms, return_inverse=True)
        starts = np.cumsum([0] + [len(r["terms"]) // 8 for r in rows])
        packed = Queries(starts, place.astype(np.int32), np.frombuffer(b"".join(r["counts"] for r in rows), "<i8").astype(np.int32))
        counted = term_statistics(index, distinct)
        n = np.array([counted.get(t, 0) for t in distinct.tolist()])
        shared = spark.sparkContext.broadcast(([r["number"] for r in rows], tuple(packed), distinct,
                                               np.log1p(((n_docs or 0) - n + 0.5) / (n + 0.5)), (n_words or 0) / max(n_docs or 0, 1)))
        # The k-th best score in some of the shards is a floor for the others,
        # which then skip more and return little.
        first = materialize(_search_shards(index.where(is_first), shared, {}, b, k), "hits")
        place = Window.partitionBy("query").orderBy(F.desc("score"))
        floors = first.withColumn("place", F.row_number().over(place)).where(F.col("place") == k).select("query", "score")
        found += [first, _search_shards(index.where(~is_first), shared, {r["query"]: r["score"] for r in floors.collect()}, b, k)]
    if not found:
        return spark.createDataFrame([], "query_id long, doc_id long, score double, rank int")
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    asked = parsed.join(different, ["terms", "counts"]).select("query_id", "number")
    return asked.join(ranked, "number").select("query_id", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score", "rank")


def _search_shards(index: DataFrame, shared, floors: dict[int, float], block: int, k: int) -> DataFrame:
    """The best `k` documents of every shard for one block of queries, without those below a query's floor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, asked, distinct, weight, mean_length = shared.value
        least = np.array([floors.get(q, 0.0) for q in range(len(numbers))])
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0], weight, distinct, mean_length)
                hits = list(shard.search(Queries(*asked), k, least))
                # The k-th best score of this shard is a floor for the next one too.
                least = np.maximum(least, [h[1][-1] if len(h[1]) == k else 0.0 for h in hits])
                query = np.repeat(np.arange(len(hits)), [len(h[0]) for h in hits])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), block)), pa.array(query), pa.array(numbers, pa.int64()).take(pa.array(query)),
                     pa.array(np.concatenate([h[0] for h in hits])), pa.array(np.concatenate([h[1] for h in hits]))],
                    names=["block", "query", "number", "doc_id", "score"])

    return map_batches(index.drop("shard", "n_docs", "n_words"), search, "block long, query long, number long, doc_id long, score double")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in the whole documents table for every document
    whose id is divisible by 100, itself included."""
    docs = read_parquet(spark, data_dir, "documents", ["doc_id", "text"])
    return search_index(build_index(docs), docs.where(F.col("doc_id") % 100 == 0))
