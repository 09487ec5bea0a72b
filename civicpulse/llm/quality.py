"""Document quality, learned from labelled examples.

Random indexing gives every word a fixed sparse vector of -1, 0 and 1; a word's
context vector is the sum of the fixed vectors of its neighbours in the training
texts. A document is the mean of its words' context vectors beside the mean of its
pair vectors. The vector of a pair of neighbouring words is the product of their
fixed vectors, place by place, so it carries which words follow each other. A
two-layer network turns both means into a calibrated probability.

Words are hashed to a fixed number of rows, so the model has one size whatever
the vocabulary of the corpus, and is sent to the executors as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.network import TwoLayerNetwork, train
from civicpulse.llm.textbatch import hashed_words, map_batches, slices, text_groups
from civicpulse.session import read_parquet

WORD_ROWS = 1 << 15
DIMENSIONS = 48
NONZERO = 4
NEIGHBOURS = 2
# Upper bound on the labelled documents that the model is fitted to.
TRAINING_ROWS = 4000
ACCEPTED_SCORE = 0.3
GROUP_CHARS = 1_000_000  # texts are turned into vectors so many characters at a time


@lru_cache(maxsize=1)
def index_vectors() -> np.ndarray:
    """The fixed random vector of every word row; the same on every machine."""
    rng = np.random.default_rng(1)
    out = np.zeros((WORD_ROWS, DIMENSIONS), dtype=np.float32)
    places = np.argsort(rng.random((WORD_ROWS, DIMENSIONS)), axis=1)[:, :NONZERO]
    np.put_along_axis(out, places, rng.choice(np.float32([-1, 1]), (WORD_ROWS, NONZERO)), axis=1)
    return out


def word_rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Row of every word or run of symbols, and the index of its text."""
    hashes, owner = hashed_words(texts, symbols=True)
    return (hashes % np.uint64(WORD_ROWS)).astype(np.int32), owner


def context_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit-length context vector of every word row seen in `texts`."""
    out = np.zeros((WORD_ROWS, DIMENSIONS), dtype=np.float32)
    for part in text_groups(texts, GROUP_CHARS):
        add_contexts(*word_rows(part), out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)


def add_contexts(rows: np.ndarray, owner: np.ndarray, out: np.ndarray) -> None:
    """Add the fixed vectors of every word's neighbours to its row of `out`."""
    fixed = index_vectors()
    for step in range(1, NEIGHBOURS + 1):
        near = np.flatnonzero(owner[step:] == owner[:-step])
        for part in np.array_split(near, len(near) // 200_000 + 1):
            for word, other in ((rows[part], rows[part + step]), (rows[part + step], rows[part])):
                order = np.argsort(word, kind="stable")
                starts = np.flatnonzero(np.diff(word[order], prepend=-1))
                if len(starts):
                    out[word[order[starts]]] += np.add.reduceat(fixed[other[order]], starts, axis=0)


def pooled(texts: list[str | None], contexts: np.ndarray) -> np.ndarray:
    """Feature row of every text; a text without words has zeros throughout."""
    out = np.zeros((len(texts), 2 * DIMENSIONS))
    rows, owner = word_rows(texts)
    if not len(rows):
        return out
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(starts, len(rows)))[:, None]
    which = owner[starts]
    pairs = index_vectors()[rows]
    pairs[:-1] *= pairs[1:]
    pairs[np.append(starts[1:], len(rows)) - 1] = 0  # the last word of a text has no next one
    out[which, :DIMENSIONS] = np.add.reduceat(contexts[rows], starts, axis=0) / counts
    out[which, DIMENSIONS:] = np.add.reduceat(pairs, starts, axis=0) / counts
    return out


@dataclass
class QualityModel:
    contexts: np.ndarray
    network: TwoLayerNetwork | None
    constant: float = 0.5

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for every text."""
        if self.network is None:
            return np.full(len(texts), self.constant)
        return self.network.probabilities(pooled(texts, self.contexts))[:, 1]


def fit(texts: list[str | None], labels: list[int]) -> QualityModel:
    """Fit a model; with labels of one kind or none it is a constant."""
    if len(set(labels)) < 2:
        return QualityModel(np.zeros((0, 0), dtype=np.float32), None, float(labels[0]) if labels else 0.5)
    contexts = context_vectors(texts)
    features = np.vstack([pooled(part, contexts) for part in text_groups(texts, GROUP_CHARS)])
    return QualityModel(contexts, train(features, np.array(labels), 2))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document for held-out tests, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of at most `max_rows` labelled documents outside the
    held-out fold, spread over the ids by a hash."""
    known = labels.where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id"), 5) != 0))
    chosen = (known.groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to a bounded sample of `docs` (doc_id, text) with `labels` (doc_id, quality)."""
    rows = training_sample(docs, labels, max_rows).orderBy(F.xxhash64("text"), "label").limit(max_rows).collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def score_texts(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """`docs` with the column `name`, which replaces one of that name: the quality
    of each whole text, 0 to 1. NULL, empty and blank texts share the score of a
    text without words. Repeated rows are scored alike, and no rows give none."""
    docs = docs.drop(name)
    shared, position = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, position, GROUP_CHARS):
            scores = shared.value.scores(batch.column(position).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, name])

    return map_batches(docs, score, docs.select("*", F.lit(0.0).alias(name)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table with a model fitted to its labels."""
    docs = read_parquet(spark, data_dir, "documents", ["doc_id", "text"])
    model = train_quality_model(docs, read_parquet(spark, data_dir, "labels", ["doc_id", "quality"]))
    return score_texts(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                                           (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
