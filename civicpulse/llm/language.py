"""Language identification by a convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over
the bytes of a window, each filter keeps its strongest response, and a softmax
layer turns those into language probabilities. A text's prediction averages the
log-probabilities of all its windows, weighted by their length.

A filter over one-hot bytes is a table lookup per position, so a convolution is
a few gathers and additions over the whole batch of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.network import Adam, softmax
from civicpulse.llm.quality import fold
from civicpulse.llm.textbatch import map_batches, slices
from civicpulse.session import read_parquet

WINDOW_BYTES = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
# About so many texts of each language are used for training, and so many windows of each text.
TEXTS_PER_LANGUAGE = 300
WINDOWS_PER_TEXT = 4
UNDETERMINED = "und"


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of WINDOW_BYTES lower-case bytes, zeros at the end of a
    text; with the text that each row belongs to and the bytes that it holds."""
    raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    rows = np.array([-(-len(r) // WINDOW_BYTES) for r in raw], dtype=np.int64)
    data = b"".join(r.ljust(n * WINDOW_BYTES, b"\0") for r, n in zip(raw, rows.tolist()))
    owner = np.repeat(np.arange(len(texts)), rows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    held = np.minimum(np.array([len(r) for r in raw], dtype=np.int64)[owner] - place * WINDOW_BYTES, WINDOW_BYTES)
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW_BYTES), owner, held


@dataclass
class LanguageModel:
    languages: list[str]
    filters: list[np.ndarray]  # for each width, (width, 256, FILTERS)
    weights: list[np.ndarray]  # softmax layer: matrix and bias

    def responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in every window, and where it was."""
        most, where = [], []
        for table in self.filters:
            n = WINDOW_BYTES - len(table) + 1
            total = table[0][data[:, :n]]
            for k in range(1, len(table)):
                total += table[k][data[:, k:k + n]]
            place = total.argmax(axis=1)
            where.append(place)
            most.append(np.take_along_axis(total, place[:, None, :], axis=1)[:, 0, :])
        return np.maximum(np.hstack(most), 0), np.hstack(where)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for every whole text; texts without a
        letter are undetermined, with probability zero."""
        data, owner, held = windows(texts)
        total = np.zeros((len(texts), max(len(self.languages), 1)))
        if self.languages:
            weighted = np.zeros((len(data), len(self.languages)))
            for first in range(0, len(data), 128):  # so few that the responses stay in the cache
                part = slice(first, first + 128)
                strongest = np.hstack([self.strongest(table, data[part]) for table in self.filters])
                weighted[part] = np.log(softmax(np.maximum(strongest, 0) @ self.weights[0] + self.weights[1]) + 1e-9)
            weighted *= held[:, None]
            for c in range(len(self.languages)):
                total[:, c] = np.bincount(owner, weighted[:, c], minlength=len(texts))
            total /= np.maximum(np.bincount(owner, held, minlength=len(texts)), 1)[:, None]
        share, best = softmax(total), total.argmax(axis=1)
        known = np.array([bool(self.languages) and any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist())]
        return names, np.where(known, share[np.arange(len(texts)), best], 0.0)

    @staticmethod
    def strongest(table: np.ndarray, data: np.ndarray) -> np.ndarray:
        n = WINDOW_BYTES - len(table) + 1
        total = np.take(table[0], data[:, :n], axis=0)
        for k in range(1, len(table)):
            total += np.take(table[k], data[:, k:k + n], axis=0)
        return total.max(axis=1)


def fit(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 3) -> LanguageModel:
    """Train a model on some windows of each text."""
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))]
    model = LanguageModel(languages, filters, weights)
    if len(languages) < 2:
        return model
    data, owner, _ = windows(texts)
    order = rng.permutation(len(data))
    order = order[np.argsort(owner[order], kind="stable")]
    first = np.searchsorted(owner[order], np.arange(len(texts)))
    used = order[np.arange(len(order)) - first[owner[order]] < WINDOWS_PER_TEXT]
    wanted = np.eye(len(languages))[np.searchsorted(languages, labels)][owner]
    adam = Adam([*filters, *weights], rate)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            strongest, where = model.responses(data[rows])
            error = (softmax(strongest @ weights[0] + weights[1]) - wanted[rows]) / len(rows)
            back = error @ weights[0].T * (strongest > 0)
            steps = []
            for i, table in enumerate(filters):
                part, change = slice(i * FILTERS, (i + 1) * FILTERS), np.zeros_like(table)
                for k in range(len(table)):  # only the strongest place of each filter learns
                    seen = np.take_along_axis(data[rows], where[:, part] + k, axis=1)
                    np.add.at(change[k], (seen, np.arange(FILTERS)), back[:, part])
                steps.append(change)
            adam.step([*steps, strongest.T @ error, error.sum(axis=0)])
    return model


def training_sample(docs: DataFrame, lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """(text, lang) of about `per_language` documents of every language, chosen by a hash of their ids."""
    known = docs.where(F.col(lang).isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id"), 4) != 2))
    sizes = F.broadcast(known.groupBy(lang).count())  # a row for each language
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000.0 * per_language) / F.col("count")
    return known.join(sizes, lang).where(share).select("doc_id", "text", F.col(lang).alias("lang"))


def train_language_model(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to a bounded sample of `docs` (doc_id, text, lang)."""
    rows = training_sample(docs, per_language=per_language).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text. A NULL
    text, or one without a letter, is `und` with score zero."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string")), identify,
                       "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document with a model fitted to the table's own labels."""
    model = train_language_model(read_parquet(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
    found = identify_languages(read_parquet(spark, data_dir, "documents", ["doc_id", "text"]), model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
