"""Token counts per section of a document.

A document is encoded once, whole, so that the counts add up to what a model
sees. The encoder's tokens cover the text without gaps, which gives every
token's span; the spans are matched with the sections by a sorted search.
A token that crosses section boundaries belongs to the section that holds its
first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.textbatch import map_batches, slices
from civicpulse.llm.vocabulary import byte_level_encoding, encode, share_vocabulary
from civicpulse.session import read_parquet

COUNTS = "doc_id long, section long, start long, end long, n_tokens long"


def section_starts(raw: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a text start; a line keeps its newline."""
    breaks = np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(raw)]])


def token_counts(docs: DataFrame, vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every line of every text: doc_id, section (from 0), its start
    and end in code points (end exclusive), and n_tokens.

    A NULL or empty text is one empty section without tokens. Rows with equal
    or NULL ids are counted each for themselves. A token that starts inside a
    character belongs to that character's line.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary.value)
        widths = np.zeros(encoding.n_vocab, dtype=np.int64)
        for token in encoding.token_byte_values():
            widths[encoding.encode_single_token(token)] = len(token)
        for token in encoding.special_tokens_set:
            widths[encoding.encode_single_token(token)] = len(token.encode())
        for batch in slices(batches):
            rows = []
            for doc, value in zip(*(c.to_pylist() for c in batch.columns)):
                raw = (value or "").encode()
                ids = encode(encoding, value)
                ends = np.cumsum(widths[ids])
                starts = section_starts(raw)
                owner = np.searchsorted(starts, ends - widths[ids], side="right") - 1
                chars = np.concatenate([[0], np.cumsum(np.frombuffer(raw, dtype=np.uint8) & 0xC0 != 0x80)])
                limits = chars[np.append(starts, len(raw))]
                n = len(starts)
                rows.append((np.full(n, -1 if doc is None else doc), np.full(n, doc is None), np.arange(n),
                             limits[:-1], limits[1:], np.bincount(owner, minlength=n)))
            doc, missing, *rest = (np.concatenate(c) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64(), mask=missing), *(pa.array(c, pa.int64()) for c in rest)],
                                             names=["doc_id", "section", "start", "end", "n_tokens"])

    return map_batches(docs.select(F.col(doc_id).cast("long"), F.col(text)), count, COUNTS)


def line_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every line of the documents table."""
    docs = read_parquet(spark, data_dir, "documents", ["doc_id", "text"])
    return token_counts(docs, share_vocabulary(spark, "byte_bpe_50k.json", tokenizer_dir))
