"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text. A chunk starts at every word whose
hash is the smallest among its neighbours', so boundaries depend on nearby text
alone: text inserted or removed elsewhere moves no boundary of a shared passage.
Chunks have varying length; every two neighbouring chunks are digested together,
which makes a digest cover about 14 words, and a repeated passage of 50 words
always holds several. Digests that occur in more than one document are grouped
with partial aggregation, so a passage that a third of all documents share is
one row for each task before anything is shuffled.

A passage stays in the document with the smallest id that holds it and is
reported for every other one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.textbatch import free_name, map_batches, slices
from civicpulse.operators.key_filter import bitmap, key_slot, with_membership
from civicpulse.session import materialize, read_parquet

REACH = 3  # words on either side whose hashes a chunk start must beat
LONGEST = 12  # words after which a chunk ends anyway, as in a run of equal words
# A passage of 50 words keeps at least so many between its outer chunk boundaries.
MIN_WORDS = 27
PASSAGES = "doc_id long, text_hash long, start int, end int, word int, last_word int, digest long"


@lru_cache(maxsize=1)
def gear() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes that end at each byte: h = 2 * h + gear[byte],
    with the sum doubled in length four times instead of rolled byte by byte."""
    h = gear()[raw]
    for k in (1, 2, 4, 8):
        h[k:] += h[:-k] << np.uint32(k)
    return h


def chunk_starts(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of all words of a text, and the indexes of those at which a chunk starts."""
    blank = (raw <= 32) | (raw == 127)
    words = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(words):
        return words, words
    # Hash of what begins at the word, so that a passage's own bytes decide.
    ahead = np.minimum(words + 15, len(raw) - 1)
    value = np.pad(gear_hashes(raw)[ahead].astype(np.int64), REACH, constant_values=2**33)
    least = value[REACH:-REACH].copy()
    is_start = np.ones(len(words), dtype=bool)
    for k in range(1, REACH + 1):
        is_start &= (least < value[REACH - k:-REACH - k]) & (least <= value[REACH + k:len(value) - REACH + k])
    is_start[0] = True
    first = np.flatnonzero(is_start)
    cuts = (np.diff(np.append(first, len(words))) - 1) // LONGEST + 1
    return words, np.repeat(first, cuts) + LONGEST * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))


def digests(text: str) -> tuple[list[int], np.ndarray]:
    """A digest of every two neighbouring chunks, and their (start, end, first
    word, last word): positions in code points, both ends exclusive.

    Two chunks are shorter than the shortest passage that is reported, so a
    passage always takes several digests in a row, and 64 bits for each are
    enough to rule out chance."""
    encoded = text.encode()
    raw = np.frombuffer(encoded, dtype=np.uint8)
    words, first = chunk_starts(raw)
    if len(first) < 2:
        return [], np.zeros((0, 4), dtype=np.int64)
    limit = np.append(first, len(words))
    starts, ends = words[first[:-1]], np.append(words, len(raw))[limit[2:]]
    # White space after the last word belongs to no passage.
    found = [xxhash.xxh3_64_intdigest(encoded[a:b].rstrip()) for a, b in zip(starts.tolist(), ends.tolist())]
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return found, np.stack([chars[starts], chars[ends], first[:-1], limit[2:]], axis=1)


def chunk_digests(docs: DataFrame) -> DataFrame:
    """All digests of `docs` (doc_id, text_hash, text) with their places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            found = [digests(t or "") for t in batch.column(2).to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            places = np.concatenate([f[1] for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), *(pa.array(places[:, i], pa.int32()) for i in range(4)),
                 pa.array(np.array([d for f in found for d in f[0]], dtype=np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "start", "end", "word", "last_word", "digest"])

    return map_batches(docs, cut, PASSAGES)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of every document that an earlier document (by id) holds as well.

    Returns doc_id, text_hash (64 bits, which tell rows with equal ids
    or none apart), start and end in code points (end exclusive),
    n_words and first_doc_id, the smallest id that shares part of the span.
    Spans of fewer than `min_words` words are left alone, and so is what repeats
    only inside one document. NULL and short texts have no spans; rows without
    an id count as one document that comes last. Rows with equal ids count as
    one document, and equal rows among them are reported once.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    chunks = materialize(chunk_digests(docs), "chunks")
    key = F.coalesce("doc_id", F.lit(2**63 - 1))
    shared = materialize(chunks.groupBy("digest").agg(F.min(key).alias("first_doc_id"), F.max(key).alias("last"))
                         .where("first_doc_id < last").select("digest", "first_doc_id"), "shared")
    # Most digests occur once and need not be shuffled again.
    candidates = with_membership(chunks, bitmap(shared, key_slot("digest")), key_slot("digest"), "may_repeat").where("may_repeat").drop("may_repeat")
    later = candidates.join(shared.hint("merge"), "digest").where(key > F.col("first_doc_id")).drop("digest").distinct()
    document = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    reached = F.max("last_word").over(document.rowsBetween(Window.unboundedPreceding, -1))
    # Spans that overlap or touch make one passage.
    passage = F.sum(F.coalesce((F.col("word") > F.col("reached")).cast("int"), F.lit(0))).over(document)
    spans = (later.withColumn("reached", reached).withColumn("passage", passage).groupBy("doc_id", "text_hash", "passage")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                  (F.max("last_word") - F.min("word")).alias("n_words"), F.min("first_doc_id").alias("first_doc_id")))
    return spans.where(F.col("n_words") >= min_words).drop("passage")


def without_spans(text: Column, spans: Column) -> Column:
    """`text` without `spans`, an array of (start, end) that do not overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.sort_array(spans), start, lambda state, s: F.struct(
        s["end"].alias("at"), F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"])).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with every repeated passage cut out of all texts but the first
    that holds it. All rows and columns stay; most texts stay as they are, NULL
    and empty ones among them, and are not shuffled. Equal rows are cut alike."""
    found = materialize(repeated_passages(docs, min_words, doc_id, text), "spans")
    of_id, of_hash, cuts, may_have = (free_name(docs, name) for name in ("span_id", "span_hash", "spans", "may_have_spans"))
    spans = found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end"))).toDF(of_id, of_hash, cuts)
    tested = with_membership(docs, bitmap(found, key_slot("doc_id", "text_hash")), key_slot(F.col(doc_id).cast("long"), F.xxhash64(text)), may_have)
    same = F.col(doc_id).cast("long").eqNullSafe(F.col(of_id)) & (F.xxhash64(text) == F.col(of_hash))
    cut = F.when(F.col(cuts).isNotNull(), without_spans(F.col(text), F.col(cuts))).otherwise(F.col(text))
    joined = tested.where(F.col(may_have)).join(spans.hint("merge"), same, "left").withColumn(text, cut)
    return tested.where(~F.col(may_have)).select(docs.columns).unionByName(joined.select(docs.columns))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the whole documents table."""
    return repeated_passages(read_parquet(spark, data_dir, "documents", ["doc_id", "text"])).drop("text_hash")
