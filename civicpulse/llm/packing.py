"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths, which has one entry per possible length, is packed: lengths are
placed longest first, each into the emptiest open pattern that has room
(shortest-pack-first), and a pattern stands for any number of sequences. The
patterns are then joined back to the pieces by each piece's rank among those
of its length. No task sees more than its own documents. The broadcast slot list
is bounded by the sequence length alone, and the ranks at which each task starts
are one broadcast array per task, so the pieces are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.textbatch import map_batches, slices
from civicpulse.llm.vocabulary import byte_level_encoding, encode, share_vocabulary
from civicpulse.session import materialize, read_parquet

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0

PIECES = "doc_id long, start long, length long, doc_tokens long, token_ids binary, task int, rank long"
SLOTS = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def cut_documents(docs: DataFrame, vocabulary, size: int, separator: int) -> DataFrame:
    """One row per piece: its token ids as little-endian unsigned 32-bit
    integers, and its rank among the pieces of that length in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary.value)
        task, ranks = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encode(encoding, text), np.uint32(separator)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), task, ranks[len(piece)]))
                    ranks[len(piece)] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int64()])],
                names=["doc_id", "start", "length", "doc_tokens", "token_ids", "task", "rank"])

    return map_batches(docs, cut, PIECES)


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns for a length histogram, as (number of sequences,
    [(length, copies), ...]). Every counted length is placed exactly once."""
    open_packs: dict[int, list] = defaultdict(list)  # room left -> patterns
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r in open_packs if r >= length and open_packs[r]), default=None)
            if room is None:
                copies = min(size // length, left)
                count, content, room = left // copies, [], size
            else:
                count, content = open_packs[room].pop()
                copies = min(room // length, max(1, left // count))
                if (used := min(count, left)) < count:
                    open_packs[room].append((count - used, content))
                    count = used
            open_packs[room - copies * length].append((count, [*content, (length, copies)]))
            left -= count * copies
    return [pack for packs in open_packs.values() for pack in packs]


def slot_rows(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, ...]]:
    """Which ranks of a length go to which sequences and offsets."""
    rows, next_rank, sequence = [], Counter(), 0
    for count, content in patterns:
        offset = 0
        for length, copies in content:
            first = next_rank[length]
            next_rank[length] += count * copies
            rows.append((length, first, next_rank[length] - 1, copies, sequence, offset))
            offset += length * copies
        sequence += count
    return rows


def pack_documents(docs: DataFrame, vocabulary, size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the tokens of all documents into sequences of at most `size` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, doc_tokens, token_ids, sequence_id and offset (its place in
    the sequence). A NULL or empty text is the separator alone. Rows with equal
    or NULL ids are packed as documents of their own; no rows give no pieces.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Stored once: ranks then stay as they are when a lost task is run again.
    pieces = materialize(cut_documents(docs, vocabulary, size, separator), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(slot_rows(pack_lengths(histogram, size)), SLOTS)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # One row per task, so that it can be broadcast whatever the number of pieces.
    before = before.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    by_length = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(size).cast("long")), lambda n: F.col("before")[n])
    ranked = (pieces.join(F.broadcast(before.select("task", by_length.alias("before"))), "task")
              .withColumn("rank", F.col("rank") + F.get("before", F.col("length").cast("int"))))
    place = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(slots), "length")
            .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "start", "length", "doc_tokens", "token_ids",
                    (F.col("first_sequence") + F.expr("(rank - first_rank) div per_sequence")).alias("sequence_id"),
                    (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole documents table into 1,024-token sequences, with a
    checksum of each piece's ids in place of the ids."""
    docs = read_parquet(spark, data_dir, "documents", ["doc_id", "text"])
    packed = pack_documents(docs, share_vocabulary(spark, "byte_bpe_50k.json", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
