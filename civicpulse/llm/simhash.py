"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit in one of their 32-bit halves. Each half is therefore indexed under
its 32 variants with one bit masked out: halves that differ in at most one bit
share a variant. An equality join on the variants finds all candidates, and a
bit count of the full fingerprints decides. Only distinct fingerprints take
part, so thousands of copies of one text are one entry.

Where more than `crowd` fingerprints share a half, its variants are refined by
variants of the other half's two 16-bit quarters. Those lists are bounded by
the number of ways to fill the bits left, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.components import connected_components
from civicpulse.llm.textbatch import free_name, map_batches, slices
from civicpulse.operators.key_filter import bitmap, with_membership
from civicpulse.session import broadcast_if_small, materialize, read_parquet

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CROWD = 500


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer. A-Z are
    lower-cased; words are separated by ASCII white space. A bit is set if it
    is set in over half of the shingles' hashes. No words give zero."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, text: str = "text",
                      name: str = "fingerprint") -> DataFrame:
    """`docs` with the column `name`, which replaces one of that name: the fingerprint of each text."""
    docs = docs.drop(name)
    position = docs.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, position):
            prints = [fingerprint(t, words) for t in batch.column(position).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.int64())], names=[*batch.schema.names, name])

    return map_batches(docs, add, docs.select("*", F.lit(0).cast("long").alias(name)).schema)


def _masked(value: Column, bits: int) -> Column:
    """The variants of a `bits`-bit number with one bit masked out, each with its bit's place on top."""
    return F.array(*(value.bitwiseAND((1 << bits) - 1 - (1 << i)).bitwiseOR(i << bits) for i in range(bits)))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints in column `fingerprint`
    that differ in at most `max_bits` bits (three at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find fingerprints that differ in at most 3 bits")
    low = 0xFFFFFFFF
    halves = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), half.alias("half"), other.alias("other"))
        for side, half, other in (
            (0, F.col("fingerprint").bitwiseAND(low), F.shiftrightunsigned("fingerprint", 32)),
            (1, F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(low))))))
        .alias("h")).select("fingerprint", "h.*")
    entries = halves.select("fingerprint", "side", "other", F.explode(_masked(F.col("half"), 32)).alias("variant"))
    crowded = (halves.groupBy("side", "half").count().where(F.col("count") > crowd)
               .select("side", F.explode(_masked(F.col("half"), 32)).alias("variant")).distinct()
               .withColumn("crowded", F.lit(True)))
    crowded = materialize(crowded, "crowded")
    entries = entries.join(broadcast_if_small(crowded), ["side", "variant"], "left")
    finer = F.flatten(F.array(
        F.transform(_masked(F.col("other").bitwiseAND(0xFFFF), 16), lambda v: v * 2),
        F.transform(_masked(F.shiftrightunsigned("other", 16), 16), lambda v: v * 2 + 1)))
    entries = entries.select("fingerprint", "side", "variant", F.explode(
        F.when(F.col("crowded"), finer).otherwise(F.array(F.lit(-1).cast("long")))).alias("finer"))
    key = ["side", "variant", "finer"]
    # Spark sizes the entries by the table they come from, a 64th of their number, and would broadcast them.
    pairs = entries.withColumnRenamed("fingerprint", "a").join(entries.withColumnRenamed("fingerprint", "b").hint("merge"), key)
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """(fingerprint, root) for every fingerprint that has another one within
    `max_bits` bits; fingerprints that reach each other over such links share a
    root. `prints` may repeat fingerprints."""
    distinct = materialize(prints.select("fingerprint").distinct(), "fingerprints")
    return connected_components(near_links(distinct, max_bits, crowd)).toDF("fingerprint", "root")


def with_roots(rows: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """`rows` with the column `root`, equal for rows of one near-duplicate group."""
    groups = near_duplicate_groups(rows, max_bits, crowd)
    return rows.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowd: int = CROWD,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint (a long)
    and component_id, the smallest doc_id of the group.

    NULL and empty texts, and texts of white space, have fingerprint zero and
    are linked like any other. Rows with equal ids stay separate rows. A group
    whose ids are all NULL has a NULL component_id.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(with_fingerprints(docs, words).select("doc_id", "fingerprint"), "prints")
    rows = with_roots(prints, max_bits, crowd)
    smallest = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "root").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowd: int = CROWD,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each near-duplicate group: the one with the
    smallest id. Of equal ids any one row stays, and rows without an id only
    where no other row of the group has one."""
    mark, row = free_name(docs, "fingerprint"), free_name(docs, "row")
    # Stored once, so that the numbers of the rows hold for both reads.
    rows = materialize(with_fingerprints(docs, words, text, mark).withColumn(row, F.monotonically_increasing_id()), "marked")
    keys = rows.select(F.col(mark).alias("fingerprint"), F.col(row).alias("row"), F.col(doc_id).alias("id"))
    first = with_roots(keys, max_bits, crowd).groupBy("root").agg(F.min(F.struct(F.isnull("id"), "id", "row")).alias("first"))
    # One bit for each row says whether it stays, so the texts are not shuffled.
    kept = free_name(rows, "kept")
    return with_membership(rows, bitmap(first, F.col("first.row")), F.col(row), kept).where(F.col(kept)).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, fingerprints in hexadecimal."""
    docs = read_parquet(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
