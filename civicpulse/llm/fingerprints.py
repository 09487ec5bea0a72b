"""Compact document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once. The top bits of the hash choose a bin,
and each bin keeps its smallest hash. An empty bin takes the value of a filled
bin, picked by a hash of the two bins, so that equal sets of filled bins lead
to equal picks (optimal densification). Of each bin only the lowest four bits
are stored; the share of bins that agree by chance is taken off the likeness.

All of it is column expressions over one row, so a fingerprint needs no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.expressions import let
from civicpulse.session import materialize, read_parquet

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 4
BINS_PER_LONG = 64 // KEPT_BITS
PROBES = 6
LAST_ID = 2**63 - 1


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of `words` words; a shorter text is one shingle."""
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def runs(hashes: Column) -> Column:
        joined = hashes
        for k in range(2, words + 1):  # past the end, NULL leaves a hash as it is
            joined = F.zip_with(joined, F.slice(hashes, k, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return F.slice(joined, 1, F.greatest(F.size(hashes) - (words - 1), F.lit(1)))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)),
               lambda h: F.when(F.size(h) > 0, runs(h)).otherwise(F.array(F.lit(0).cast("long"))))


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as an array of longs, each packing the kept bits
    of several bins. NULL, empty and blank texts share one fingerprint."""

    def densify(bins: Column, least: Column) -> Column:
        """Empty bins ask one bin after another in an order of their own; those
        that meet no filled bin soon take the one that ranks first for them."""

        def donor(b: Column) -> Column:
            asked = [F.get(bins, _bin(F.xxhash64(b, F.lit(k)))) for k in range(PROBES)]
            ranked = F.array_min(F.transform(least, lambda v: F.struct(F.xxhash64(b, _bin(v)).alias("rank"), v.alias("v"))))
            return F.xxhash64(F.coalesce(*asked, ranked["v"]), b)  # mixed, lest one value decide many bins

        return F.transform(bins, lambda v, b: F.coalesce(v, donor(b)))

    def pack(least: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(least, _bin), least)
        bins = let(by_bin, lambda m: F.transform(F.lit(list(range(BINS))).cast("array<long>"), lambda b: F.element_at(m, b)))
        return let(let(bins, lambda b: densify(b, least)), lambda f: F.transform(
            F.sequence(F.lit(1), F.lit(BINS), F.lit(BINS_PER_LONG)),
            lambda i: F.aggregate(F.slice(f, i, BINS_PER_LONG), F.lit(0).cast("long"),
                                  lambda packed, v: F.shiftleft(packed, KEPT_BITS).bitwiseOR(v.bitwiseAND((1 << KEPT_BITS) - 1)))))

    return let(F.sort_array(shingle_hashes(text, words)), lambda s: let(
        F.filter(s, lambda v, i: F.coalesce(_bin(v) != _bin(F.get(s, i - 1)), F.lit(True))), pack))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard) of two fingerprints, 0 to 1."""
    ones = int("0001" * BINS_PER_LONG, 2)

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        folded = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(folded.bitwiseOR(F.shiftrightunsigned(folded, 1)).bitwiseAND(ones))

    agree = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, d: n + d) / BINS
    chance = 2.0 ** -KEPT_BITS
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def as_hex(packed: Column) -> Column:
    """A fingerprint as text of one hexadecimal digit per bin."""
    return F.lower(F.array_join(F.transform(packed, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def next_documents(docs: DataFrame) -> DataFrame:
    """(key, next_key, wanted) for each distinct key of `docs` (key, text): the
    following key in ascending order, the first one after the last, and how many
    characters of the key's text the document before it wants (a quarter of its own).

    Only keys and lengths are put in order: by range over all tasks, and each
    range's ends are then matched, one row per range.
    """
    sizes = docs.groupBy("key").agg(F.max(F.floor(F.char_length("text") / 4)).alias("quarter"))
    ranged = materialize(sizes.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "order")
    ends = ranged.groupBy("part").agg(F.min("key").alias("first_key"), F.max_by("quarter", "key").alias("last_quarter"))
    by_part = Window.partitionBy(F.lit(0)).orderBy("part")
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select(
        "part", F.coalesce(F.lead("first_key").over(by_part), F.first("first_key").over(everything)).alias("after"),
        F.coalesce(F.lag("last_quarter").over(by_part), F.last("last_quarter").over(everything)).alias("before"))
    inside = Window.partitionBy("part").orderBy("key")
    return (ranged.select("*", F.lead("key").over(inside).alias("next"), F.lag("quarter").over(inside).alias("previous"))
            .join(ends, "part").select("key", F.coalesce("next", "after").alias("next_key"), F.coalesce("previous", "before").alias("wanted")))


def edited_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, in which the
    last quarter is replaced by the start of the next document by ascending id.

    Returns doc_id, n_chars, edited (the edited text), fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document). NULL texts count as empty, NULL ids as one id
    after all others (the greatest long stands for it). Of several rows with the
    next id, the text that sorts first is taken for the edit and the smallest
    fingerprint for near_next.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = materialize(next_documents(docs), "neighbours")
    heads = (docs.join(order, "key").groupBy("key").agg(F.min(F.expr("left(text, wanted)")).alias("head")))
    heads = order.select(F.col("key").alias("previous_key"), F.col("next_key").alias("key")).join(heads, "key")
    heads = heads.select(F.col("previous_key").alias("key"), F.col("key").alias("next_key"), "head")
    n = F.char_length("text")
    edited = F.expr("concat(left(text, char_length(text) - char_length(text) div 4), left(head, char_length(text) div 4))")
    rows = docs.join(heads, "key").select("key", "next_key", n.alias("n_chars"), "text", edited.alias("edited"))
    rows = materialize(rows.select("key", "next_key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                                   fingerprint(F.col("text"), words).alias("fingerprint"),
                                   fingerprint(F.col("edited"), words).alias("edited_fingerprint")), "fingerprints")
    following = rows.groupBy("key").agg(F.min("fingerprint").alias("next_fingerprint")).withColumnRenamed("key", "next_key")
    return rows.join(following, "next_key").select(
        F.nullif("key", F.lit(LAST_ID)).alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table, in hexadecimal."""
    prints = edited_fingerprints(read_parquet(spark, data_dir, "documents", ["doc_id", "text"]))
    return prints.withColumns({c: as_hex(F.col(c)) for c in ("fingerprint", "edited_fingerprint")})
