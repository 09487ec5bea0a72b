"""Credentials in texts: known forms by pattern, unknown ones by entropy.

Known forms are an assignment to a telling name, a cloud access key and a long
hexadecimal string. Beside them, every long unbroken string with both letters
and digits is a candidate. A window slides over it while the counts of the
characters inside are updated by the one that enters and the one that leaves,
so that the Shannon entropy of every window costs one step. Hexadecimal windows,
windows of digits and letters of one case, and windows of the wider alphabet have
thresholds of their own, and those that match an allow-list do not count. What a known form leaves of a string is
judged like any other string.

All of it is column expressions over one row: no shuffle and no Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.expressions import let
from civicpulse.session import read_parquet

# (?i) covers ASCII letters only. The value is group 2.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_CHARS = 6
# Both match whole runs, so a minimum length in the pattern drops short runs and moves no other match.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "entropy"]

ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
# From the start of a run only, so that one long run is read once.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+")
WINDOW = 20
# Of random windows, 2 to 3 in 100 stay below the threshold of their class.
BOTH = r"^(?=.*[0-9])(?=.*[A-Za-z])"
CLASSES = ((BOTH + r"[0-9a-fA-F]+$", 3.0), (BOTH + r"([0-9a-z]+|[0-9A-Z]+)$", 3.4))
MIXED_BITS = 3.7
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
           # Any 20 letters in alphabetical order hold one of the last four.
           r"(?i)example|sample|placeholder|xxxx|0123456789|abcdef|ghijkl|mnopqr|stuvwx")

SPAN = "struct<start:int,kind:int,end:int>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all leftmost, non-overlapping matches, with the matched text.

    What lies between the matches and the matches themselves alternate, so
    their lengths add up to the positions, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.char_length(pair["text"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(between, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("text")))
    spans = F.aggregate(F.filter(pairs, lambda p: p["text"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def peak_entropy(value: Column, window: int = WINDOW, counted: Callable[[Column, Column], Column] | None = None) -> Column:
    """Greatest Shannon entropy, in bits a character, of any `window`
    consecutive characters of a string over ALPHABET for which
    `counted(bits, characters)` is true."""
    plogp = F.lit([0.0] + [n * math.log2(n) for n in range(1, window + 1)])

    def place(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1

    def step(state: Column, i: Column) -> Column:
        comes = place(i)
        goes = F.when(i > window, place(i - window)).otherwise(-1)
        more, less = F.get(state["counts"], comes), F.get(state["counts"], goes)
        total = F.when(comes == goes, state["total"]).otherwise(
            state["total"] + F.get(plogp, more + 1) - F.get(plogp, more)
            + F.when(goes >= 0, F.get(plogp, less - 1) - F.get(plogp, less)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda n, j: n + (j == comes).cast("int") - (j == goes).cast("int"))
        bits = F.when(i >= window, math.log2(window) - total / window).otherwise(0.0)

        def peak(bits: Column) -> Column:
            higher = bits > state["peak"]
            if counted:
                higher = higher & counted(bits, F.substring(value, i - window + 1, F.lit(window)))
            return F.when(higher, bits).otherwise(state["peak"])

        return F.struct(counts.alias("counts"), total.alias("total"), let(bits, peak).alias("peak"))

    start = F.struct(F.lit([0] * len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)), start, step, lambda s: s["peak"])


def blank(text: Column, spans: Column) -> Column:
    """`text` with a space for every character in `spans`, which may overlap."""

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        spaces = F.repeat(F.lit(" "), s["end"] - F.greatest(state["at"], s["start"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap, spaces).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    blanked = F.aggregate(F.sort_array(spans), start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All secrets of a text as an array of (start, kind, end), by start and
    then in the order of KINDS; positions are code points, the end exclusive.

    A high-entropy string next to a known form is reported without it. An
    `allowed` pattern exempts a string that it matches as a whole, and otherwise
    only the windows in which it is found. A NULL or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    value = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assigned = F.filter(F.zip_with(matches(text, ASSIGN, 0), value, lambda s, v: F.when(F.char_length(v) >= ASSIGN_VALUE_CHARS, s)),
                        lambda s: s.isNotNull())
    known = F.concat(assigned, matches(text, ACCESS, 1), matches(text, HEX, 2))

    def is_random(bits: Column, characters: Column) -> Column:
        enough = bits >= MIXED_BITS
        for pattern, least in CLASSES:
            enough = enough | ((bits >= least) & characters.rlike(pattern))
        for pattern in allowed:
            enough = enough & ~characters.rlike(pattern)
        return enough

    def random_looking(c: Column) -> Column:
        exempt = F.lit(False)
        for pattern in allowed:
            exempt = exempt | c["text"].rlike(f"^(?:{pattern})$")
        return ~exempt & (peak_entropy(c["text"], counted=is_random) > 0)

    def add(found: Column) -> Column:
        others = let(blank(text, found), lambda rest: F.filter(matches(rest, CANDIDATE, 3), random_looking))
        return F.transform(F.sort_array(F.concat(found, others)), lambda s: F.struct(s["start"], s["kind"], s["end"]))

    return let(known, add).cast(f"array<{SPAN}>")


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row, with the spans of `secret_spans`."""
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text), allowed).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """`text` with every span replaced by `mark`; overlapping spans become one."""

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mark))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def redact_texts(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, text: str = "text") -> DataFrame:
    """`docs` with all secrets in the texts replaced; rows and columns stay."""
    return docs.withColumn(text, let(secret_spans(F.col(text), allowed), lambda spans: redact(F.col(text), spans)))


def secret_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole documents table: how many of each known form, a
    digest of their places, and the places of all secrets as text."""
    found = scan_secrets(read_parquet(spark, data_dir, "documents", ["doc_id", "text"]))

    def listed(spans: Column) -> Column:
        names = F.lit(KINDS)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
