"""Subword encoding by a pair occurrence index.

The distinct words of a slice of documents are encoded together. An index maps
each mergeable pair to all positions where it stands. The pairs are taken in
ascending rank; one step merges every occurrence of a pair in all words, and the
pairs that arise beside the merged symbols join the index under their own rank.
Documents are then put together from the encoded words.

The vocabulary is a word-level one: lower case, white space dropped, and the
last symbol of a word marked as its end.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from civicpulse.llm.textbatch import map_batches, slices
from civicpulse.llm.vocabulary import byte_characters, share_vocabulary
from civicpulse.session import read_parquet

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
SLICE_CHARS = 16_000_000


@lru_cache(maxsize=1)
def differing_characters() -> tuple[str, str]:
    """Letters and digits that the `tokenizers` library takes for symbols, as its
    Unicode tables are older than those of `regex`, and those that it gives another
    lower-case form than Python does."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    listed = Split(Regex(r"[\p{L}\p{N}]+"), "removed", invert=True).pre_tokenize_str(everything)
    found = set("".join(regex.findall(r"[\p{L}\p{N}]+", everything)))
    unlisted, lower = found.difference(*(run for run, _ in listed)), Lowercase().normalize_str
    return "".join(sorted(unlisted)), "".join(sorted(c for c in found if lower(c) != c.lower()))


def words_without(characters: str) -> regex.Pattern:
    """The pattern of words where `characters` are neither letters nor digits."""
    if not characters:
        return WORDS
    return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{characters}]]+|[\p{{N}}--[{characters}]]"
                         rf"|(?:[^{WHITE_SPACE}\p{{L}}\p{{N}}]|[{characters}])+")
NO_PAIR = np.iinfo(np.int32).max


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PairIndexEncoder:
    """Encoder and decoder for one vocabulary file of the `tokenizers` library."""

    def __init__(self, spec: str, unlisted: str = "", recased: str = ""):
        self.differing, self.strict_words = {*unlisted, *recased}, words_without(unlisted)
        spec = json.loads(spec)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in {**vocab, **self.special}.items()}
        self.size = max(self.tokens) + 1
        of_byte = {b: c for c, b in byte_characters().items()}
        self.inner = np.array([vocab[of_byte[b]] for b in range(256)], dtype=np.int64)
        self.last = np.array([vocab[of_byte[b] + end] for b in range(256)], dtype=np.int64)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in model["merges"]], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], dtype=np.int64)
        self.rank_order = np.argsort(pairs)
        self.pairs = pairs[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of symbol pairs; NO_PAIR for those that never merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((right >= 0) & (self.pairs[at] == keys), self.rank_order[at], NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of tokens of each."""
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        # One more symbol, -1, follows the last; links that leave a word lead there.
        symbol = np.append(self.inner[data], -1)
        symbol[ends - 1] = self.last[data[ends - 1]]
        nothing = len(data)
        after, before = np.arange(1, nothing + 2), np.arange(-1, nothing)
        after[ends - 1] = after[nothing] = nothing
        before[np.concatenate([[0], ends[:-1]])] = nothing
        rank = np.append(self.ranks(symbol[:-1], symbol[after[:-1]]), NO_PAIR)

        index, active = defaultdict(list), []

        def add(positions: np.ndarray) -> None:
            order = np.argsort(rank[positions], kind="stable")
            positions = positions[order]
            found = rank[positions]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for value, part in zip(found[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts)):
                if value not in index:
                    heapq.heappush(active, value)
                index[value].append(part)

        if len(mergeable := np.flatnonzero(rank != NO_PAIR)):
            add(mergeable)
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[rank[at] == r]
            if len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
                # In a run such as "aaaa" every other pair is taken, from the left.
                first = np.flatnonzero(np.concatenate([[True], ~touching]))
                place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
                at = at[place % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.merged[r]
            symbol[gone] = -1
            rank[gone] = NO_PAIR
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            changed = np.concatenate([at, left[left != nothing]])
            rank[changed] = self.ranks(symbol[changed], symbol[after[changed]])
            symbol[nothing], rank[nothing] = -1, NO_PAIR
            if len(changed := changed[rank[changed] != NO_PAIR]):
                add(changed)
        kept = symbol[:-1] >= 0
        return symbol[:-1][kept], np.add.reduceat(kept, np.concatenate([[0], ends[:-1]]), dtype=np.int64)

    def split(self, text: str) -> list[str]:
        """Words of a text in normal form; special tokens stay as they are."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]
        words = []
        for part in parts:
            if part in self.special:
                words.append(part)
            else:
                # Capital sigma has two lower-case forms; the vocabulary wants the usual one everywhere.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                if part.isascii() or self.differing.isdisjoint(part):
                    words += WORDS.findall(part.lower())
                else:
                    words += self.strict_words.findall(Lowercase().normalize_str(part))
        return words

    def encode_batch(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
        """Token ids and decoded text of every text. Decoding puts a space
        between tokens, as the vocabulary names no decoder of its own."""
        numbers = WordNumbers()
        of_text = [np.fromiter(map(numbers.__getitem__, self.split(t or "")), dtype=np.int64) for t in texts]
        if not numbers:
            return [np.zeros(0, dtype="<u4") for _ in texts], ["" for _ in texts]
        words = list(numbers)
        ids, counts = self.encode_words(words)
        starts = np.cumsum(counts) - counts
        for word in self.special.keys() & numbers.keys():
            ids[starts[numbers[word]]] = self.special[word]
            counts[numbers[word]] = 1
        listed = ids.tolist()
        spelled = [" ".join(map(self.tokens.__getitem__, listed[s:s + n])) for s, n in zip(starts.tolist(), counts.tolist())]
        encoded = []
        for numbers_of in of_text:
            n = counts[numbers_of]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            encoded.append(ids[np.repeat(starts[numbers_of], n) + place].astype("<u4"))
        return encoded, [" ".join(map(spelled.__getitem__, numbers_of.tolist())) for numbers_of in of_text]


@lru_cache(maxsize=1)
def encoder(spec: str, differing: tuple[str, str]) -> PairIndexEncoder:
    return PairIndexEncoder(spec, *differing)


def encode_documents(docs: DataFrame, vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, token_ids
    (little-endian unsigned 32-bit integers) and decoded.

    NULL, empty and blank texts have no tokens and decode to an empty text.
    Every row is encoded for itself, whatever its id, and no rows give none.
    """
    differing = differing_characters()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary.value, differing)
        for batch in slices(batches, max_chars=SLICE_CHARS):
            ids, decoded = model.encode_batch(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "token_ids", "decoded"])

    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string")), encode,
                       "doc_id long, n_tokens long, token_ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the whole documents table, with digests of the ids and of the decoded texts."""
    docs = read_parquet(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = encode_documents(docs, share_vocabulary(spark, "word_bpe_49k.json", tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
