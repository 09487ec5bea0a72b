"""Encoding with a `sentencepiece` BPE model by a table of last tokens.

Merging is local: a row of tokens is what BPE makes of a text exactly if every
two neighbours in it are compatible, that is, if their joined text merges back
into those two. Every prefix of a text therefore has one last token. An automaton
over all pieces reports the tokens that end at each character; the one that is
compatible with the last token of the prefix before it is entered in the table,
and the ids are read from the table backwards.

Texts are first cut into words wherever no piece can cross, and the tokens of
recurring words are remembered.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.textbatch import map_batches, slices
from civicpulse.session import read_parquet

SPACE = "▁"  # stands for a space in pieces
NO_PIECE = -np.inf
# Words, and followers of each token, that a worker remembers.
REMEMBERED = 1 << 19
FOLLOWERS = 1 << 10
LONG_WORD = 64  # characters; longer words are encoded each time


def word_pattern(pieces: Iterable[str], characters: set[str]) -> str:
    """Pattern of the strings that can be encoded apart, as no piece crosses their
    ends: spaces and what follows them, letters and other characters apart if all
    pieces keep them apart, and single characters that no piece holds."""
    bodies = [piece.lstrip(SPACE) for piece in pieces]
    if any(SPACE in body for body in bodies):
        raise ValueError("the model has pieces that go on after a space")
    known = sorted(characters - {SPACE})
    kinds = [known]
    if all(body.isalpha() or not any(map(str.isalpha, body)) for body in bodies):
        kinds = [[c for c in known if c.isalpha()], [c for c in known if not c.isalpha()]]
    strings = [f"{SPACE}*[{''.join(map(re.escape, kind))}]+" for kind in kinds if kind]
    return "|".join([*strings, f"{SPACE}+", "."])


class Memory(dict):
    """Results of `compute`, kept for strings that are likely to come back. Once
    there are `most` of them, it starts anew."""

    def __init__(self, compute: Callable[[str], object], most: int):
        self.compute, self.most = compute, most

    def __missing__(self, key: str) -> object:
        result = self.compute(key)
        if len(key) <= LONG_WORD:
            if len(self) >= self.most:
                self.clear()
            self[key] = result
        return result


class Token(Memory):
    """A piece, which looks up whether another one may stand right after it."""

    def __init__(self, piece: str, merge: Callable[[str], list[str]]):
        super().__init__(lambda other: merge(piece + other) == [p for p in (piece, other) if p], FOLLOWERS)
        self.piece = piece


class PieceEncoder:
    """Encoder and decoder for a BPE model that leaves texts as they are, puts a
    space in front and spells unknown characters in bytes."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        self.ids, self.score, self.byte_ids, self.spelled = {}, {}, [], []
        for i in range(processor.get_piece_size()):
            piece, spelled = processor.id_to_piece(i), b""
            if processor.is_byte(i):
                spelled = bytes([len(self.byte_ids)])
                self.byte_ids.append(i)
            elif processor.is_unknown(i):
                spelled = " ⁇ ".encode()
            elif not processor.is_control(i):
                spelled = piece.replace(SPACE, " ").encode()
                self.ids[piece], self.score[piece] = i, processor.get_score(i)
            self.spelled.append(spelled)
        characters = set("".join(self.ids))
        self.words = re.compile(word_pattern(self.ids, characters), re.DOTALL)
        self.start, self.automaton = Token("", self.merge), ahocorasick.Automaton()
        for piece in characters | {p for p in self.ids if self.merge(p) == [p]}:
            self.automaton.add_word(piece, (piece, len(piece), Token(piece, self.merge)))
        self.automaton.make_automaton()
        self.encoded = Memory(self.encode_word, REMEMBERED)

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: join the neighbours that make the piece of the
        greatest score, the leftmost of equal ones, until no two make a piece."""
        parts, score = list(text), self.score
        found = [score.get(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while found and (best := max(found)) != NO_PIECE:
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i:
                found[i - 1] = score.get(parts[i - 1] + parts[i], NO_PIECE)
            if i < len(found):
                found[i] = score.get(parts[i] + parts[i + 1], NO_PIECE)
        return parts

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as little-endian unsigned 32-bit integers."""
        last: list[Token | None] = [None] * (len(word) + 1)
        last[0] = self.start
        for end, (piece, length, token) in self.automaton.iter(word):
            end += 1
            if last[end] is None and (before := last[end - length]) is not None and before[piece]:
                last[end] = token
        ids, at = [], len(word)
        while at:
            piece = word[at - 1] if last[at] is None else last[at].piece
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text between the begin and end ids, in the same form."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([struct.pack("<I", self.begin), *map(self.encoded.__getitem__, words), struct.pack("<I", self.end)])

    def decode(self, ids: bytes) -> str:
        """Text of a row of ids, without the space that encoding put in front."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def share_model(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Send a model file, which has one size whatever the data, to the executors.
    The folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model: Broadcast, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, token_ids
    (little-endian unsigned 32-bit integers) and decoded.

    NULL and empty texts have the begin and end ids alone. Every row is encoded
    for itself, whatever its id; no rows give no rows. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model.value)
        for batch in slices(batches):
            ids = [pieces.encode(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([pieces.decode(i) for i in ids], pa.string())], names=["doc_id", "n_tokens", "token_ids", "decoded"])

    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string")), encode,
                       "doc_id long, n_tokens long, token_ids binary, decoded string")


def piece_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the whole documents table, with digests of the ids and of the decoded texts."""
    docs = read_parquet(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = encode_pieces(docs, share_model(spark, "piece_bpe_32k.model", tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
