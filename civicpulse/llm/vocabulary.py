"""Subword vocabularies in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Splits text into the pieces inside which byte-level merges happen.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def share_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Read a vocabulary file on the driver and send its text to the executors,
    which then need no copy of the file. The folder defaults to the environment
    variable TOKENIZER_DIR. A vocabulary is a file of a few MB, whatever the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=1)
def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_level_encoding(text: str) -> tiktoken.Encoding:
    """Encoder with the ids of a byte-level vocabulary file. Its merges are in
    the order of the ids that they make, which lets an id serve as its rank."""
    spec = json.loads(text)
    chars = byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(chars[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit integers (none for NULL);
    special tokens written out in the text get their own ids."""
    return np.asarray(encoding.encode_to_numpy(text or "", allowed_special="all", disallowed_special=()), dtype="<u4")
