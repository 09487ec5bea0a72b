"""Bounded slices of Arrow text batches, and vectorised hashing of their words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

import civicpulse

# Python works on so many characters at a time; one longer text is one slice.
SLICE_CHARS = 4_000_000

SPACE, WORD, SYMBOL = 0, 1, 2


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """`df.mapInArrow(function, schema)`, with this package's folder on the
    search path of the Python workers. Machines without that folder need the
    package installed, or passed with --py-files."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(civicpulse.__file__)))
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", root)
    return df.mapInArrow(function, schema)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def group_ends(texts: list[str | None], max_chars: int) -> Iterator[tuple[int, int]]:
    """Ranges of `texts` that hold about `max_chars` characters, or one longer text."""
    size, first = np.cumsum([len(t or "") for t in texts]), 0
    while first < len(texts):
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + max_chars, side="right")))
        yield first, last
        first = last


def text_groups(texts: list[str | None], max_chars: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """`texts` in groups of about `max_chars` characters."""
    for first, last in group_ends(texts, max_chars):
        yield texts[first:last]


def slices(batches: Iterable[pa.RecordBatch], text: int = 1, max_chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice hold about `max_chars`
    characters: memory then depends on the longest text, not on the row count."""
    for batch in batches:
        for first, last in group_ends(batch.column(text).to_pylist(), max_chars):
            yield batch.slice(first, last - first)


def byte_classes(symbols: bool) -> np.ndarray:
    """Class of each byte: letters, digits and every non-ASCII byte make words;
    other visible characters are symbols (or separators, if not asked for)."""
    table = np.full(256, SYMBOL if symbols else SPACE, dtype=np.uint8)
    table[:33] = SPACE
    table[127] = SPACE
    for span in (b"09", b"AZ", b"az"):
        table[span[0]:span[1] + 1] = WORD
    table[128:] = WORD
    return table


@lru_cache(maxsize=1)
def _hash_tables() -> tuple[np.ndarray, int, int]:
    values = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    return values, base, pow(base, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done, step = 1, base
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % 2**64
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hashed_words(texts: list[str | None], symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of `texts` in order, and the index of each
    word's text. With `symbols`, runs of other visible characters count too.
    NULL and empty texts have no words."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    kind = byte_classes(symbols)[raw]
    edge = np.flatnonzero(np.diff(kind, prepend=np.uint8(SPACE)))
    starts = edge[kind[edge] != SPACE]
    ends = edge[np.searchsorted(edge, starts, side="right")]
    values, base, inverse = _hash_tables()
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * _powers(base, len(raw)), out=total[1:])
    hashes = (total[ends] - total[starts]) * _powers(inverse, len(raw))[starts]
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    return mix(hashes), np.searchsorted(text_ends, starts, side="right")
