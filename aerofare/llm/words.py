"""Words and rolling hashes of whole Arrow batches of text, without a loop over words.

A word is a run of UTF-8 bytes other than space and the control characters 9 to 13.
All functions work on flat arrays: the bytes of many documents end to end, the words
of many documents end to end, and offsets that say where each document begins.
Hashes are polynomials modulo 2**64 over random byte codes, finished by a mixing step,
so that equal strings get equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
TILE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        column = np.full(length, base, np.uint64)
        column[0] = 1
        out.append(np.cumprod(column))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of ``codes`` and the factors that shift a span to position 0."""
    length = max(TILE_BYTES, 1 << int(len(codes)).bit_length()) + 1
    powers, inverse = _powers(length)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return sums, inverse


def span_hashes(hashed: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the codes given to ``prefix_hashes``."""
    sums, inverse = hashed
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The random 64-bit code of each byte."""
    return _CODES[data]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(hashes)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


@dataclass
class Tile:
    """Some consecutive documents of a batch: ``first`` is the index of the first of them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def tiles(texts: pa.Array | pa.ChunkedArray, size: int = TILE_BYTES) -> Iterator[Tile]:
    """Cut a text column into tiles of whole documents; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Tile(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Words of a tile: byte spans, hashes and the offsets of each document's words."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def documents(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words(tile: Tile, lower: bool = False) -> Words:
    """Find and hash the words of a tile; ``lower`` folds the letters A to Z."""
    data = _LOWER[tile.data] if lower else tile.data
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[tile.offsets] = True
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside
    starts = np.flatnonzero(inside & (~before[:-1] | cut[:-1]))
    after = np.empty(len(data) + 1, bool)
    after[-1] = False
    after[:-1] = inside
    ends = np.flatnonzero(inside & (~after[1:] | cut[1:])) + 1
    codes = span_hashes(prefix_hashes(byte_codes(data)), starts, ends)
    return Words(starts, ends, codes, np.searchsorted(starts, tile.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``size`` words within one document."""
    documents = found.documents()
    if len(documents) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(found.codes) - size + 1
    total = found.codes[:last].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + found.codes[k : last + k]
    whole = documents[:last] == documents[size - 1 :]
    return mix(total[whole]), documents[:last][whole]
