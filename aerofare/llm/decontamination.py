"""Find benchmark passages in documents by spaced seeds, tolerating substituted words.

A spaced seed is a mask over consecutive words: only its marked positions are hashed, so
a changed word at an unmarked position goes unnoticed. The seeds of the benchmark are
joined with those of every document position. The masks are chosen so that every overlap
that counts as a leak holds a seed, wherever its changed words stand. Around each hit the
document and the benchmark item are laid side by side, and the overlap counts as a leak if
enough words of some stretch agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.words import mix, tiles, words
from aerofare.sources.tables import read_table

#: A leak is a stretch of so many words (or a whole shorter item) with this share in place.
STRETCH_WORDS, STRETCH_PERCENT = 13, 80
#: Masks that catch any two changed words in a full stretch, and in items of 10 to 12 words.
STRETCH_MASKS, SHORT_MASKS = ("111001011", "101110011"), ("111011", "11010011", "11111")
#: Benchmark words looked up in one scan of the documents; a larger benchmark takes more scans.
WORDS_A_SCAN = 2_000_000

_SIEVE_BITS = 22
_WORDS_AT_ONCE = 1 << 20
_LINKS = "doc_id long, item_id long, item_words int, matched_words int, start_word int"


def masks(length: int) -> tuple[str, ...]:
    """The masks for an item of so many words, enough for every change that a leak may have."""
    if length >= STRETCH_WORDS:
        return STRETCH_MASKS
    if length >= 10:
        return SHORT_MASKS
    if 100 * (length - 1) < STRETCH_PERCENT * length:
        return ("1" * length,)
    return tuple("1" * k + "0" + "1" * (length - k - 1) for k in range(length))


def seeds(codes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the marked words at each position where the whole mask fits."""
    last = max(len(codes) - len(mask) + 1, 0)
    total = np.full(last, int("1" + mask, 2), np.uint64)
    for k, mark in enumerate(mask):
        if mark == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + last]
    return mix(total)


class Passages:
    """The words of benchmark items, and their seeds in order of hash."""

    def __init__(self, items: list[tuple[int, str]]):
        batch = pa.array([text for _, text in items], pa.string())
        parts = [(tile.first + k, found.codes[found.offsets[k] : found.offsets[k + 1]]) for tile in tiles(batch) for found in [words(tile, lower=True)] for k in range(len(tile))]
        parts = [(k, codes) for k, codes in parts if len(codes)]
        self.ids = np.array([items[k][0] for k, _ in parts], np.int64)
        self.sizes = np.array([len(codes) for _, codes in parts], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([np.zeros(0, np.uint64), *(codes for _, codes in parts)])
        self.masks = sorted({mask for size in set(self.sizes.tolist()) for mask in masks(size)})
        hashes, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, (_, codes) in enumerate(parts):
            for mask in masks(len(codes)):
                own = seeds(codes, mask)
                hashes.append(own)
                owners.append(np.full(len(own), k))
                places.append(np.arange(len(own)))
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        hashes, owners, places = hashes[order], np.concatenate(owners)[order], np.concatenate(places)[order]
        # A seed that an item repeats at neighbouring places stands here once, with its first and last place.
        begins = np.ones(len(hashes), bool)
        begins[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]) | (places[1:] != places[:-1] + 1)
        first = np.flatnonzero(begins)
        self.hashes, self.owners, self.places = hashes[first], owners[first], places[first]
        self.last_places = places[np.append(first[1:], len(hashes))[: len(first)] - 1]
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.hashes >> np.uint64(64 - _SIEVE_BITS)] = True

    def hits(self, codes: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Distinct (document, item, word position where the item would begin) of all seed hits."""
        found = [np.zeros((0, 4), np.int64)]
        for mask in self.masks:
            own = seeds(codes, mask)
            at = np.flatnonzero(self.sieve[own >> np.uint64(64 - _SIEVE_BITS)])
            low, high = (np.searchsorted(self.hashes, own[at], side) for side in ("left", "right"))
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(at, count)
            found.append(np.stack([documents[at], self.owners[entry], at - self.last_places[entry], at - self.places[entry]], axis=1))
        spans = np.concatenate(found)
        if not len(spans):
            return spans[:, :3]
        # Each hit gives a span of places; the spans of a document and item are merged before they are listed.
        documents, items, first, last = spans[np.lexsort(spans[:, 2::-1].T)].T
        group = np.cumsum(np.concatenate(([0], (documents[1:] != documents[:-1]) | (items[1:] != items[:-1]))))
        shift = group * (len(codes) + self.sizes.max() + 2)
        done = np.concatenate(([np.iinfo(np.int64).min], np.maximum.accumulate(last + shift)[:-1]))
        first = np.maximum(first, done + 1 - shift)
        count = np.maximum(last - first + 1, 0)
        starts = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return np.stack([np.repeat(documents, count), np.repeat(items, count), starts], axis=1)

    def overlaps(self, codes: np.ndarray, offsets: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Words in place for each hit's item laid at its start, or 0 if no stretch holds enough of them."""
        documents, items, starts = hits.T
        low, high = np.maximum(starts, offsets[documents]), np.minimum(starts + self.sizes[items], offsets[documents + 1])
        sizes = np.minimum(STRETCH_WORDS, self.sizes[items])
        matched = np.zeros(len(hits), np.int64)
        fits = np.flatnonzero(high - low >= sizes)
        ends = np.cumsum((high - low)[fits])
        for some in np.split(fits, np.unique(np.searchsorted(ends, np.arange(_WORDS_AT_ONCE, ends[-1], _WORDS_AT_ONCE)))) if len(fits) else ():
            if not len(some):
                continue
            lengths = (high - low)[some]
            last = np.cumsum(lengths)
            first = last - lengths
            inside = np.arange(last[-1]) - np.repeat(first, lengths)
            at = inside + np.repeat(low[some], lengths)
            same = codes[at] == self.words[at + np.repeat((self.firsts[items] - starts)[some], lengths)]
            sums = np.concatenate([[0], np.cumsum(same)])
            size = np.repeat(sizes[some], lengths)
            held = sums[np.minimum(np.arange(last[-1]) + size, last[-1])] - sums[:-1]
            held[inside + size > np.repeat(lengths, lengths)] = 0
            enough = 100 * np.maximum.reduceat(held, first) >= STRETCH_PERCENT * sizes[some]
            matched[some] = np.where(enough, sums[last] - sums[first], 0)
        return matched


def _search(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best overlap of each document with each item it shares a seed with."""
    passages: Passages = shared.value
    for batch in batches:
        best = [np.zeros((0, 4), np.int64)]
        for tile in tiles(batch.column(1)):
            found = words(tile, lower=True)
            hits = passages.hits(found.codes, found.documents())
            matched = passages.overlaps(found.codes, found.offsets, hits)
            (documents, items, starts), matched = hits[matched > 0].T, matched[matched > 0]
            order = np.lexsort([starts, -matched, items, documents])
            rows = np.stack([documents + tile.first, items, matched, np.maximum(starts - found.offsets[documents], 0)], axis=1)[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            best.append(rows[new])
        rows, items, matched, starts = np.concatenate(best).T
        yield pa.record_batch([
            batch.column(0).take(pa.array(rows)),
            pa.array(passages.ids[items]),
            pa.array(passages.sizes[items].astype(np.int32)),
            pa.array(matched.astype(np.int32)),
            pa.array(starts.astype(np.int32)),
        ], ["doc_id", "item_id", "item_words", "matched_words", "start_word"])


def benchmark_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, words_a_scan: int = WORDS_A_SCAN) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each such pair.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    letters A to Z are folded. An item of fewer than 13 words must be there as a whole, one of
    fewer than 5 without a change. ``matched_words`` counts the item's words found in place,
    ``start_word`` is where in the document the item begins. Null and empty texts leak
    nothing; a repeated row gives its rows again; an empty table gives an empty result.

    The benchmark goes to every task, in parts of about ``words_a_scan`` words, each part
    with a scan of the documents of its own.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    size = benchmark.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    parts = -(-size // words_a_scan) or 1
    found = None
    for part in range(parts):
        items = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Passages([tuple(r) for r in items]))
        leaks = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(partial(_search, shared), _LINKS)
        found = leaks if found is None else found.union(leaks)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` found in ``documents``."""
    return benchmark_leaks(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
