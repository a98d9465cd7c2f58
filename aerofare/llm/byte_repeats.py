"""Remove strings of 200 bytes that occur twice, by blockwise suffix sorting.

The suffixes of a block are sorted bucket by bucket, a bucket being those that share their
first 40 bytes. Ties that run longer are not read on: the suffixes at a difference cover of
positions are ranked beforehand, and any two suffixes meet ranked ones at a common distance
below 40. So a comparison costs two look-ups however long the tie is, and only ranks of the
sample are kept. Blocks are of bounded size (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.repeats import Stretch, Units, Windows, covered, repeated_ranges, with_keys
from aerofare.llm.words import Tile, byte_codes, tiles
from aerofare.sources.tables import read_table

STRING_BYTES, ANCHOR_BYTES = 200, 40
#: Bytes compared directly; also the period of the cover. The string is five periods long.
PERIOD = 40


def difference_cover(period: int) -> np.ndarray:
    """Residues whose pairwise differences give every residue, chosen greedily."""
    cover, missing = [0], set(range(1, period))
    while missing:
        gains = {x: {(x - c) % period for c in cover} | {(c - x) % period for c in cover} for x in range(period)}
        best = max(gains, key=lambda x: (len(gains[x] & missing), -x))
        cover.append(best)
        missing -= gains[best]
    return np.array(sorted(cover))


_COVERED = np.zeros(2 * PERIOD, bool)
_COVERED[(difference_cover(PERIOD)[:, None] + [0, PERIOD]).ravel()] = True
#: For two residues, the least distance at which both suffixes reach the cover.
_MEETING = np.array([[next(d for d in range(PERIOD) if _COVERED[a + d] and _COVERED[b + d]) for b in range(PERIOD)] for a in range(PERIOD)])


def _bytes(tile: Tile) -> Units:
    at = np.arange(len(tile.data))
    return Units(at, at + 1, byte_codes(tile.data), tile.offsets)


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows in the order of one or two keys, the first key foremost."""
    total = keys[0].astype(np.uint64)
    for key in keys[1:]:
        total = total * np.uint64(int(key.max(initial=0)) + 1) + key.astype(np.uint64)
    order = np.argsort(total)
    total = total[order]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.append(False, total[1:] != total[:-1])) if len(order) else 0
    return ranks


def long_ties(windows: Windows) -> np.ndarray:
    """Mark the suffixes whose first 200 bytes another suffix of the block shares."""
    data, marked = windows.data, np.zeros(len(windows.at), bool)
    if not len(windows.at):
        return marked
    size = len(data) - 7
    eight = _ranks(np.ndarray(size, ">u8", data.tobytes(), strides=(1,)))
    sixteen = _ranks(eight[:-8], eight[8:])
    start = _ranks(_ranks(sixteen[:-16], sixteen[16:])[:-8], eight[32:])

    residue = (np.arange(len(data)) - np.repeat(windows.begins[:-1], np.diff(windows.begins))) % PERIOD
    sample = np.flatnonzero(_COVERED[residue])
    cover = np.zeros(len(data) + STRING_BYTES, np.int64)
    for reach, known in ((PERIOD, start), (2 * PERIOD, cover)):
        sample = sample[sample + 4 * PERIOD <= len(data)] if reach > PERIOD else sample[sample + 2 * PERIOD <= len(data)]
        cover[sample] = _ranks(known[sample], known[sample + reach])

    suffix, bucket = np.arange(len(windows.at)), start[windows.at]
    while True:
        ordered = np.argsort(bucket, kind="stable")
        suffix, bucket = suffix[ordered], bucket[ordered]
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        sizes = np.diff(np.append(first, len(bucket)))
        tied = np.repeat(sizes > 1, sizes)
        suffix, first, sizes = suffix[tied], (np.cumsum(sizes * (sizes > 1)) - sizes)[sizes > 1], sizes[sizes > 1]
        if not len(suffix):
            return marked
        group = np.repeat(np.arange(len(first)), sizes)
        own, pivot = windows.at[suffix], windows.at[suffix[first + sizes // 2]][group]
        meet = _MEETING[residue[own], residue[pivot]]
        order = np.sign(cover[own + meet] - cover[pivot + meet])
        order = np.where(order == 0, np.sign(start[own + 4 * PERIOD] - start[pivot + 4 * PERIOD]), order)
        same = order == 0
        marked[suffix[same & (np.bincount(group[same], minlength=len(first))[group] > 1)]] = True
        suffix, bucket = suffix[~same], (2 * group + (order > 0))[~same]


STRINGS = Stretch(_bytes, STRING_BYTES, ANCHOR_BYTES, False, long_ties)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges, kept, removed, spans = batch.column(2), [], [], []
        sizes = []
        for tile in tiles(batch.column(1)):
            for k in range(len(tile)):
                data = tile.data[tile.offsets[k] : tile.offsets[k + 1]]
                own, gone = ranges[tile.first + k].values, np.zeros(len(data), bool)
                if own is not None and len(own):
                    gone = covered(np.stack([own.field(0).to_numpy(), own.field(1).to_numpy()], axis=1), len(data))
                sizes.append(len(data))
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(spark: SparkSession, documents: DataFrame, **limits: int) -> DataFrame:
    """doc_id, kept, n_bytes, n_removed, n_spans: every text without its repeated strings.

    A byte of the UTF-8 text goes if any 200 bytes around it also begin anywhere else, in
    the same document or another. ``kept`` is binary, as a string may begin or end inside
    a character; ``n_spans`` counts the stretches removed. Needs ``doc_id`` and ``text``.
    Null texts are empty; empty and short texts lose nothing; of rows that are equal, all
    lose their text from 200 bytes on. An empty table gives an empty result.
    """
    keyed = with_keys(documents)
    ranges = repeated_ranges(spark, keyed, STRINGS, **limits)
    rows = keyed.withColumn("doc_id", F.when(F.col("doc_order") < 2**63 - 1, F.col("doc_order"))).join(ranges, ["doc_order", "row"], "left")
    return rows.select("doc_id", "text", "ranges").mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the ``documents``, as counts and a digest."""
    left = remove_repeated_strings(spark, read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
