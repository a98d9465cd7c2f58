"""Near duplicates by SimHash: fingerprints that differ in few bits, found in binary tries.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all four-word
shingles. Two fingerprints within four bits of each other agree in two of any six blocks of
bits, so every pair meets in one of fifteen buckets. The fingerprints of a bucket form a
binary trie: in sorted order a node is a range. The trie is joined with itself by walking
pairs of nodes together; a pair adds up the bits in which its paths differ and is given up
once they exceed the limit. Node pairs that already hang together are not walked further.

Equal fingerprints count once. A bucket with too many of them is dealt over chunks, and each
pair of chunks is walked by a task of its own, so no bucket has to fit in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.components import connected_components
from aerofare.sources.tables import read_table
from aerofare.workspace import stored

SHINGLE_WORDS = 4
SEED = 42
#: Bits in which linked fingerprints differ at most.
DISTANCE = 4
#: Fingerprints of a bucket that one task walks.
CHUNK = 50_000

#: First bit and width of the blocks.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
_AGREEING = len(BLOCKS) - DISTANCE
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Node pairs walked at once, and members of two nodes that are compared without going deeper.
_FRONTIER, _LEAF = 1 << 18, 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's four-word shingles, 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(SHINGLE_WORDS, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(data[start:end], SEED) for start, end in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def bucket_keys() -> Column:
    """One key for each choice of blocks that linked fingerprints may agree in."""
    block = [F.shiftrightunsigned("bits", first).bitwiseAND(F.lit((1 << width) - 1)) for first, width in BLOCKS]
    keys = []
    for number, chosen in enumerate(combinations(range(len(BLOCKS)), _AGREEING)):
        key = F.lit(0).cast("long")
        for k in chosen:
            key = F.shiftleft(key, BLOCKS[k][1]).bitwiseOR(block[k])
        keys.append(key + F.lit(number << 32))
    return F.array(*keys)


class Walk:
    """Links between the fingerprints of some buckets, which stand in order of bucket and bits."""

    def __init__(self, buckets: np.ndarray, bits: np.ndarray):
        self.bits = bits
        self.groups = np.arange(len(bits))
        first = np.flatnonzero(np.concatenate(([True], np.any(buckets[1:] != buckets[:-1], axis=1))))
        last = np.append(first[1:], len(bits))
        crowded = last - first > 1
        # Neighbours in a trie are often near; what they connect need not be walked.
        near = np.bitwise_count(bits[1:] ^ bits[:-1]) <= DISTANCE
        near &= ~np.isin(np.arange(1, len(bits)), first)
        self._connect(np.flatnonzero(near), np.flatnonzero(near) + 1)
        first, last = first[crowded], last[crowded]
        self._walk([(63, np.stack([first, last, first, last, np.zeros_like(first)]))])

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give both ends of each link the smaller group of the two, until all agree."""
        while len(a):
            low, high = np.minimum(self.groups[a], self.groups[b]), np.maximum(self.groups[a], self.groups[b])
            apart = low < high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(self.groups, high[apart], low[apart])
            while (self.groups[self.groups] != self.groups).any():
                self.groups = self.groups[self.groups]
        self.changes = np.concatenate(([0, 0], np.cumsum(self.groups[1:] != self.groups[:-1])))

    def _open(self, pairs: np.ndarray) -> np.ndarray:
        """Node pairs with members that are not all in one group yet."""
        a, a_end, b, b_end, _ = pairs
        one = (self.changes[a_end] == self.changes[a + 1]) & (self.changes[b_end] == self.changes[b + 1])
        return pairs[:, ~(one & (self.groups[a] == self.groups[b]))]

    def _compare(self, pairs: np.ndarray) -> None:
        """Compare all members of small nodes and connect those that are near."""
        a, a_end, b, b_end, _ = pairs
        width = b_end - b
        count = (a_end - a) * width
        pair = np.repeat(np.arange(len(a)), count)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        one, two = a[pair] + at // width[pair], b[pair] + at % width[pair]
        near = (np.bitwise_count(self.bits[one] ^ self.bits[two]) <= DISTANCE) & (one != two)
        self._connect(one[near], two[near])

    def _walk(self, waiting: list[tuple[int, np.ndarray]]) -> None:
        """Take node pairs (range, range, differing bits) down the trie, deepest first."""
        while waiting:
            bit, pairs = waiting.pop()
            if pairs.shape[1] > _FRONTIER:
                half = pairs.shape[1] // 2
                waiting += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
                continue
            pairs = self._open(pairs)
            small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= _LEAF
            if bit < 0:
                small[:] = True
            self._compare(pairs[:, small])
            pairs = pairs[:, ~small]
            if not pairs.shape[1]:
                continue
            a, a_end, b, b_end, apart = pairs
            a_ones, b_ones = self._ones(a, a_end, bit), self._ones(b, b_end, bit)
            same = (a == b) & (a_end == b_end)
            children = [
                np.stack([a, a_ones, b, b_ones, apart]),
                np.stack([a_ones, a_end, b_ones, b_end, apart]),
                np.stack([a, a_ones, b_ones, b_end, apart + 1]),
                np.stack([a_ones, a_end, b, b_ones, apart + 1])[:, ~same],
            ]
            below = np.concatenate(children, axis=1)
            waiting.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= DISTANCE)]))

    def _ones(self, first: np.ndarray, last: np.ndarray, bit: int) -> np.ndarray:
        """Where the second child of each node begins: its members have the bit set."""
        low, high = first - 1, last.copy()
        while True:
            wide = high - low > 1
            if not wide.any():
                return high
            middle = (low + high) >> 1
            up = (self.bits[np.where(wide, middle, first)] >> np.uint64(bit)) & np.uint64(1) > 0
            high, low = np.where(wide & up, middle, high), np.where(wide & ~up, middle, low)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each fingerprint that is not the first of its group, and that first one."""
        tied = self.groups != np.arange(len(self.groups))
        return self.bits[tied], self.bits[self.groups[tied]]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the buckets of a sorted partition; one that is cut by a batch waits for its rest."""
    kept = np.zeros((0, 3), np.int64)

    def walk(rows: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((rows[:, 2].view(np.uint64), rows[:, 1], rows[:, 0]))
        rows = rows[order]
        found = Walk(rows[:, :2], rows[:, 2].copy().view(np.uint64)).links()
        return pa.record_batch([pa.array(bits.view(np.int64)) for bits in found], ["a", "b"])

    for batch in batches:
        rows = np.concatenate([kept, np.stack([batch.column(c).to_numpy() for c in range(3)], axis=1)])
        if not len(rows):
            continue
        open_ = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))
        whole = open_[-1] + 1 if len(open_) else 0
        if whole:
            yield walk(rows[:whole])
        kept = rows[whole:]
    if len(kept):
        yield walk(kept)


def near_fingerprints(distinct: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the distance; ``distinct`` has ``bits``, each once.

    Not every near pair gives a link, but both ends of each are connected by links.
    """
    keyed = distinct.select(F.explode(bucket_keys()).alias("bucket"), "bits")
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    placed = keyed.join(sizes, "bucket")
    # With c chunks a fingerprint meets every other in one of the c - 1 chunk pairs it belongs to.
    chunks = F.when(F.col("size") <= chunk, 1).otherwise(F.ceil(2 * F.col("size") / chunk)).cast("long")
    own = F.pmod(F.xxhash64("bits"), F.col("chunks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda k: (k != F.col("own")) | (F.col("chunks") == 1))
    placed = placed.withColumn("chunks", chunks).withColumn("own", own).select("bucket", "chunks", "own", F.explode(others).alias("other"), "bits")
    pair = F.least("own", "other") * F.col("chunks") + F.greatest("own", "other")
    dealt = placed.select("bucket", pair.alias("pair"), "bits").repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    return dealt.mapInArrow(_linked, "a long, b long")


def fingerprint_groups(spark: SparkSession, documents: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most four bits;
    ``component_id`` is the smallest id reachable over links. Null and empty texts have the
    fingerprint zero, which is linked like any other. Rows that repeat an id are documents of
    their own, and a row without an id still links others. An empty table gives an empty
    result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(spark, texts.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    classes = stored(spark, found.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(spark, stored(spark, near_fingerprints(classes.select("bits"), chunk).distinct(), "near-fingerprints"))
    members = classes.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "component").select("bits", "component_id")
    return found.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint groups of the ``documents`` table."""
    return fingerprint_groups(spark, read_table(spark, folder, "documents"))
