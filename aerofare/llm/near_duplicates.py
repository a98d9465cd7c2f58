"""Groups of near-duplicate documents by MinHash, banding and connected components.

Documents are sets of five-word shingles. Equal sets form one class, and only the
class's first document goes on. Its signature, the minima of many universal hash
functions, is cut into bands; documents that agree in a whole band are candidates.
A bucket's centre is its smallest document, and a document is first paired with a few
centres of its buckets, never with every member. Candidate pairs pass a comparison of
signatures and then of the full shingle sets.

Buckets with the same centre form a circle. Where a circle still holds more than one
component, it is searched exactly, in one pass: all members but those of its largest
component look up their shingles in an index of the whole circle. The index is cut into
blocks of bounded size, each held by one task, and a member visits every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.components import connected_components
from aerofare.llm.words import Words, distinct, mix, shingles, tiles, words
from aerofare.sources.tables import read_table
from aerofare.workspace import stored

SHINGLE_WORDS = 5
#: Two documents are linked from this share of common shingles on, in hundredths.
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 36, 4
#: A pair at the similarity limit keeps 75 % of its signature on average; under this
#: share it is given up. A true link falls below it less than once in ten million.
SIGNATURE_SHARE = 0.55
#: Centres that the first pass compares a document with, of one a band at most. The exact
#: search comes back to every bucket that the links found so far do not connect.
FIRST_CENTRES = 14
#: Characters of text whose shingles one task indexes.
BLOCK_CHARACTERS = 16_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)
_ROWS_AT_ONCE = 1024

_DESCRIBED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A to Z folded.

    A text with fewer words than a shingle gives its whole word sequence as one; a text
    without words, or null, gives an empty set.
    """
    for tile in tiles(texts):
        found: Words = words(tile, lower=True)
        hashes, documents = shingles(found, SHINGLE_WORDS)
        at = np.searchsorted(documents, np.arange(len(tile) + 1))
        for k in range(len(tile)):
            own = hashes[at[k] : at[k + 1]]
            if not len(own) and found.offsets[k] < found.offsets[k + 1]:
                own = _whole(found.codes[found.offsets[k] : found.offsets[k + 1]])
            yield distinct(own)


def _whole(codes: np.ndarray) -> np.ndarray:
    """One hash for a word sequence that is shorter than a shingle."""
    total = np.full(1, len(codes), np.uint64)
    for k in range(len(codes)):
        total = mix(total + codes[k])
    return total


def signature(own: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a set of shingles."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(own), _ROWS_AT_ONCE):
        hashed = own[at : at + _ROWS_AT_ONCE, None] * _FACTORS
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, folds, least = [], [], [], []
        for own in shingle_sets(batch.column(1)):
            sizes.append(len(own))
            mixed = mix(own)
            sums.append(mixed.sum(dtype=np.uint64))
            folds.append(np.bitwise_xor.reduce(mix(mixed)) if len(own) else np.uint64(0))
            least.append(signature(own))
        if not sizes:
            continue
        least = np.array(least, np.uint64)
        digests = (mix(least) >> np.uint64(56)).astype(np.uint8)
        keys = pa.ListArray.from_arrays(np.arange(0, (len(sizes) + 1) * BANDS, BANDS, dtype=np.int32), _band_keys(least).ravel())
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), np.array(sums, np.uint64).view(np.int64), np.array(folds, np.uint64).view(np.int64), pa.array([d.tobytes() for d in digests], pa.binary()), keys],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
        )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree often enough for the similarity limit."""
    width = BANDS * BAND_ROWS
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, width) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((left == right).mean(axis=1) >= SIGNATURE_SHARE))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets reach the similarity limit."""
    for batch in batches:
        keep = []
        for a, b in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common) > 0)
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


class Index:
    """Which members of a block hold a shingle."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]]):
        self.documents, self.components = (np.array([m[k] for m in members], np.int64) for k in (0, 1))
        self.sizes = np.array([len(m[2]) for m in members], np.int64)
        shingles = np.concatenate([m[2] for m in members])
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], np.repeat(np.arange(len(members)), self.sizes)[order]

    def linked(self, component: int, own: np.ndarray) -> np.ndarray:
        """One linked member of each other component."""
        first, last = (np.searchsorted(self.shingles, own, side) for side in ("left", "right"))
        count = last - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        common = np.bincount(self.owners[at], minlength=len(self.sizes))
        near = 100 * common >= SIMILARITY_PERCENT * (self.sizes + len(own) - common)
        found = np.flatnonzero(near & (common > 0) & (self.components != component))
        return self.documents[found[np.unique(self.components[found], return_index=True)[1]]]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the rows that ask to the members of their block, which come before them."""
    current, members, index = None, [], None
    for batch in batches:
        circles, blocks, asks, documents, components = (batch.column(k).to_pylist() for k in range(5))
        a, b = [], []
        for block, asking, document, component, own in zip(zip(circles, blocks), asks, documents, components, shingle_sets(batch.column(5)), strict=True):
            if block != current:
                current, members, index = block, [], None
            if not asking:
                members.append((document, component, own))
            elif members:
                index = index or Index(members)
                found = index.linked(component, own)
                a.extend([document] * len(found))
                b.extend(found.tolist())
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of either document beside it."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _confirmed(pairs: DataFrame, described: DataFrame, texts: DataFrame) -> DataFrame:
    alike = _with_both(pairs, described, "signature").mapInArrow(_alike, "a long, b long").distinct()
    return _with_both(alike, texts, "text").mapInArrow(_linked, "a long, b long")


def _links_past_centres(spark: SparkSession, circles: DataFrame, groups: DataFrame, texts: DataFrame, characters: int) -> DataFrame:
    """Links that connect the components within each circle (centre, doc_id), none left out."""
    placed = circles.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = placed.groupBy("centre", "component").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("centre").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("parts"), F.sum("members").alias("members"))
    # A document was compared with the centre before, so two documents need nothing more.
    mixed = mixed.filter("parts > 1 and members > 2").select("centre", "largest")
    rows = placed.join(mixed, "centre").join(texts.withColumn("characters", F.length("text")), "doc_id")
    rows = stored(spark, rows.select("centre", "largest", "doc_id", "component", "characters", "text"), "mixed-circles")

    blocks = rows.groupBy("centre").agg(F.ceil(F.sum("characters") / characters).cast("int").alias("blocks"))
    rows = rows.join(blocks, "centre")
    columns = ("doc_id", "component", "text")
    held = rows.select("centre", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks"), *columns)
    asking = rows.filter("component <> largest").select("centre", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), *columns)
    dealt = held.union(asking).repartition("centre", "block").sortWithinPartitions("centre", "block", "asks")
    return dealt.mapInArrow(_searched, "a long, b long")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Documents are linked when at least 75 % of their joint five-word shingles are common.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that carries it. Null and empty texts have no shingles and stay alone. Rows
    that repeat an id each give a row, with the links of any of them. A row without an id
    is linked to nothing, has a null component and is kept. An empty table gives an empty
    result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(spark, texts.mapInArrow(_describe, _DESCRIBED), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = described.filter("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    links = stored(spark, filled.select("doc_id", *same_set).join(classes, same_set).select("first_id", "doc_id").distinct(), "set-classes")
    firsts = links.select(F.col("first_id").alias("doc_id")).distinct()

    members = filled.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).filter("centre < last")
    circles = stored(spark, members.join(crowded.select("band", "centre"), "band").select("centre", "doc_id").distinct(), "circles")

    # Circles of two have no other chance to be compared, so they come first.
    sizes = circles.groupBy("centre").agg((F.count("*") > 2).alias("wide"))
    first = F.array_sort(F.collect_set(F.struct("wide", "centre")))
    centres = F.filter(first, lambda c, k: ~c["wide"] | (k < FIRST_CENTRES))["centre"]
    pairs = circles.filter("doc_id <> centre").join(sizes, "centre").groupBy(F.col("doc_id").alias("a")).agg(centres.alias("centres")).select("a", F.explode("centres").alias("b"))
    links = links.union(stored(spark, _confirmed(pairs, described, texts), "confirmed"))
    groups = connected_components(spark, links)
    found = stored(spark, _links_past_centres(spark, circles, groups, texts, block_characters), "found-in-circles")
    if not found.isEmpty():
        groups = connected_components(spark, groups.toDF("first_id", "doc_id").union(found))

    return described.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark, read_table(spark, folder, "documents"))
