"""Collocations: phrases whose words stand together far more often than by chance.

Frequent phrases are mined in Toivonen's way. A sample of the documents proposes phrases.
One pass over all documents then counts exactly the proposed phrases and their negative
border: phrases that were not proposed although both phrases one word shorter inside them
were. If a border phrase proves frequent, longer phrases around it may have gone uncounted.
An expansion pass then counts the border of what is known by then, and with each phrase that
it counts also the longer ones around it, so that nothing stays open after it. As every part
of a frequent phrase is frequent, none is missed.

Which phrases were proposed is told to the tasks by a bit table of fixed size. A phrase that
is taken for a proposed one by chance is counted in vain; the counts themselves are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofare.llm.words import byte_codes, mix, prefix_hashes, span_hashes, tiles
from aerofare.sources.tables import read_table
from aerofare.workspace import stored

LONGEST = 5
#: Occurrences in a language from which a phrase is frequent.
SUPPORT = 100
#: One document in so many belongs to the sample.
SAMPLE_OF = 16
TOP = 2000

_TABLE_BITS = 26
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: 0: part of a word; 1: between words; 2: ends a piece of text, which no phrase crosses.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2

_COUNTED = "lang string, words int, phrase string, n long"


@lru_cache(maxsize=4096)
def _language_code(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())


class Phrases:
    """The words of a tile, and the phrases that begin at each of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        data = _LOWER[data]
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == 0
        cut = np.zeros(len(data) + 1, np.int64)
        cut[offsets] = 1
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | (cut > 0)))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | (cut > 0)))
        cut[:-1] += kind == 2
        self.pieces = np.cumsum(cut)[starts]
        self.documents = np.searchsorted(offsets, starts, "right") - 1
        self.codes = span_hashes(prefix_hashes(byte_codes(data)), starts, ends)
        self.languages = languages[self.documents]
        lengths = ends - starts
        #: All words with one space after each, and where each begins.
        self.begins = np.concatenate(([0], np.cumsum(lengths + 1)))
        self.text = np.full(self.begins[-1], 32, np.uint8)
        self.text[np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths)] = data[inside[1:-1]]

    def __len__(self) -> int:
        return len(self.codes)

    def hashes(self, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each phrase length: which words begin such a phrase, and its hash there."""
        sums = self.languages.copy()
        for k in range(1, min(longest, len(self)) + 1):
            last = len(self) - k + 1
            sums = sums[:last] * np.uint64(0x9E3779B97F4A7C15) + self.codes[k - 1 :]
            yield k, self.pieces[:last] == self.pieces[k - 1 :], mix(sums + np.uint64(k))

    def texts(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases of so many words at the given places, joined by single spaces."""
        begins, ends = self.begins[at], self.begins[at + words] - 1
        offsets = np.concatenate(([0], np.cumsum(ends - begins)))
        source = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], ends - begins)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.text[source]))


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[Phrases, list[str]]]:
    languages = batch.column(0).to_pylist()
    codes = np.array([_language_code(lang) for lang in languages], np.uint64)
    for tile in tiles(batch.column(1)):
        own = slice(tile.first, tile.first + len(tile))
        found = Phrases(tile.data, tile.offsets, codes[own])
        if len(found):
            yield found, languages[own]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count all phrases of the sample by their hash."""
    for batch in batches:
        for found, _ in _phrases(batch):
            hashes, counts = np.unique(np.concatenate([h[whole] for _, whole, h in found.hashes()]), return_counts=True)
            yield pa.record_batch([hashes.view(np.int64), counts], ["hash", "n"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each phrase given as a whole text."""
    for batch in batches:
        for found, _ in _phrases(batch):
            out, size = np.zeros(found.documents[-1] + 1, np.uint64), np.bincount(found.documents)
            first = np.searchsorted(found.documents, np.arange(len(size)))
            for k, _, hashes in found.hashes():
                out[size == k] = hashes[first[size == k]]
            yield pa.record_batch([out.view(np.int64)], ["hash"])


class BitTable:
    """A set of hashes as one bit each; it may hold more, but misses none."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - _TABLE_BITS)
        return (self.cells[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0

    @classmethod
    def of(cls, hashes: DataFrame) -> BitTable:
        """Built by Spark; at most one number for every 64 bits of the table reaches the driver."""
        place = F.shiftrightunsigned("hash", 64 - _TABLE_BITS)
        cells = hashes.select(F.shiftright(place, 6).alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _TABLE_BITS}) & 63 as int))").alias("bit"))
        found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        table = np.zeros(1 << (_TABLE_BITS - 6), np.uint64)
        table[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
        return cls(table)


def _counted(batches: Iterator[pa.RecordBatch], known, counted) -> Iterator[pa.RecordBatch]:
    """Count the known phrases and their border, less what an earlier pass has counted.

    A phrase belongs here if both phrases one word shorter inside it are in the table
    ``known``. The first pass also counts single words, and all words of a language as the
    phrase of no word. The expansion pass leaves out what the first one counted with its
    table ``counted``, but goes on from any phrase that it counts itself.
    """
    known, before = known.value, counted.value if counted else None
    for batch in batches:
        for found, languages in _phrases(batch):
            columns = []
            for k, whole, hashes in found.hashes():
                if k == 1:
                    wanted = whole if before is None else np.zeros(len(whole), bool)
                else:
                    wanted = whole & inside[:-1] & inside[1:]
                    if before is not None:
                        wanted &= ~(done[:-1] & done[1:])
                inside = known(hashes)
                if before is not None:
                    inside, done = inside | wanted, before(hashes)
                places = np.flatnonzero(wanted)
                if not len(places):
                    continue
                _, first, counts = np.unique(hashes[places], return_index=True, return_counts=True)
                places = places[first]
                spoken = pa.array(languages).take(pa.array(found.documents[places]))
                columns.append([spoken, pa.array(np.full(len(places), k, np.int32)), found.texts(places, k), pa.array(counts)])
            if before is None:
                each = np.bincount(found.documents, minlength=len(languages))
                columns.append([pa.array(languages), pa.array(np.zeros(len(each), np.int32)), pa.array([""] * len(each)), pa.array(each)])
            for column in columns:
                yield pa.record_batch(column, ["lang", "words", "phrase", "n"])


def frequent_phrases(spark: SparkSession, documents: DataFrame, support: int = SUPPORT, sample_of: int = SAMPLE_OF) -> DataFrame:
    """(lang, words, phrase, n) of every phrase of 1 to 5 words with at least ``support`` occurrences.

    The row with 0 words holds the number of all words of a language. ``documents`` needs
    ``text`` and ``lang``; a null text is empty and a null language is ``und``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Half the share of the support that the sample should hold; at least two, as most phrases occur once.
    expected = max(2, support // (2 * sample_of))
    sample = texts.filter(F.pmod(F.xxhash64("text", F.lit("phrase sample")), F.lit(sample_of)) == 0) if sample_of > 1 else texts
    proposed = sample.mapInArrow(_sampled, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= expected)

    def count(known: BitTable, counted: BitTable | None = None) -> DataFrame:
        tables = [spark.sparkContext.broadcast(t) if t else None for t in (known, counted)]
        counts = texts.mapInArrow(partial(_counted, known=tables[0], counted=tables[1]), _COUNTED)
        counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        return stored(spark, counts.filter((F.col("n") >= support) | (F.col("words") == 0)), "frequent-phrases")

    guessed = BitTable.of(proposed)
    found = count(guessed)
    hashes = found.filter(F.col("words").between(1, LONGEST - 1)).select("lang", "phrase").mapInArrow(_hashed, "hash long")
    frequent = BitTable.of(hashes)
    if (frequent.cells & ~guessed.cells).any():
        found = found.union(count(frequent, guessed))
    return found


def _part(first: int | Column, words: int | Column) -> Column:
    """So many words of the phrase, from the given one on."""
    return F.array_join(F.slice("own", first, words), " ")


def collocations(spark: SparkSession, documents: DataFrame, support: int = SUPPORT, top: int | None = TOP, sample_of: int = SAMPLE_OF) -> DataFrame:
    """The phrases of 2 to 5 words of each language that hold together best.

    Returns lang, rank, phrase, a, l, r, n, score. ``a`` is how often the phrase occurs and
    ``n`` the number of all words. At its weakest cut its parts occur ``l`` and ``r`` times,
    and ``score`` is 1000 a n / (l r), rounded down. Phrases that occur only as part of one
    longer phrase are left out. ``top`` limits each language; None returns all. Phrases do
    not cross the marks ``.,;:!?`` or line ends, and letters A to Z are folded. Repeated
    rows count as often as they occur; other columns are ignored; an empty table gives an
    empty result.
    """
    found = stored(spark, frequent_phrases(spark, documents, support, sample_of), "all-phrases")
    sizes = found.filter("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = found.filter("words > 0").select("lang", "phrase", F.col("n").alias("count"))
    phrases = found.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("own"))

    # Every shorter phrase inside a phrase occurs at least as often; if no more often, it has no life of its own.
    lengths = F.sequence(F.lit(2), F.col("words") - 1)
    inside = F.flatten(F.transform(lengths, lambda k: F.transform(F.sequence(F.lit(1), F.col("words") - k + 1), lambda at: _part(at, k))))
    longer = phrases.filter("words > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("cut")), "right": _part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alnr"}
    # Decimals of 38 digits hold the products; ``div`` keeps the whole part.
    cuts = cuts.join(sizes, "lang").withColumns({"above": exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), "below": exact["l"] * exact["r"]})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "n", "weakest.*")
    kept = scored.join(longer, ["lang", "phrase"], "left").filter("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long"))
    return (ranked if top is None else ranked.filter(F.col("rank") <= top)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 collocations of each language in ``documents``."""
    return collocations(spark, read_table(spark, folder, "documents"))
