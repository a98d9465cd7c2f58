"""Align the tokens of two tokenizers by the bytes they cover, and count what they link.

Both tokenizers cut a text into tokens that end at byte offsets. The shorter list of ends
drives a galloping search through the longer one: exponential steps bracket each end, a
binary search places it. Ends found in both lists cut the tokens into groups. The place of
an end and that of the end before it bound the tokens that overlap, which gives all links.

How many documents link a pair of ids is counted over the whole corpus. The commonest pairs,
a table of bounded size, are looked up where the documents lie; the others are joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.sources.tables import read_table
from aerofare.workspace import stored

#: Splits a text before byte pairs are merged, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Pairs that are sent to all tasks at most.
COMMON_PAIRS = 1 << 19
_TILE_CHARACTERS = 1 << 19

_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_PAIRS = "pairs array<long>, times array<int>"


@dataclass
class Tokenizers:
    """Both encoders, the bytes of each id, and the ids as text with what may follow them."""

    ranks: tiktoken.Encoding
    pieces: sentencepiece.SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    names: list[str]

    @property
    def size(self) -> int:
        return len(self.names) // 3


@lru_cache(maxsize=2)
def load_tokenizers(rank_file: str, piece_file: str) -> Tokenizers:
    """Read a byte-level rank file and a piece model; special tokens are left out of both."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        bytes_a[rank] = token
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    texts = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    bytes_b = [bytes([int(t[3:5], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
    names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(bytes_a), len(bytes_b)))]
    return Tokenizers(encoding, pieces, bytes_a, bytes_b, names)


def gallop(longer: np.ndarray, shorter: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The first place in ``longer`` with a value of at least each of ``shorter``.

    Both are ascending, and every value of ``shorter`` is at most the last of ``longer``.
    From its guess, each search doubles its steps until it has a bracket and then halves it.
    """
    last = len(longer) - 1
    low, high = guess - 1, guess.copy()
    open_, step = np.flatnonzero((low >= 0) & (longer[low] >= shorter)), 1
    while len(open_):
        high[open_] = low[open_]
        low[open_] = np.maximum(low[open_] - step, -1)
        open_, step = open_[(low[open_] >= 0) & (longer[low[open_]] >= shorter[open_])], 2 * step
    open_, step = np.flatnonzero(longer[high] < shorter), 1
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, last)
        open_, step = open_[longer[high[open_]] < shorter[open_]], 2 * step
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        above = longer[middle] >= shorter[open_]
        high[open_[above]], low[open_[~above]] = middle[above], middle[~above]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


@dataclass
class Alignment:
    """Groups and links of some documents end to end: each document ends a group.

    ``cut_a`` and ``cut_b`` are the last tokens of each group, ``link_a`` and ``link_b`` the
    tokens of each link.
    """

    cut_a: np.ndarray
    cut_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> Alignment:
    """Align two ascending lists of ends; ``first_*`` say where each document's tokens begin."""
    if len(ends_a) > len(ends_b):
        turned = align(ends_b, ends_a, first_b, first_a)
        return Alignment(turned.cut_b, turned.cut_a, turned.link_b, turned.link_a)
    sizes_a, sizes_b = np.diff(first_a), np.diff(first_b)
    within = np.arange(len(ends_a)) - np.repeat(first_a[:-1], sizes_a)
    place = gallop(ends_b, ends_a, np.repeat(first_b[:-1], sizes_a) + within * np.repeat(sizes_b, sizes_a) // np.repeat(sizes_a, sizes_a))
    common = ends_b[place] == ends_a
    # A token overlaps the others from where the token before it ended to where it ends itself.
    begin = np.concatenate(([0], (place + common)[:-1]))
    count = place - begin + 1
    link_a = np.repeat(np.arange(len(ends_a)), count)
    link_b = np.arange(len(link_a)) + np.repeat(begin - np.cumsum(count) + count, count)
    return Alignment(np.flatnonzero(common), place[common], link_a, link_b)


def _ends(ids: list[list[int]], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat = np.concatenate([np.array(own, np.int64) for own in ids])
    return flat, np.cumsum(sizes[flat]), np.concatenate(([0], np.cumsum([len(own) for own in ids])))


def _describe(tools: Tokenizers, ids_a: list[list[int]], ids_b: list[list[int]]) -> Iterator[tuple]:
    """The numbers, digest and pairs of documents that both tokenizers cover."""
    a, ends_a, first_a = _ends(ids_a, np.fromiter(map(len, tools.bytes_a), np.int64))
    b, ends_b, first_b = _ends(ids_b, np.fromiter(map(len, tools.bytes_b), np.int64))
    found = align(ends_a, ends_b, first_a, first_b)

    # The ids in the order of their groups, each with the mark that follows it.
    text = np.zeros(len(a) + len(b), np.int64)
    before = np.concatenate(([0], found.cut_b + 1))[np.searchsorted(found.cut_a, np.arange(len(a)))]
    after = found.cut_a[np.searchsorted(found.cut_b, np.arange(len(b)))] + 1
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[found.cut_a], mark_b[found.cut_b] = tools.size, 2 * tools.size
    text[np.arange(len(a)) + before], text[np.arange(len(b)) + after] = a + mark_a, b + mark_b

    documents = np.searchsorted(first_a, found.link_a, "right") - 1
    pairs, codes = np.unique((a[found.link_a] << 32) | b[found.link_b], return_inverse=True)
    held, times = np.unique(documents * len(pairs) + codes, return_counts=True)
    at = np.searchsorted(held, np.arange(len(ids_a) + 1) * len(pairs))
    pairs = pairs[held % len(pairs)]
    links = np.bincount(documents, minlength=len(ids_a))
    groups = np.diff(np.searchsorted(found.cut_a, first_a))
    for k in range(len(ids_a)):
        own = text[first_a[k] + first_b[k] : first_a[k + 1] + first_b[k + 1]].tolist()
        digest = hashlib.sha256("".join(map(tools.names.__getitem__, own))[:-1].encode()).hexdigest()
        yield len(ids_a[k]), len(ids_b[k]), groups[k], links[k], digest, pairs[at[k] : at[k + 1]], times[at[k] : at[k + 1]].astype(np.int32)


def _aligned(batches: Iterator[pa.RecordBatch], rank_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    tools = load_tokenizers(rank_file, piece_file)
    none = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32))
    schema = pa.schema([*[(c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
    for batch in batches:
        rows, texts = batch.column(0).to_pylist(), batch.column(1)
        at = 0
        while at < len(rows):
            to, size, tile = at, 0, []
            while to < len(rows) and (not tile or size < _TILE_CHARACTERS):
                tile.append(texts[to].as_py() or "")
                size, to = size + len(tile[-1]), to + 1
            ids_a = [tools.ranks.encode_ordinary(" " + text) if text else [] for text in tile]
            ids_b = tools.pieces.encode(tile, num_threads=1)
            covered = []
            for k, text in enumerate(tile):
                whole = (" " + text).encode()
                if text and all(b"".join(map(table.__getitem__, ids)) == whole for table, ids in ((tools.bytes_a, ids_a[k]), (tools.bytes_b, ids_b[k]))):
                    covered.append(k)
            out = [none] * len(tile)
            if covered:
                for k, found in zip(covered, _describe(tools, [ids_a[k] for k in covered], [ids_b[k] for k in covered]), strict=True):
                    out[k] = found
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip([rows[at:to], *zip(*out)], schema.types)], schema=schema)
            at = to


def _weighed(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """Sum the counts of the common pairs of each document; hand on its other pairs."""
    pairs, counts, best = common.value
    for batch in batches:
        own, times = batch.column("pairs"), batch.column("times")
        offsets = own.offsets.to_numpy().astype(np.int64)
        offsets, keys, times = offsets - offsets[0], own.flatten().to_numpy(), times.flatten().to_numpy()
        known, place = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        if len(pairs):
            place = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
            known = pairs[place] == keys
        sums = []
        for values in (best, counts):
            each = np.zeros(len(keys), np.int64)
            each[known] = times[known] * values[place[known]]
            sums.append(np.diff(np.concatenate(([0], np.cumsum(each)))[offsets]))
        rest = np.concatenate(([0], np.cumsum(~known)))[offsets].astype(np.int32)
        left = [pa.ListArray.from_arrays(rest, values[~known]) for values in (keys, times)]
        kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
        yield pa.record_batch([*[batch.column(c) for c in kept], *map(pa.array, sums), *left], [*kept, "n_best", "count_sum", "pairs", "times"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): documents that hold a pair linked, and whether no pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn("id", F.shiftright("pair", 32))
    most = counts.groupBy("id").agg(F.max("n").alias("most"))
    return counts.join(most, "id").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def _common(spark: SparkSession, counts: DataFrame, limit: int):
    """At most ``limit`` of the commonest pairs as a broadcast, and the count below which pairs are left out."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("level")).agg(F.count("*").alias("pairs")).collect()
    least, room = 2**62, limit
    for level, size in sorted(map(tuple, sizes), reverse=True):
        if size > room:
            break
        least, room = 2**level, room - size
    table = counts.filter(F.col("n") >= least).toArrow().sort_by("pair")
    return spark.sparkContext.broadcast(tuple(c.to_numpy() for c in table.columns)), least


def token_links(spark: SparkSession, documents: DataFrame, rank_file: str, piece_file: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers meet in each document.

    Tokenizer A is a byte-level rank file, which reads a space and the text; B is a piece
    model, which adds that space itself. Returns doc_id, n_a, n_b (tokens), n_groups,
    n_links, n_best (links to the partner that most documents give their A id), count_sum
    (documents with the same link, over all links) and groups_sha256, the digest of the
    groups written as ``a1,a2|b1;a3|b2``. Texts that are null, empty, or changed by a
    tokenizer have no tokens: zeros and an empty digest. Strings of special tokens are plain
    text. Every row of ``documents`` gives one, whether its id is repeated or null; other
    columns are ignored; an empty table gives an empty result. The files must lie at the
    same path on every machine.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = texts.mapInArrow(partial(_aligned, rank_file=rank_file, piece_file=piece_file), f"{_COLUMNS}, {_PAIRS}")
    aligned = stored(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(spark, pair_counts(aligned), "token-pairs")
    common, least = _common(spark, counts, common_pairs)
    weighed = aligned.mapInArrow(partial(_weighed, common=common), f"{_COLUMNS}, row long, n_best long, count_sum long, {_PAIRS}")

    rare = counts.filter(F.col("n") < least)
    if not rare.isEmpty():
        weighed = stored(spark, weighed, "weighed-tokens")
        each = weighed.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times")))).join(rare, "pair")
        sums = each.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
        weighed = weighed.join(sums, "row", "left")
        weighed = weighed.withColumns({c: F.col(c) + F.coalesce(r, F.lit(0)) for c, r in (("n_best", "rare_best"), ("count_sum", "rare_sum"))})
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """The token links of all ``documents``; ``TOKENIZER_DIR`` names the folder of both tokenizers."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (RANKS, PIECES)]
    return token_links(spark, read_table(spark, folder, "documents"), *files)
