"""Remove phrases of 50 words that an earlier document has, by partitioned suffix trees.

Suffixes are split into groups by a phrase of their first 50 words, and by all 50 words
where such a group would not fit a task (see ``repeats``). Each group grows the top of its
suffix tree level by level: nodes are split by the next words, and branches that do not
hold several documents are cut off at once, so prefixes get only as long as they must.
Nodes that reach 50 words are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.repeats import Stretch, Units, Windows, covered, equal_names, repeated_ranges, with_keys
from aerofare.llm.words import Tile, prefix_hashes, span_hashes, tiles, words
from aerofare.sources.tables import read_table

PHRASE_WORDS, ANCHOR_WORDS = 50, 12
#: Words by which a tree node is split into its children.
LEVEL_WORDS = 10


def _words(tile: Tile) -> Units:
    found = words(tile)
    return Units(found.starts, found.ends, found.codes, found.offsets)


def deep_nodes(windows: Windows) -> np.ndarray:
    """Mark the suffixes below a node of 50 words that a smaller document shares."""
    hashed = prefix_hashes(windows.units.codes)
    suffix, node = np.arange(len(windows.at)), windows.anchor.view(np.uint64)
    for depth in range(0, PHRASE_WORDS, LEVEL_WORDS):
        begin = windows.at[suffix] + depth
        node = equal_names(node, span_hashes(hashed, begin, begin + LEVEL_WORDS))
        ordered = np.lexsort((windows.order[suffix], node))
        suffix, node = suffix[ordered], node[ordered]
        if not len(node):
            break
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        size = np.diff(np.append(first, len(node)))
        least = np.repeat(windows.order[suffix[first]], size)
        several = np.repeat(windows.order[suffix[first + size - 1]], size) > least
        suffix, node, least = suffix[several], node[several], least[several]
    marked = np.zeros(len(windows.at), bool)
    if len(suffix):
        marked[suffix[windows.order[suffix] > least]] = True
    return marked


PHRASES = Stretch(_words, PHRASE_WORDS, ANCHOR_WORDS, True, deep_nodes)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges, kept, counts, removed = batch.column(2), [], [], []
        for tile in tiles(batch.column(1)):
            found = words(tile)
            for k in range(len(tile)):
                first, last = found.offsets[k : k + 2]
                starts, ends = found.starts[first:last], found.ends[first:last]
                own = ranges[tile.first + k].values
                if own is not None and len(own):
                    data = np.stack([own.field(0).to_numpy(), own.field(1).to_numpy()], axis=1)
                    left = ~covered(data, int(tile.offsets[k + 1] - tile.offsets[k]))[starts - tile.offsets[k]]
                    starts, ends = starts[left], ends[left]
                data = tile.data.data
                kept.append(b" ".join([data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]).decode())
                counts.append(last - first)
                removed.append(last - first - len(starts))
        yield pa.record_batch([batch.column(0), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "kept_text", "n_words", "n_removed"])


def remove_repeated_phrases(spark: SparkSession, documents: DataFrame, **limits: int) -> DataFrame:
    """doc_id, kept_text, n_words, n_removed: every text without phrases of earlier documents.

    A word goes if any 50 consecutive words around it also stand in a document with a
    smaller ``doc_id``; what is left is joined by single spaces. Needs ``doc_id`` and
    ``text``. Null, empty and short texts lose nothing; a null id counts as the largest;
    rows of equal id are no earlier than each other. An empty table gives an empty result.
    """
    keyed = with_keys(documents)
    ranges = repeated_ranges(spark, keyed, PHRASES, **limits)
    rows = keyed.withColumn("doc_id", F.when(F.col("doc_order") < 2**63 - 1, F.col("doc_order"))).join(ranges, ["doc_order", "row"], "left")
    return rows.select("doc_id", "text", "ranges").mapInArrow(_cut, "doc_id long, kept_text string, n_words long, n_removed long")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the ``documents``, as counts and a digest."""
    left = remove_repeated_phrases(spark, read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
