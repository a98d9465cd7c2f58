"""Text quality: logistic regression over hashed word n-grams, trained by FTRL-proximal.

A document is a sparse vector of hashed n-grams of its words and of the words' shapes
(runs of capitals, small letters, digits, other signs), divided by their number. Its
score is the logistic function of one sparse dot product with the weights. The weights
are learned by follow-the-regularised-leader updates, one labelled document at a time,
on a sample of bounded size; scoring covers every document in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare.llm.words import Tile, byte_codes, mix, prefix_hashes, span_hashes, tiles, words
from aerofare.sources.tables import read_table

#: Labelled documents that the weights are learned from, on average over hash samples.
TRAINING_DOCUMENTS = 12_000
#: Labels whose document falls into this remainder are held out for measuring.
HELD_OUT_OF, HELD_OUT = 4, 2
#: A document is good from this score on.
GOOD_SCORE = 0.7

WEIGHT_BITS = 18
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.001, 0.01
#: Shares of n-grams are small numbers; this factor brings them into the range of the updates.
SCALE = 20.0

_CLASSES = np.full(256, 4, np.uint8)
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[128:], _CLASSES[48:58] = 1, 2, 2, 3
for _mark in b".,":
    _CLASSES[_mark] = 5


def _features(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a tile: weight index and document of each, in no fixed order."""
    found = words(tile)
    documents = found.documents()
    kinds = _CLASSES[tile.data]
    change = np.ones(len(kinds), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
    change[found.starts] = True
    kept = np.zeros(len(kinds) + 1, np.int64)
    np.cumsum(change, out=kept[1:])
    shapes = span_hashes(prefix_hashes(byte_codes(kinds[change])), kept[found.starts], kept[found.ends])
    parts, owners = [found.codes, mix(shapes + np.uint64(1))], [documents, documents]
    if len(documents) > 1:
        pair = documents[1:] == documents[:-1]
        repeated = np.where(found.codes[1:] == found.codes[:-1], np.uint64(2), np.uint64(3))
        for codes, salt in ((found.codes, 4), (shapes, 5)):
            parts.append(mix(codes[:-1] * np.uint64(31) + codes[1:] + np.uint64(salt))[pair])
            owners.append(documents[1:][pair])
        parts.append(mix(repeated)[pair])
        owners.append(documents[1:][pair])
    return (np.concatenate(parts) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), np.concatenate(owners)


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(draw, label, indices, shares) of each labelled document."""
    for batch in batches:
        indices, shares = [], []
        for tile in tiles(batch.column(2)):
            index, owner = _features(tile)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(1, len(tile)))
            for own in np.split(index[order], cuts):
                own, count = np.unique(own, return_counts=True)
                indices.append(own.astype(np.int32).tobytes())
                shares.append((count * (SCALE / max(count.sum(), 1))).astype(np.float32).tobytes())
        if len(batch):
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(indices, pa.binary()), pa.array(shares, pa.binary())], ["draw", "label", "indices", "shares"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the sample in the order of ``draw``; yields the weights, bias last."""
    sample = []
    for batch in batches:
        for label, indices, shares in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            index = np.append(np.frombuffer(indices, np.int32), 1 << WEIGHT_BITS)
            sample.append((label, index, np.append(np.frombuffer(shares, np.float32), np.float32(1))))
    leader, squares = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for label, index, value in sample:
            z, n = leader[index], squares[index]
            own = weights(z, n)
            gradient = (_logistic(own @ value) - label) * value
            grown = n + gradient**2
            leader[index] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * own
            squares[index] = grown
    yield pa.record_batch([pa.array([weights(leader, squares).astype(np.float32).tobytes()], pa.binary())], ["weights"])


def learn_quality(documents: DataFrame, labels: DataFrame, sample_size: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from the labels that are not held out.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); null labels are left out. About
    ``sample_size`` labelled documents are drawn by a hash of the id, so the sample
    repeats and is read by one task, in a fixed order. Without labels all weights are 0.
    """
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label")).filter(~held_out("doc_id")).dropna()
    share = min(1.0, sample_size / max(1, labels.count()))
    draw = F.xxhash64("doc_id", F.lit("quality sample"))
    drawn = labels.withColumn("draw", draw).filter(F.pmod("draw", F.lit(10**15)) < F.lit(round(share * 10**15)))
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("draw", "label", "text")
    vectors = texts.mapInArrow(_vectors, "draw long, label double, indices binary, shares binary")
    row = vectors.repartition(1).sortWithinPartitions("draw", "indices").mapInArrow(_learn, "weights binary").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def held_out(column: str) -> Column:
    """Whether a document's label is kept from learning: crc32 of the id as text, mod 4, is 2."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % HELD_OUT_OF == HELD_OUT, F.lit(False))


def _score(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the score in front of each row; the text is its first column."""
    for batch in batches:
        scores = np.full(len(batch), float(_logistic(weights[-1])))
        for tile in tiles(batch.column(0)):
            index, owner = _features(tile)
            total = np.bincount(owner, weights[index], len(tile))
            count = np.maximum(np.bincount(owner, minlength=len(tile)), 1)
            scores[tile.first : tile.first + len(tile)] = _logistic(weights[-1] + SCALE * total / count)
        yield pa.RecordBatch.from_arrays([pa.array(scores), *batch.columns[1:]], ["score", *batch.schema.names[1:]])


def score_quality(documents: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """score and predicted of every document, null and empty texts included.

    ``keep`` names the columns of ``documents`` to return with them, all but ``score``
    and ``predicted`` by default. None of them has a part in the score.
    """
    keep = [c for c in documents.columns if c not in ("score", "predicted")] if keep is None else keep
    rows = documents.select(F.col("text").alias("_scored"), *keep)
    schema = T.StructType([T.StructField("score", T.DoubleType()), *rows.schema.fields[1:]])
    scored = rows.mapInArrow(partial(_score, weights), schema)
    return scored.select(*keep, "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from ``labels`` and score every row of ``documents``."""
    documents = read_table(spark, folder, "documents")
    scored = score_quality(documents, learn_quality(documents, read_table(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
