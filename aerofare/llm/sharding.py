"""Shards of equal size on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash values, and a row belongs to the
first node clockwise of its key's hash. A shard takes no more than its share of the rows:
what does not fit continues clockwise to the next shard with room. So the loads are bound
by construction, and a change in the number of shards moves few rows.

The ring is a fixed number of slices. Only the row count of each slice, never a row or a
key, reaches the driver, where the overflow is settled; rows then find their shard from
their rank in the slice. All of it is DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofare.llm.running import SLICES, slice_of
from aerofare.sources.tables import read_table
from aerofare.workspace import stored

SHARDS = 24
VIRTUAL_NODES = 64


def ring_owners(shards: int, slices: int = SLICES) -> list[int]:
    """The shard that owns each slice: that of the first virtual node at or after it."""
    nodes = sorted(
        (int.from_bytes(hashlib.md5(f"{shard}/{node}".encode()).digest()[:8]) * slices >> 64, shard)
        for shard in range(shards) for node in range(VIRTUAL_NODES)
    )
    return [nodes[bisect_left(nodes, (k, -1)) % len(nodes)][1] for k in range(slices)]


def settle_overflow(counts: dict[int, int], shards: int, spare: float = 0.0, slices: int = SLICES) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each slice go to which shard: (slice, from, to, shard, first slot).

    Shards first take the rows of their own slices up to their capacity; then what is
    left of each slice continues clockwise. Without ``spare`` the capacities add up to
    the number of rows and differ by one at most; with it each is that share larger.
    """
    owners, total = ring_owners(shards, slices), sum(counts.values())
    free = [total // shards + (k < total % shards) for k in range(shards)]
    if spare:
        free = [int(-(-total * (1 + spare) // shards))] * shards
    filled, pieces, left = [0] * shards, [], []

    def take(at: int, start: int, shard: int) -> int:
        size = min(counts[at] - start, free[shard] - filled[shard])
        if size:
            pieces.append((at, start, start + size, shard, filled[shard]))
            filled[shard] += size
        return start + size

    for at in sorted(counts):
        start = take(at, 0, owners[at])
        if start < counts[at]:
            left.append((at, start))
    for at, start in left:
        step = at
        while start < counts[at]:
            step = (step + 1) % slices
            start = take(at, start, owners[step])
    return pieces


def assign_shards(spark: SparkSession, rows: DataFrame, keys: list[str], shards: int = SHARDS, spare: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    Null keys have a place on the ring like any other. Rows with equal keys share a slice
    and are told apart by their rank in it, so repeated rows spread over shards once one
    is full. Columns named shard or slot are replaced. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot").withColumn("_point", F.xxhash64(*keys)).withColumn("_slice", slice_of("_point"))
    counts = {r._slice: r["count"] for r in rows.groupBy("_slice").count().collect()}
    pieces = spark.createDataFrame(settle_overflow(counts, shards, spare), "_slice int, _from long, _to long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_slice").orderBy("_point", *keys)) - 1
    placed = rows.withColumn("_rank", rank).join(F.broadcast(pieces), "_slice").filter("_rank >= _from and _rank < _to")
    return placed.withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from")).drop("_point", "_slice", "_rank", "_from", "_to", "_slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` in one of 24 shards whose row counts differ by one at most.

    ``size`` is the text's length in bytes plus 8, ``text_crc32`` its checksum; a null
    text counts as empty. ``grown_shard`` is null, as it is for every balance of counts:
    with another shard a row's place follows from all other rows too.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = read_table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    placed = assign_shards(spark, stored(spark, narrow, "document-sizes"), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
