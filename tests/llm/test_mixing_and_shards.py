"""Mixtures, shards and running totals on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter

from aerofare.llm.mixing import find_mixture, mix_sources
from aerofare.llm.running import running_total
from aerofare.llm.sharding import assign_shards, ring_owners

SIZES = {"big": 4000, "mid": 900, "small": 300, None: 50}


def documents(spark, sizes=SIZES):
    rows = [(k, source, 10, "x") for source, size in sizes.items() for k in range(size // 10)]
    return spark.createDataFrame(rows, "doc_id long, source string, tokens long, block string")


def test_exponent_meets_its_target(spark):
    sources = spark.createDataFrame([(s, n) for s, n in SIZES.items()], "source string, tokens long")
    found = find_mixture(sources, max_passes=3.0)
    assert math.isclose((4000 / 50) ** (1 - found.exponent), 3.0, rel_tol=1e-4)
    found = find_mixture(sources, max_passes=None, entropy=1.0)
    weights = [(n / 5250) ** found.exponent / found.powers for n in SIZES.values()]
    assert math.isclose(sum(weights), 1) and math.isclose(-sum(w * math.log(w) for w in weights), 1.0, rel_tol=1e-4)


def test_mixture_repeats_small_sources(spark):
    mixed = mix_sources(spark, documents(spark), max_passes=3.0, block_tokens=1000).collect()
    tokens = Counter()
    for r in mixed:
        tokens[r.source] += r.tokens
    assert tokens["big"] == 4000 and 145 <= tokens[None] <= 160
    assert max(Counter((r.source, r.doc_id, r["pass"]) for r in mixed).values()) == 1
    per_block = Counter()
    for r in mixed:
        per_block[r.block, r.source == "big"] += r.tokens
    shares = [per_block[b, True] / (per_block[b, True] + per_block[b, False]) for b in range(max(r.block for r in mixed))]
    assert max(shares) - min(shares) < 0.1
    short = mix_sources(spark, documents(spark), max_passes=3.0, budget=1000.0)
    assert abs(short.agg({"tokens": "sum"}).first()[0] - 1000) <= 40
    assert mix_sources(spark, documents(spark, {})).count() == 0


def test_running_total_inside_a_large_group(spark):
    rows = spark.range(500).selectExpr("id % 2 g", "xxhash64(id) o", "id + 1 a")
    found = running_total(rows, ["g"], "o", "a", "before", slices=7).collect()
    for group in (0, 1):
        total = 0
        for r in sorted((r for r in found if r.g == group), key=lambda r: r.o):
            assert r.before == total
            total += r.a


def test_shards_are_even_and_stable(spark):
    rows = spark.createDataFrame([(k if k % 3 else None, "x") for k in range(1003)], "doc_id long, slot string")
    found = assign_shards(spark, rows, ["doc_id"], 7).collect()
    counts = Counter(r.shard for r in found)
    assert sorted(counts) == list(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in range(7) for k in range(counts[s])]
    keyed = spark.range(3000).toDF("doc_id")
    before, after = (dict(assign_shards(spark, keyed, ["doc_id"], n, spare=0.3).select("doc_id", "shard").collect()) for n in (10, 11))
    assert sum(before[k] != after[k] for k in before) < 900
    assert assign_shards(spark, keyed.limit(0), ["doc_id"]).count() == 0


def test_every_shard_owns_part_of_the_ring():
    assert set(ring_owners(24)) == set(range(24))
