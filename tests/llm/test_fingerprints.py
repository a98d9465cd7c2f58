"""Fingerprints and their groups against brute force, on small made-up texts and random bits."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerofare.llm.fingerprints import DISTANCE, Walk, fingerprint_groups, near_fingerprints


def bits_by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups_by_hand(bits: list[int]) -> list[int]:
    group = list(range(len(bits)))
    for a in range(len(bits)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= DISTANCE and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_groups_of_texts(spark):
    draw = random.Random(5)
    words = ["Été", "fare", "x", "the", "of", "ZÜRICH", "a", "b", "c d", " "]
    base = draw.choices(words, k=300)
    texts = [None, "", " \n", "one", "one two", "One  TWO\tthree\vfour", "one two three four"]
    for _ in range(60):
        copy = base.copy()
        for _ in range(draw.randint(0, 12)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)] + texts[:12]
    bits = [bits_by_hand(t) for t in texts]
    table = spark.createDataFrame([(k, t, 1, 1) for k, t in enumerate(texts)], "doc_id long, text string, bits long, component long")
    found = {r.doc_id: r for r in fingerprint_groups(spark, table).collect()}
    assert [int(found[k].fingerprint, 16) for k in range(len(texts))] == bits
    assert [found[k].component_id for k in range(len(texts))] == groups_by_hand(bits)


def clusters(seed: int, size: int) -> list[int]:
    """Distinct random bits: single ones, chains whose neighbours differ little, and a crowd around one centre."""
    draw = random.Random(seed)
    flip = lambda value, n: value ^ sum(1 << k for k in draw.sample(range(64), n))
    out = [draw.getrandbits(64) for _ in range(size)]
    for _ in range(size // 10):
        value = draw.getrandbits(64)
        for _ in range(6):
            out.append(value := flip(value, draw.randint(3, 5)))
    centre = draw.getrandbits(64)
    return list({*out, 0, 2**64 - 1, 1, *(flip(centre, draw.randint(1, 7)) for _ in range(size))})


@pytest.mark.parametrize("seed", range(3))
def test_walk_connects_what_is_near(seed):
    bits = sorted(clusters(seed, 300))
    walk = Walk(np.zeros((len(bits), 2), np.int64), np.array(bits, np.uint64))
    assert walk.groups.tolist() == groups_by_hand(bits)


@pytest.mark.parametrize("chunk", [5, 40, 50_000])
def test_buckets_and_chunks_miss_no_near_pair(spark, chunk):
    bits = clusters(9, 250)
    signed = [b - 2**64 if b >= 2**63 else b for b in bits]
    links = near_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long"), chunk).collect()
    place = {b: k for k, b in enumerate(signed)}
    group = list(range(len(bits)))
    for a, b in links:
        assert a != b
        old, new = max(group[place[a]], group[place[b]]), min(group[place[a]], group[place[b]])
        group = [new if g == old else g for g in group]
    assert group == groups_by_hand(bits)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b"), (7, "a b"), (7, "something else"), (9, "something else"), (None, "alone here")]
    found = fingerprint_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id or 0), (r.component_id or 0)) for r in found.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7), (9, 7)]
    assert fingerprint_groups(spark, spark.createDataFrame([], "doc_id long, text string").withColumn("x", F.lit(1))).collect() == []
