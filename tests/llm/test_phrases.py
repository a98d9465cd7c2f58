"""Collocations against a count of all phrases, on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerofare.llm.phrases import _sampled, collocations

SCHEMA = "lang string, text string, n long, phrase string"


def rows(seed: int) -> list[tuple[str | None, str | None, int, str]]:
    draw = random.Random(seed)
    names = ["New York", "Rio  de\tJaneiro", "state of the art now", "é à", "x", "y", "of", "the", "it is what it is", "no no no no"]
    out = []
    for _ in range(200):
        text = "".join(draw.choice(names) + draw.choice([" ", " ", " ", ", ", ".\n", "\t", "\r", " ? "]) for _ in range(draw.randint(0, 25)))
        out.append((draw.choice(["en", "en", "en", "fr", None, "und"]), text, 1, "clash"))
    return [*out, ("en", None, 1, ""), ("en", "", 1, ""), ("de", " ., \n", 1, ""), *[("fr", "de la Tour", 1, "")] * 40]


def by_hand(rows, support: int, top: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    kept = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= support}
    found = {}
    for (lang, words), a in kept.items():
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(l == lang and len(w) > len(words) and b >= a and inside(w) for (l, w), b in kept.items()):
            continue
        cuts = [(1000 * a * sizes[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for lang, all_of in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(all_of)[:top], 1))


@pytest.mark.parametrize(("support", "sample_of", "top"), [(5, 1, 1000), (5, 40, 12), (30, 8, 1000), (2, 100, 1000)])
def test_collocations_equal_a_full_count(spark, support, sample_of, top):
    table = rows(support + sample_of)
    found = collocations(spark, spark.createDataFrame(table, SCHEMA), support, top, sample_of)
    assert sorted(map(tuple, found.collect())) == by_hand(table, support, top)


def test_without_phrases(spark):
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark, spark.createDataFrame([("en", "once only", 1, "")], SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).select(F.lit(10**15 - 1).cast("decimal(18,0)").alias("a"), F.lit(10**17 - 3).cast("decimal(18,0)").alias("n"))
    row = row.select((F.col("a") * F.col("n") * F.lit(1000).cast("decimal(4,0)")).alias("above"), (F.col("n") * F.col("n")).alias("below"))
    assert row.select(F.expr("above div below")).first()[0] == 1000 * (10**15 - 1) // (10**17 - 3)


def test_counting_needs_little_memory():
    draw = random.Random(1)
    texts = [" ".join(str(draw.randrange(10**4)) for _ in range(2000)) for _ in range(500)]
    batch = pa.record_batch([["en"] * len(texts), texts], ["lang", "text"])
    tracemalloc.start()
    try:
        for _ in _sampled(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
