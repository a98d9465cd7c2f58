"""Stages of the corpus pipeline on rows with equal and missing ids, made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_with_equal_or_missing_ids(spark, tmp_path):
    draw = random.Random(2)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    copied, passage, own = text(60), text(30), [text(50) for _ in range(4)]
    leak = f"{text(20)} {passage} {text(20)}"
    texts = [(1, copied), (1, copied), (None, copied), (2, own[0]), (2, own[1]), (None, own[2]), (3, own[3]), (None, leak), (3, leak + " more"), (4, None), (None, "")]
    docs = spark.createDataFrame([(k, t, "en", f"s{len(t or '') % 2}", len(t or "")) for k, t in texts], SCHEMA)
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    found = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns and found.count(copied) == 1 and len(found) == 8
    assert set(own) <= set(found) and sum(passage in (t or "") for t in found) == 1

    clean = corpus_pipeline.drop_leaks(spark, kept, str(tmp_path))
    rest = sorted(r.text or "" for r in clean.collect())
    assert clean.columns == docs.columns and rest == sorted(t or "" for t in found if passage not in (t or ""))

    mixed = corpus_pipeline.mix(spark, clean, str(tmp_path))
    assert {r.text or "" for r in mixed.collect()} == set(rest)
    placed = corpus_pipeline.shard(spark, mixed, str(tmp_path))
    assert placed.count() == mixed.count() and {"shard", "slot"} <= set(placed.columns)
