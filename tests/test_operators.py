"""Building blocks on small rows built here, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from aerofare.operators.encode import DictionaryTooLarge, dictionary_labels, fit_dictionary, indexer, minmax_ranges, minmax_scale
from aerofare.operators.metrics import metrics_row, regression_metrics
from aerofare.operators.prepare import drop_copies, drop_unused, fill_numbers
from aerofare.operators.scan import max_before
from aerofare.operators.split import assign_split, seeded_split, split_counts


def test_dictionary_ranks_by_count_then_code(spark):
    df = spark.createDataFrame([(c,) for c in "b a c c b a c d".split()], "code string")
    d = fit_dictionary(df, "code", "id")
    assert sorted((r["code"], r["rows"], r["id"]) for r in d.collect()) == [("a", 2, 1.0), ("b", 2, 2.0), ("c", 3, 0.0), ("d", 1, 3.0)]
    labels = dictionary_labels(df, "code")
    assert labels == ["c", "a", "b", "d"]
    unseen = spark.createDataFrame([("z",), ("a",)], "code string")
    got = [r["id"] for r in indexer(labels, "code", "id", handle_invalid="keep").transform(unseen).collect()]
    assert got == [4.0, 1.0]
    with pytest.raises(Exception):
        indexer(labels, "code", "id").transform(unseen).collect()
    with pytest.raises(DictionaryTooLarge):
        dictionary_labels(df, "code", limit=3)


def test_minmax_scale_constant_and_unclipped(spark):
    train = spark.createDataFrame([([0.0, 7.0, 0.0],), ([3.0, 7.0, 6.0],)], "features array<double>")
    ranges = [(r["min"], r["max"]) for r in minmax_ranges(train, names=("a", "b", "c")).orderBy("slot").collect()]
    assert ranges == [(0.0, 3.0), (7.0, 7.0), (0.0, 6.0)]
    new = spark.createDataFrame([([6.0, 9.0, -6.0],)], "features array<double>")
    assert minmax_scale(new, ranges).first()["normFeatures"] == [2.0, 0.5, -1.0]


@pytest.mark.parametrize(
    "pairs, r2, rmse",
    [
        ([(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0)], 0.948608, 0.612372),
        ([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], -149.0, 10.0),
        ([(1.0, 2.0), (1.0, 3.0)], None, 1.581139),
    ],
)
def test_metrics_definitions(spark, pairs, r2, rmse):
    df = spark.createDataFrame(pairs, "totalFare double, prediction double")
    n, got_r2, got_rmse = metrics_row(df)
    assert n == len(pairs)
    assert (got_r2 is None) if r2 is None else math.isclose(got_r2, r2, abs_tol=1e-6)
    assert math.isclose(got_rmse, rmse, abs_tol=1e-6)
    if r2 is not None:
        ev = RegressionEvaluator(labelCol="totalFare", predictionCol="prediction", metricName="r2").evaluate(df)
        assert math.isclose(ev, got_r2, abs_tol=1e-9)


def test_metrics_on_no_rows(spark):
    df = spark.createDataFrame([], "totalFare double, prediction double")
    assert metrics_row(df) == (0, None, None)
    grouped = regression_metrics(spark.createDataFrame([("a", 1.0, 1.0)], "g string, totalFare double, prediction double"), by=["g"])
    assert grouped.first()["r2"] is None


def test_fill_keeps_boolean_and_text_nulls(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None, None)],
        "elapsedDays int, baseFare double, totalFare double, isNonStop boolean, note string",
    )
    r = fill_numbers(df, integers=("elapsedDays",), doubles=("baseFare", "totalFare")).first()
    assert (r["elapsedDays"], r["baseFare"], r["totalFare"], r["isNonStop"], r["note"]) == (0, 0.0, 0.0, None, None)


def test_drop_unused_ignores_case_repeats_and_absent_names(spark):
    df = spark.createDataFrame([("a", 1)], "legId string, x int")
    assert drop_unused(df, names=("legID", "legID", "noSuchColumn")).columns == ["x"]


def test_drop_copies_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([("a", float("nan"), None), ("a", float("nan"), None), ("b", 1.0, "x")], "k string, v double, s string")
    assert drop_copies(df).count() == 2


def test_split_is_stable_under_repartitioning(spark):
    keys = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("legID"))
    a = {tuple(r) for r in assign_split(keys).collect()}
    b = {tuple(r) for r in assign_split(keys.repartition(7)).collect()}
    assert a == b
    counts = {r["split"]: r["rows"] for r in split_counts(assign_split(keys)).collect()}
    assert sum(counts.values()) == 2000 and 0.6 < counts["train"] / 2000 < 0.8


def test_split_counts_report_empty_splits(spark):
    df = spark.createDataFrame([("train",)], "split string")
    assert sorted(tuple(r) for r in split_counts(df).collect()) == [("test", 0), ("train", 1)]


def test_seeded_split_within_bound_and_repeatable(spark):
    rows = spark.range(5000).repartition(4)
    first = {r["id"]: r["split"] for r in seeded_split(rows, seed=7).collect()}
    again = {r["id"]: r["split"] for r in seeded_split(rows, seed=7).collect()}
    assert first == again
    n = len(first)
    train = sum(1 for s in first.values() if s == "train")
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1


def test_max_before_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 60), rnd.randint(0, 1000)) for _ in range(400)] + [(5, 2000), (5, 1)]
    df = spark.createDataFrame(rows, "t int, v int")
    got = {r["t"]: r["m"] for r in max_before(df, "t", "v", "m", partitions=5).collect()}
    for t in {t for t, _ in rows}:
        earlier = [v for s, v in rows if s < t]
        assert got[t] == (max(earlier) if earlier else None), t


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_stays_in_the_jvm(spark, small_dir):
    from aerofare.operators.prepare import accepted_rows, rejected_rows
    from aerofare.sources import csv
    from aerofare.sources.tables import itineraries

    raw = itineraries(spark, small_dir)
    lines = spark.createDataFrame([(csv.header_line(),), ("x",)], "value string")
    for df in (accepted_rows(raw), rejected_rows(raw), csv.parse_lines(lines)):
        plan = _plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bin_thresholds_within_rank_error(spark, small_dir):
    from aerofare.columns import CONTINUOUS_FEATURES, FEATURES
    from aerofare.plans.features import feature_bin_thresholds
    from aerofare.plans.model_table import model_table_for

    train = model_table_for(spark, small_dir).train(spark).select("features").collect()
    n = len(train)
    got = feature_bin_thresholds(spark, small_dir).collect()
    for name in CONTINUOUS_FEATURES:
        values = sorted(r["features"][FEATURES.index(name)] for r in train)
        cuts = sorted((r["k"], r["threshold"]) for r in got if r["feature"] == name)
        assert [k for k, _ in cuts] == list(range(1, 32))
        assert all(a <= b for (_, a), (_, b) in zip(cuts, cuts[1:]))
        for k, t in cuts:
            low = sum(1 for v in values if v < t)
            high = sum(1 for v in values if v <= t)
            target = k * n / 32
            assert low - 0.01 * n <= target <= high + 0.01 * n, (name, k)


def test_feature_array_turns_booleans_into_doubles(spark):
    from aerofare.operators.encode import feature_array

    df = spark.createDataFrame([(1, True), (0, False)], "n int, flag boolean")
    assert [r[0] for r in df.select(feature_array(("n", "flag"))).collect()] == [[1.0, 1.0], [0.0, 0.0]]
