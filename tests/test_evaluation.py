"""Backtest, models by origin, prediction ranges, shuffled features and drift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerofare import workspace
from aerofare.columns import FEATURES
from aerofare.operators.encode import out_of_fold_means
from aerofare.operators.groups import write_groups
from aerofare.plans import drift, evaluation, model_table, models
from aerofare.plans.evaluation import permutation_errors, shuffled_features, with_range
from aerofare.plans.model_table import model_table_for
from aerofare.plans.training import stump, train_and_test


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return model_table_for(spark, small_dir)


def test_backtest_months_grow_and_later_fares_change_nothing(spark, table):
    rows = table.rows(spark)
    found = {(r.month, r.family): r for r in evaluation.backtest(spark, rows, table.labels).collect()}
    months = sorted({m for m, _ in found})
    assert len(found) == 2 * len(months) and all(r.rmse > 0 for r in found.values())
    for before, month in zip(months, months[1:]):
        assert found[month, "forest"].n_fit == found[before, "forest"].n_fit + found[before, "forest"].n_scored

    late = F.col("capturedAt") >= F.lit(f"{months[2]}-01").cast("timestamp")
    changed = rows.withColumn("totalFare", F.when(late, F.col("totalFare") * 3 + 50).otherwise(F.col("totalFare")))
    again = {(r.month, r.family): r for r in evaluation.backtest(spark, changed, table.labels).collect()}
    for key, row in found.items():
        assert (again[key] == row) == (key[0] < months[2])


def test_groups_keep_every_row_in_parts(spark, table):
    rows = table.rows(spark).select("legID", "capturedAt", "startingAirport")
    rows = rows.withColumn("startingAirport", F.when(F.col("startingAirport") != "QRV", F.col("startingAirport")))
    groups = write_groups(rows, "startingAirport", workspace.new_folder(spark, "groups"), part_rows=100)
    assert groups.groups[0].value is None and sum(g.rows for g in groups.groups) == rows.count()
    for group in groups.groups:
        own = groups.read(spark, [group])
        assert own.count() == group.rows and own.filter(~F.col("startingAirport").eqNullSafe(F.lit(group.value))).isEmpty()
        assert group.parts == -(-group.rows // 100)


def test_origin_models_learn_from_their_origin_only(spark, small_dir, table):
    found = {r.startingAirport: r for r in evaluation.origin_fare_models(spark, small_dir).collect()}
    counts = {r["split"]: r["rows"] for r in model_table.split_counts(spark, small_dir).collect()}
    assert sum(r.n_train for r in found.values()) == counts["train"] and sum(r.n_test for r in found.values()) == counts["test"]
    assert all((r.rmse is None) == (r.n_train == 0 or r.n_test == 0) and (r.pooled_rmse is None) == (r.n_test == 0) for r in found.values())

    columns = ("legID", "capturedAt", "features", "totalFare", "startingAirport")
    own = F.when(F.col("startingAirport") == "QRV", F.col("totalFare")).otherwise(F.lit(1.0))
    parts = [write_groups(rows.withColumn("totalFare", own).select(*columns), "startingAirport", workspace.new_folder(spark, "groups")) for rows in (table.train(spark), table.test(spark))]
    again = {r[0]: r for r in evaluation.models_by_group(spark, *parts, table.labels)}
    assert again["QRV"][3] == found["QRV"].rmse
    other = next(v for v, r in found.items() if v != "QRV" and r.rmse)
    assert again[other][3] == 0 and again[other][4] is None


def test_groups_of_one_row_get_a_model(spark, table):
    one = table.rows(spark).select("legID", "capturedAt", "features", "totalFare", "startingAirport").limit(1)
    groups = write_groups(one, "startingAirport", workspace.new_folder(spark, "groups"))
    (row,) = evaluation.models_by_group(spark, groups, groups, table.labels)
    assert row[1:3] == (1, 1) and row[3] >= 0 and row[4] is None


def test_ranges_hold_nine_fares_in_ten(spark, mid_dir):
    rows = evaluation.fare_prediction_intervals(spark, mid_dir)
    share, wrong, width, spread = rows.agg(
        F.avg(F.col("totalFare").between(F.col("lower"), F.col("upper")).cast("int")),
        F.count_if(~F.col("prediction").between(F.col("lower"), F.col("upper"))),
        F.avg(F.col("upper") - F.col("lower")),
        F.percentile("totalFare", 0.95) - F.percentile("totalFare", 0.05),
    ).first()
    assert 0.84 <= share <= 0.96 and wrong == 0 and width < spread / 2


def test_no_held_out_rows_give_no_range(spark):
    (row,) = with_range(spark.createDataFrame([(5.0,)], "prediction double"), [], []).collect()
    assert row.lower is None and row.upper is None


@pytest.mark.parametrize("count", [1, 2, 37])
def test_shuffle_keeps_each_value_once(spark, count):
    rows = spark.range(count).select(F.col("id").alias("number"), F.array(*[F.col("id") * 100.0 + k for k in range(len(FEATURES))]).alias("features"))
    shuffled = [r.shuffled for r in shuffled_features(rows, count).collect()]
    for k in range(len(FEATURES)):
        assert sorted(r[k] for r in shuffled) == [i * 100.0 + k for i in range(count)]


def test_unused_features_have_no_importance(spark, table):
    train, _ = train_and_test(spark, table, table.labels)
    model = stump(maxDepth=1).fit(train)
    errors = permutation_errors(model, table.test(spark), table.labels)
    used = {k for k in range(len(FEATURES)) if abs(errors[k] - errors[-1]) > 1e-9}
    assert used == {int(i) for i in model.featureImportances.indices}


def test_permutation_importance_starts_from_the_forest_error(spark, small_dir):
    rows = evaluation.permutation_importance(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11)) and rows[0].feature == "baseFare"
    assert rows[0].test_rmse == pytest.approx(models.fare_model_entry(spark, small_dir).first().rmse, rel=1e-9)


def test_planted_shift_is_the_largest_drift(spark, table):
    rows = table.rows(spark)
    later = F.when(F.col("capturedAt") >= F.lit("2026-05-01").cast("timestamp"), 40.0).otherwise(0.0)
    seats = FEATURES.index("seatsRemaining")
    features = F.array(*[F.col("features")[k] + later if k == seats else F.col("features")[k] for k in range(len(FEATURES))])
    found = drift.drift_report(rows.withColumn("features", features)).filter("month = '2026-05' and rank = 1").first()
    assert found.feature == "seatsRemaining" and found.drift == 1.0


def test_encoding_never_shows_a_row_its_own_label(spark):
    # Made-up rows: "x" is in two folds, "y" in one only, "z" only outside the training rows.
    rows = [("x", 0, 10.0), ("x", 0, 20.0), ("x", 1, 90.0), ("y", 2, 7.0), ("x", None, 1e6), ("z", None, 1e6), (None, 1, 3.0), (None, None, 0.0)]
    found = out_of_fold_means(spark.createDataFrame(rows, "place string, fold int, fare double"), "place", "fare", "mean", 3).collect()
    seen = sorted({(r.place or "", -1 if r.fold is None else r.fold, r.n, round(r["mean"], 6)) for r in found})
    assert seen == [("", -1, 1, 3.0), ("", 1, 0, 12.333333), ("x", -1, 3, 40.0), ("x", 0, 1, 90.0), ("x", 1, 2, 15.0), ("y", 2, 0, 30.75), ("z", -1, 0, 26.0)]
