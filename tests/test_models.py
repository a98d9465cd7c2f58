"""Laws of the model jobs: ranges, selection, importances, boosting curve and saved models."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aerofare.operators.metrics import metrics_row
from aerofare.plans import features, model_table, models, training
from aerofare.plans.model_table import model_table_for
from aerofare.plans.tuning import CandidateDoesNotFit, Method, check_max_bins


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return model_table_for(spark, small_dir)


def test_fare_model_entry_row(spark, small_dir):
    (row,) = models.fare_model_entry(spark, small_dir).collect()
    counts = {r["split"]: r["rows"] for r in model_table.split_counts(spark, small_dir).collect()}
    assert row["model"] == "forest" and row["n_test"] == counts["test"]
    assert row["rmse"] >= 0 and row["r2"] > 0.8
    (again,) = models.fare_model_entry(spark, small_dir).collect()
    assert again == row


def test_forest_predictions_stay_in_label_range(spark, small_dir, table):
    preds = models.forest_fit_predict(spark, small_dir)
    lo, hi = table.train(spark).agg(F.min("totalFare"), F.max("totalFare")).first()
    p_lo, p_hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    _, r2, _ = metrics_row(preds)
    assert r2 > 0.8


def test_models_beat_the_mean_predictor(spark, mid_dir):
    (mean,) = features.mean_predictor_metrics(spark, mid_dir).collect()
    assert mean["r2"] <= 0
    _, boosted_r2, _ = metrics_row(models.boosted_fit_predict(spark, mid_dir))
    assert boosted_r2 > 0.9 and boosted_r2 > mean["r2"]


def test_importances_rank_and_sum(spark, small_dir):
    for job in (models.forest_importance, models.boosted_importance):
        rows = job(spark, small_dir).collect()
        assert sorted(r["rank"] for r in rows) == list(range(1, 11))
        assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)
        assert all(r["importance"] >= 0 for r in rows)
        by_rank = sorted(rows, key=lambda r: r["rank"])
        assert all(a["importance"] >= b["importance"] for a, b in zip(by_rank, by_rank[1:]))


def test_cross_validation_chooses_the_best(spark, small_dir):
    rows = models.forest_cross_validation(spark, small_dir).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["validation_r2"] == max(r["validation_r2"] for r in rows)
    assert all((r["test_r2"] is None) == (not r["chosen"]) for r in rows)


def test_stump_folds_average_to_cross_validation(spark, small_dir, table):
    folds = models.cross_validation_stump_folds(spark, small_dir).collect()
    means = {r["maxDepth"]: r["mean_r2"] for r in models.cross_validation_stump(spark, small_dir).collect()}
    n_train = table.train(spark).count()
    for depth in (0, 1):
        rs = [r for r in folds if r["maxDepth"] == depth]
        assert all(r["n_fit"] + r["n_scored"] == n_train for r in rs)
        assert math.isclose(sum(r["r2"] for r in rs) / 3, means[depth], abs_tol=1e-9)


def test_boosted_stump_equals_forest_stump(spark, small_dir):
    a = {(r["legID"], r["capturedAt"]): r["prediction"] for r in models.forest_stump(spark, small_dir).collect()}
    b = {(r["legID"], r["capturedAt"]): r["prediction"] for r in models.boosted_stump(spark, small_dir).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)
    assert len(set(a.values())) <= 2


def test_boosted_round_curve(spark, small_dir):
    rows = sorted(models.boosted_round_curve(spark, small_dir).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in rows] == list(range(1, 16))
    assert all(a["train_rmse"] >= b["train_rmse"] - 1e-9 for a, b in zip(rows, rows[1:]))
    (holdout,) = models.boosted_holdout(spark, small_dir).collect()
    assert math.isclose(rows[-1]["test_r2"], holdout["test_r2"], rel_tol=1e-9)


def test_max_bins_check_stops_tuning():
    with pytest.raises(CandidateDoesNotFit):
        check_max_bins(Method("boosted", "holdout", candidates=[{"maxBins": 25}]), categories=26)
    check_max_bins(Method("boosted", "holdout", candidates=[{"maxBins": 25}]), categories=25)


def test_saved_model_reloads_to_the_same_predictions(spark, small_dir, table):
    pipeline, _ = models.tuned_forest(spark, small_dir)
    rows = table.prepared(spark)
    before = {(r["legID"], r["capturedAt"]): r["prediction"] for r in pipeline.transform(rows).collect()}
    path = tempfile.mkdtemp(prefix="model-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:")) + "/m"
    pipeline.write().save(path)
    after = {(r["legID"], r["capturedAt"]): r["prediction"] for r in PipelineModel.load(path).transform(rows).collect()}
    assert before == after
    batch = training.with_vector(table.test(spark), table.labels)
    direct = {(r["legID"], r["capturedAt"]): r["prediction"] for r in pipeline.stages[-1].transform(batch).collect()}
    assert all(direct[k] == before[k] for k in direct)
    _, r2, _ = metrics_row(models.saved_model_scoring(spark, small_dir))
    assert r2 > 0.8


def test_base_fare_carries_the_forest(spark, small_dir):
    rows = {r["features"]: r for r in models.base_fare_ablation(spark, small_dir).collect()}
    assert rows[10]["test_r2"] > rows[9]["test_r2"]


def test_largest_errors_are_ordered(spark, small_dir):
    rows = sorted(models.largest_fare_errors(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    errs = [abs(r["error"]) for r in rows]
    assert errs == sorted(errs, reverse=True)


def test_replaced_input_gives_a_new_model_table(spark, small_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(small_dir, "itineraries.parquet"))
    path = str(tmp_path / "itineraries.parquet")
    sizes = []
    for part in (rows, rows.limit(100)):
        part.coalesce(1).write.mode("overwrite").parquet(path)
        sizes.append(model_table.model_table_build(spark, str(tmp_path)).count())
    assert sizes[1] <= 100 < sizes[0]


def test_saved_boosted_trees_reach_the_accuracy_of_their_tuning_run(spark, small_dir, table):
    rows = models.tuned_boosted_predictions(spark, small_dir)
    n, r2, rmse = metrics_row(rows)
    (best,) = models.boosted_holdout(spark, small_dir).filter("chosen").collect()
    assert n == table.test(spark).count()
    assert math.isclose(r2, best["test_r2"], rel_tol=1e-9) and math.isclose(rmse, best["test_rmse"], rel_tol=1e-9)
    assert rows.select("legID", "capturedAt", "features").exceptAll(table.test(spark).select("legID", "capturedAt", "features")).isEmpty()
