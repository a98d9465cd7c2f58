"""The search over both model families, tuning reports, fold scores and fare forecasts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aerofare.columns import LABEL
from aerofare.operators.split import assign_holdout
from aerofare.plans import forecast, models, selection, training
from aerofare.plans.model_table import ModelTable, model_table_for
from aerofare.plans.selection import Candidate, validation_scores


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return model_table_for(spark, small_dir)


def test_shorter_boosting_runs_are_read_off_the_longest(spark, table):
    train, _ = training.train_and_test(spark, table, table.labels)
    parted = assign_holdout(train, 0.8)
    fit_rows, held_out = parted.filter("part = 'fit'"), parted.filter("part = 'validate'")
    short, long = Candidate("boosted", 3, 4), Candidate("boosted", 6, 4)
    scores = validation_scores([short, long], fit_rows, held_out)
    for candidate in (short, long):
        alone = training.score(candidate.estimator().fit(fit_rows), held_out)[1]
        assert math.isclose(scores[candidate], alone, rel_tol=1e-9)
    assert validation_scores([short], fit_rows, held_out.limit(0)) == {short: None}


def counted(spark, rows):
    """``rows``, and how often any of them has been computed."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def passed(fare):
        seen.add(1)
        return fare

    return rows.withColumn(LABEL, passed(LABEL)), seen


def test_tuning_computes_its_training_rows_once(spark, table):
    train, _ = training.train_and_test(spark, table, table.labels)
    depths = [{"maxDepth": 0}, {"maxDepth": 1}]
    searches = (
        lambda rows: training.cross_validate(training.stump(), depths, rows),
        lambda rows: training.holdout_validate(training.stump(), depths, rows, 0.75),
    )
    for search in searches:
        rows, seen = counted(spark, train)
        search(rows)
        assert seen.value == train.count()


def test_model_search_computes_its_training_rows_once(spark, table, monkeypatch):
    n_train = table.train(spark).count()
    rows, seen = counted(spark, table.train(spark))
    monkeypatch.setattr(ModelTable, "train", lambda *_: rows)
    selection.search_models(spark, table, [Candidate("forest", 2, 2), Candidate("boosted", 2, 2)])
    assert seen.value == n_train


def test_best_model_is_the_first_of_the_highest_scores(spark, small_dir):
    rows = selection.best_fare_model(spark, small_dir).collect()
    assert len(rows) == 12 and len({(r.family, r.trees, r.maxDepth) for r in rows}) == 12
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.validation_r2 == max(r.validation_r2 for r in rows) and chosen.test_r2 > 0.5
    assert all((r.test_r2 is None) == (not r.chosen) for r in rows)


def test_fold_scores_average_to_the_cross_validation(spark, small_dir, table):
    rows = selection.forest_cross_validation_folds(spark, small_dir).collect()
    n_train = table.train(spark).count()
    assert all(r.n_fit + r.n_scored == n_train for r in rows)
    tuned = {(r.numTrees, r.maxDepth): r.validation_r2 for r in models.forest_cross_validation(spark, small_dir).collect()}
    for (trees, depth), mean in tuned.items():
        own = [r.r2 for r in rows if r.family == "forest" and (r.numTrees, r.maxDepth) == (trees, depth)]
        assert len(own) == 3 and math.isclose(sum(own) / 3, mean, rel_tol=1e-9)
    (boosted,) = models.boosted_cross_validation(spark, small_dir).collect()
    own = [r.r2 for r in rows if r.family == "boosted"]
    assert len(own) == 3 and math.isclose(sum(own) / 3, boosted.validation_r2, rel_tol=1e-9)


def test_tuning_reports_name_the_winner_of_each_method(spark, small_dir):
    jobs = {
        models.forest_tuning_report: {"cross_validation": models.forest_cross_validation, "holdout": models.forest_holdout},
        models.boosted_tuning_report: {"cross_validation": models.boosted_cross_validation, "holdout": models.boosted_holdout},
    }
    for report, methods in jobs.items():
        rows = {r.method: r.asDict() for r in report(spark, small_dir).collect()}
        assert rows.keys() == methods.keys()
        for name, job in methods.items():
            tried = [r.asDict() for r in job(spark, small_dir).collect()]
            best = max(tried, key=lambda r: r["validation_r2"])
            assert best["chosen"]
            for column, value in best.items():
                assert column == "chosen" or math.isclose(rows[name][column], value, rel_tol=1e-9)


def test_stage_summary_lists_the_stages_in_order(spark, small_dir, table):
    rows = models.fitted_stage_summary(spark, small_dir).collect()
    kinds = dict(sorted({r[0]: r[1] for r in rows}.items()))
    assert list(kinds.values())[:3] == ["StringIndexerModel", "VectorAssembler", "MinMaxScalerModel"] and len(kinds) == 4
    assert {r[3] for r in rows if r[0] == 0} <= set(table.labels)


def test_forecasts_cover_every_day_before_open_flights(spark, mid_dir):
    rows = forecast.fare_forecast_build(spark, mid_dir)
    known = forecast.priced_departures(spark, model_table_for(spark, mid_dir))
    today, low, high = known.agg(F.max("capturedDay"), F.min("totalFare"), F.max("totalFare")).first()
    latest = {r.legID: r for r in known.orderBy("capturedAt").select("legID", "flightDay", "totalFare").collect()}
    found: dict[str, list] = {}
    for r in rows.collect():
        found.setdefault(r.legID, []).append(r)
        assert low <= r.forecast <= high and r.daysBefore == (latest[r.legID].flightDay - r.bookingDay).days
    still_open = {leg for leg, r in latest.items() if 1 <= (r.flightDay - today).days <= 60}
    assert found.keys() == still_open
    for leg, own in found.items():
        days = (latest[leg].flightDay - today).days
        assert sorted(r.bookingDay for r in own) == [today + dt.timedelta(days=k) for k in range(days)]

    pairs = spark.createDataFrame([(sum(r.forecast for r in own) / len(own), latest[leg].totalFare) for leg, own in found.items()], "forecast double, fare double")
    assert pairs.corr("forecast", "fare") > 0.7
    by_lead = rows.groupBy("legID").agg(F.avg(F.expr("if(daysBefore <= 3, forecast, null)")).alias("late"), F.avg(F.expr("if(daysBefore >= 21, forecast, null)")).alias("early"))
    late, early = by_lead.dropna().agg(F.avg("late"), F.avg("early")).first()
    assert late > early
