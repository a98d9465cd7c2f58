"""Fare-model jobs: fits and predictions, stumps, tuning runs, importances and model reports.

Every job starts from the written model table, so model fits read Parquet files
and never re-run the deduplication shuffle. Results that are a handful of rows
(metrics, candidates, importances) are assembled from the fitted models; row-level
results (predictions) stay lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, MinMaxScalerModel, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofare import workspace
from aerofare.columns import FEATURES, KEY, LABEL, NUM_FOLDS
from aerofare.operators.encode import indexer
from aerofare.operators.metrics import metrics_row
from aerofare.operators.split import assign_split
from aerofare.plans import training
from aerofare.plans.model_table import MODEL_ROWS_CTE, ModelTable, model_table_for
from aerofare.plans.training import VECTOR, Selection, spread, with_vector
from aerofare.plans.tuning import Method, check_max_bins, max_bins_report, method
from aerofare.plans.tuning import tuning_candidates as candidates_table
from aerofare.sources.tables import tuning_grid

NON_STOP_SLOT = FEATURES.index("isNonStop")
BASE_FARE_SLOT = FEATURES.index("baseFare")
STUMP_HOLDOUT_RATIO = 0.75


def _metrics_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- fits and predictions


def _fit_predict(spark: SparkSession, table: ModelTable, estimator) -> tuple[object, DataFrame]:
    train, test = training.train_and_test(spark, table, table.labels)
    model = estimator.fit(train)
    return model, model.transform(test)


def fare_model_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare itineraries, fit one seeded default forest on train rows, report test accuracy."""
    table = model_table_for(spark, folder)
    _, predictions = _fit_predict(spark, table, training.forest())
    n, r2, rmse = metrics_row(predictions)
    return _metrics_frame(spark, [("forest", n, r2, rmse)], "model string, n_test bigint, r2 double, rmse double")


def _prediction_rows(predictions: DataFrame) -> DataFrame:
    return predictions.select(*KEY, "features", "prediction", LABEL)


def forest_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Default seeded random forest fitted on train rows; one prediction per test row."""
    _, predictions = _fit_predict(spark, model_table_for(spark, folder), training.forest())
    return _prediction_rows(predictions)


def boosted_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Default seeded gradient-boosted trees fitted on train rows; one prediction per test row."""
    _, predictions = _fit_predict(spark, model_table_for(spark, folder), training.boosted())
    return _prediction_rows(predictions)


def largest_fare_errors(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The test itineraries the default forest mispredicts most, for error review.

    A top-k sort: each task keeps its ``top`` largest errors and only those meet.
    """
    table = model_table_for(spark, folder)
    _, predictions = _fit_predict(spark, table, training.forest())
    errors = predictions.select(
        *KEY, "destinationAirport", "prediction", LABEL, (F.col("prediction") - F.col(LABEL)).alias("error")
    )
    order = [F.abs("error").desc(), F.col("legID").asc(), F.col("capturedAt").asc()]
    worst = errors.orderBy(*order).limit(top)
    ranked = worst.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *KEY, "destinationAirport", "prediction", LABEL, "error")


def base_fare_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the default forest with all ten features and without the base fare."""
    table = model_table_for(spark, folder)
    rows = []
    for slots in (tuple(range(len(FEATURES))), tuple(i for i in range(len(FEATURES)) if i != BASE_FARE_SLOT)):
        train, test = training.train_and_test(spark, table, table.labels, slots)
        model = training.forest().fit(train)
        _, r2, rmse = training.score(model, test)
        rows.append((len(slots), r2, rmse))
    return _metrics_frame(spark, rows, "features int, test_r2 double, test_rmse double")


# ---------------------------------------------------------------- stumps


def _stump_data(spark: SparkSession, table: ModelTable) -> tuple[DataFrame, DataFrame]:
    return training.train_and_test(spark, table, None, slots=(NON_STOP_SLOT,))


def _stump_predictions(spark: SparkSession, folder: str, estimator) -> DataFrame:
    train, test = _stump_data(spark, model_table_for(spark, folder))
    return estimator.fit(train).transform(test).select(*KEY, "prediction", LABEL)


def forest_stump(spark: SparkSession, folder: str) -> DataFrame:
    """One depth-one tree without resampling on the non-stop flag; predictions for test rows."""
    return _stump_predictions(spark, folder, training.stump(maxDepth=1))


def boosted_stump(spark: SparkSession, folder: str) -> DataFrame:
    """One boosting round of depth one on the non-stop flag; predictions for test rows."""
    return _stump_predictions(spark, folder, training.boosted(maxIter=1, maxDepth=1))


def stump_test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """R² and RMSE of the forest stump on the test rows."""
    n, r2, rmse = metrics_row(forest_stump(spark, folder))
    return _metrics_frame(spark, [(n, r2, rmse)], "n bigint, r2 double, rmse double")


def _stump_method(spark: SparkSession, folder: str) -> Method:
    return method(tuning_grid(spark, folder), "stump", "cross_validation")


def cross_validation_stump(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold R² of the depth-zero and depth-one stumps on the non-stop flag; the better is chosen."""
    m = _stump_method(spark, folder)
    train, _ = _stump_data(spark, model_table_for(spark, folder))
    sel = training.cross_validate(training.stump(), m.candidates, train, folds=int(m.settings.get("numFolds", NUM_FOLDS)))
    rows = [(c["maxDepth"], s, i == sel.chosen) for i, (c, s) in enumerate(zip(m.candidates, sel.scores))]
    return _metrics_frame(spark, rows, "maxDepth int, mean_r2 double, chosen boolean")


def cross_validation_stump_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Each fold's R² for the depth-zero and depth-one stumps on the non-stop flag."""
    m = _stump_method(spark, folder)
    train, _ = _stump_data(spark, model_table_for(spark, folder))
    folds = int(m.settings.get("numFolds", NUM_FOLDS))
    per_fold = training.cross_validate(training.stump(), m.candidates, train, folds).fold_scores
    n_train = train.count()
    rows = [
        (c["maxDepth"], k, n_train - n_scored, n_scored, r2)
        for c, fold_rows in zip(m.candidates, per_fold)
        for k, (n_scored, r2) in enumerate(fold_rows)
    ]
    return _metrics_frame(spark, rows, "maxDepth int, fold int, n_fit bigint, n_scored bigint, r2 double")


def holdout_stump(spark: SparkSession, folder: str, ratio: float = STUMP_HOLDOUT_RATIO) -> DataFrame:
    """Choose the stump depth on a hash holdout of train rows, refit on all of them, test the winner."""
    m = _stump_method(spark, folder)
    train, test = _stump_data(spark, model_table_for(spark, folder))
    sel = training.holdout_validate(training.stump(), m.candidates, train, ratio)
    _, test_r2, _ = training.score(sel.model, test)
    rows = [
        (c["maxDepth"], s, i == sel.chosen, test_r2 if i == sel.chosen else None)
        for i, (c, s) in enumerate(zip(m.candidates, sel.scores))
    ]
    return _metrics_frame(spark, rows, "maxDepth int, validation_r2 double, chosen boolean, test_r2 double")


# ---------------------------------------------------------------- tuning


def tune(spark: SparkSession, table: ModelTable, m: Method, parallelism: int = training.DEFAULT_PARALLELISM) -> tuple[Selection, tuple]:
    """Search the method's candidates on train rows, refit the winner, measure it on test rows."""
    check_max_bins(m, len(table.labels))
    train, test = training.vector_rows(spark, table, table.labels)
    estimator = training.estimator_for(m.family)
    if m.method == "cross_validation":
        sel = training.cross_validate(estimator, m.candidates, train, int(m.settings.get("numFolds", NUM_FOLDS)), parallelism)
    else:
        sel = training.holdout_validate(estimator, m.candidates, train, float(m.settings["trainRatio"]), parallelism)
    return sel, training.score(sel.model, test)


def _candidate_rows(m: Method, sel: Selection, test: tuple, params: Sequence[str]) -> list[tuple]:
    _, test_r2, test_rmse = test
    rows = []
    for i, (c, s) in enumerate(zip(m.candidates, sel.scores)):
        won = i == sel.chosen
        rows.append((*(c.get(p) for p in params), s, won, test_r2 if won else None, test_rmse if won else None))
    return rows


_FOREST_PARAMS = ("numTrees", "maxDepth")
_BOOSTED_PARAMS = ("maxDepth", "maxBins", "maxIter")


def _tuning_job(spark: SparkSession, folder: str, family: str, name: str, params: Sequence[str]) -> DataFrame:
    table = model_table_for(spark, folder)
    m = method(tuning_grid(spark, folder), family, name)
    sel, test = tune(spark, table, m)
    schema = ", ".join(f"{p} int" for p in params) + ", validation_r2 double, chosen boolean, test_r2 double, test_rmse double"
    return _metrics_frame(spark, _candidate_rows(m, sel, test, params), schema)


def forest_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Forest size chosen by 3-fold hash cross-validation, refitted and measured on test rows."""
    return _tuning_job(spark, folder, "forest", "cross_validation", _FOREST_PARAMS)


def forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Forest size chosen on a hash holdout of train rows, refitted and measured on test rows."""
    return _tuning_job(spark, folder, "forest", "holdout", _FOREST_PARAMS)


def boosted_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree candidate validated on a hash holdout, refitted and measured on test rows."""
    return _tuning_job(spark, folder, "boosted", "holdout", _BOOSTED_PARAMS)


def boosted_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree candidate cross-validated over three hash folds, refitted and measured on test rows."""
    return _tuning_job(spark, folder, "boosted", "cross_validation", _BOOSTED_PARAMS)


TIMING_SCHEMA = "family string, method string, fit_seconds double"


def _report(spark: SparkSession, folder: str, family: str, order: Sequence[str], params: Sequence[str]) -> tuple[list[tuple], list[tuple]]:
    """Tune by each method in ``order``; the wall time of each run is written to the workspace."""
    table = model_table_for(spark, folder)
    grid = tuning_grid(spark, folder)
    rows, timings = [], []
    for name in order:
        m = method(grid, family, name)
        sel, (n_test, test_r2, test_rmse) = tune(spark, table, m)
        best = m.candidates[sel.chosen]
        rows.append((name, *(best.get(p) for p in params), sel.scores[sel.chosen], n_test, test_r2, test_rmse))
        timings.append((family, name, sel.seconds))
    spark.createDataFrame(timings, TIMING_SCHEMA).write.parquet(workspace.new_folder(spark, f"{family}-tuning-times"))
    return rows, timings


def forest_tuning_report(spark: SparkSession, folder: str) -> DataFrame:
    """The forest tuned by cross-validation and by holdout: each winner's test accuracy."""
    rows, _ = _report(spark, folder, "forest", ("cross_validation", "holdout"), _FOREST_PARAMS)
    schema = "method string, numTrees int, maxDepth int, validation_r2 double, n_test bigint, test_r2 double, test_rmse double"
    return _metrics_frame(spark, rows, schema)


def boosted_tuning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees tuned by holdout and by cross-validation: each winner's test accuracy."""
    rows, _ = _report(spark, folder, "boosted", ("holdout", "cross_validation"), _BOOSTED_PARAMS)
    schema = (
        "method string, maxDepth int, maxBins int, maxIter int, validation_r2 double, n_test bigint, "
        "test_r2 double, test_rmse double"
    )
    return _metrics_frame(spark, rows, schema)


def tuning_fit_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Wall time of search plus refit for the four forest and boosted tuning runs."""
    _, forest_times = _report(spark, folder, "forest", ("cross_validation", "holdout"), _FOREST_PARAMS)
    _, boosted_times = _report(spark, folder, "boosted", ("holdout", "cross_validation"), _BOOSTED_PARAMS)
    return _metrics_frame(spark, forest_times + boosted_times, TIMING_SCHEMA)


def max_bins_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each tree candidate's bin count covers the number of destination categories."""
    table = model_table_for(spark, folder)
    return max_bins_report(candidates_table(spark, folder), len(table.labels))


# ---------------------------------------------------------------- importances


def _importance_pipeline_fit(spark: SparkSession, folder: str, estimator) -> PipelineModel:
    """Min-max scale the training vectors, then fit, as one pipeline on the training rows.

    Scaling drops the nominal attribute, so the destination is an ordinary number here.
    """
    table = model_table_for(spark, folder)
    train = spread(with_vector(table.train(spark), None))
    scaler = MinMaxScaler(inputCol=VECTOR, outputCol="normFeatures")
    return Pipeline(stages=[scaler, estimator.copy({estimator.featuresCol: "normFeatures"})]).fit(train)


def _ranked_importances(spark: SparkSession, importances) -> DataFrame:
    values = [float(v) for v in importances.toArray()]
    order = sorted(range(len(FEATURES)), key=lambda i: (-values[i], i))
    rows = [(rank, FEATURES[i], values[i]) for rank, i in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "rank int, normFeatures string, importance double")


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features ranked by impurity importance in a default forest on scaled train rows."""
    fitted = _importance_pipeline_fit(spark, folder, training.forest())
    return _ranked_importances(spark, fitted.stages[-1].featureImportances)


def boosted_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features ranked by impurity importance in default boosted trees on scaled train rows."""
    fitted = _importance_pipeline_fit(spark, folder, training.boosted())
    return _ranked_importances(spark, fitted.stages[-1].featureImportances)


def fitted_chain(spark: SparkSession, folder: str) -> PipelineModel:
    """A full chain fitted on the prepared training rows: dictionary, layout, scaler, forest."""
    table = model_table_for(spark, folder)
    train = spread(assign_split(table.prepared(spark)).filter(F.col("split") == "train"))
    stages = [
        StringIndexer(inputCol="destinationAirport", outputCol="destinationAirportId", handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol=VECTOR),
        MinMaxScaler(inputCol=VECTOR, outputCol="normFeatures"),
        training.forest(featuresCol="normFeatures"),
    ]
    return Pipeline(stages=stages).fit(train)


def stage_rows(chain: PipelineModel) -> list[tuple]:
    """(stage, kind, item, value) rows describing each fitted stage."""
    rows: list[tuple] = []
    for i, stage in enumerate(chain.stages):
        kind = type(stage).__name__
        if isinstance(stage, StringIndexerModel):
            rows += [(i, kind, f"label {k}", code) for k, code in enumerate(stage.labels)]
        elif isinstance(stage, VectorAssembler):
            rows += [(i, kind, f"slot {k}", name) for k, name in enumerate(stage.getInputCols())]
        elif isinstance(stage, MinMaxScalerModel):
            lo, hi = stage.originalMin.toArray(), stage.originalMax.toArray()
            rows += [(i, kind, f"{FEATURES[k]} range", f"{lo[k]!r} .. {hi[k]!r}") for k in range(len(lo))]
        elif hasattr(stage, "trees"):
            rows.append((i, kind, "trees", str(len(stage.trees))))
            rows.append((i, kind, "total nodes", str(stage.totalNumNodes)))
            rows += [(i, kind, f"tree {k}", f"depth {t.depth}, nodes {t.numNodes}") for k, t in enumerate(stage.trees)]
    return rows


def fitted_stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stages of a fitted chain: dictionary, feature layout, scaler ranges and each tree's depth and size."""
    return spark.createDataFrame(stage_rows(fitted_chain(spark, folder)), "stage int, kind string, item string, value string")


# ---------------------------------------------------------------- boosting curve and saved models


def boosted_round_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test error of the tuned boosted trees after each boosting round."""
    table = model_table_for(spark, folder)
    m = method(tuning_grid(spark, folder), "boosted", "holdout")
    check_max_bins(m, len(table.labels))
    train, test = training.train_and_test(spark, table, table.labels)
    est = training.boosted()
    model = est.copy(training.param_map(est, m.candidates[0])).fit(train)
    train_mse = model.evaluateEachIteration(train, "squared")
    test_mse = model.evaluateEachIteration(test, "squared")
    test_var = test.agg(F.var_pop(LABEL)).first()[0]
    rows = []
    for r, (a, b) in enumerate(zip(train_mse, test_mse), start=1):
        r2 = None if not test_var else 1.0 - b / test_var
        rows.append((r, float(a) ** 0.5, float(b) ** 0.5, r2))
    return _metrics_frame(spark, rows, "round int, train_rmse double, test_rmse double, test_r2 double")


def scoring_pipeline(labels: Sequence[str], trees) -> PipelineModel:
    """The saved chain: destination dictionary (unseen codes get its size), feature layout, trees."""
    return PipelineModel(
        stages=[
            indexer(labels, "destinationAirport", "destinationAirportId", handle_invalid="keep"),
            VectorAssembler(inputCols=list(FEATURES), outputCol=VECTOR),
            trees,
        ]
    )


def tuned_forest(spark: SparkSession, folder: str) -> tuple[PipelineModel, ModelTable]:
    """The cross-validated forest, refitted on all train rows, in its scoring chain."""
    table = model_table_for(spark, folder)
    m = method(tuning_grid(spark, folder), "forest", "cross_validation")
    sel, _ = tune(spark, table, m)
    return scoring_pipeline(table.labels, sel.model), table


def save_tuned_forest(spark: SparkSession, folder: str) -> tuple[str, ModelTable]:
    """Tune the forest by cross-validation, save the winner with its preparation; return the folder."""
    pipeline, table = tuned_forest(spark, folder)
    path = workspace.new_folder(spark, "tuned-forest")
    pipeline.write().save(path)
    return path, table


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tuned forest, reload it, and write its test-row predictions to a folder."""
    path, table = save_tuned_forest(spark, folder)
    model = PipelineModel.load(path)
    test = assign_split(table.prepared(spark)).filter(F.col("split") == "test")
    out = workspace.new_folder(spark, "test-predictions")
    model.transform(test).select(*KEY, "prediction", LABEL).write.parquet(out)
    return spark.read.parquet(out)


def tuned_boosted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tuned boosted trees with their preparation, reload them, and predict every test row.

    Tuning checks first that the bin count covers all destinations. The predictions are
    written to the workspace.
    """
    table = model_table_for(spark, folder)
    selection, _ = tune(spark, table, method(tuning_grid(spark, folder), "boosted", "holdout"))
    path = workspace.new_folder(spark, "tuned-boosted")
    scoring_pipeline(table.labels, selection.model).write().save(path)
    test = assign_split(table.prepared(spark)).filter(F.col("split") == "test")
    scored = PipelineModel.load(path).transform(test).withColumn("features", vector_to_array(VECTOR))
    return workspace.stored(spark, _prediction_rows(scored), "boosted-predictions")


# Reference SQL (DuckDB) for the stump models, which predict group means. Views: itineraries, tuning_grid.
_STUMP_MEANS = """
, fit_means AS (
  SELECT isNonStop, avg(totalFare) AS m FROM model_rows WHERE split = 'train' GROUP BY isNonStop
), overall AS (SELECT avg(totalFare) AS m FROM model_rows WHERE split = 'train')
"""

STUMP_PREDICTIONS_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + _STUMP_MEANS
    + """
SELECT t.legID, t.capturedAt,
  CASE WHEN (SELECT count(*) FROM fit_means) = 2 THEN f.m ELSE (SELECT m FROM overall) END AS prediction,
  t.totalFare
FROM model_rows t LEFT JOIN fit_means f USING (isNonStop) WHERE t.split = 'test'
"""
)

STUMP_TEST_METRICS_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + _STUMP_MEANS
    + """
, scored AS (
  SELECT t.totalFare AS y,
    CASE WHEN (SELECT count(*) FROM fit_means) = 2 THEN f.m ELSE (SELECT m FROM overall) END AS p
  FROM model_rows t LEFT JOIN fit_means f USING (isNonStop) WHERE t.split = 'test'
)
SELECT count(*) AS n,
  CASE WHEN count(*) = 0 OR var_pop(y) = 0 THEN NULL ELSE 1 - sum(power(y - p, 2)) / (var_pop(y) * count(*)) END AS r2,
  sqrt(sum(power(y - p, 2)) / count(*)) AS rmse
FROM scored
"""
)

_FOLD_SCORES = """
, folded AS (
  SELECT *, CAST(CAST(('0x' || substr(md5('fold:' || legID), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
  FROM model_rows WHERE split = 'train'
), folds AS (SELECT DISTINCT fold FROM (VALUES (0), (1), (2)) v(fold))
, depth0 AS (
  SELECT k.fold, avg(f.totalFare) AS m FROM folds k JOIN folded f ON f.fold <> k.fold GROUP BY k.fold
), depth1 AS (
  SELECT k.fold, f.isNonStop, avg(f.totalFare) AS m FROM folds k JOIN folded f ON f.fold <> k.fold
  GROUP BY k.fold, f.isNonStop
), depth1_groups AS (SELECT fold, count(*) AS g FROM depth1 GROUP BY fold)
, scored AS (
  SELECT 0 AS maxDepth, s.fold, s.totalFare AS y, d.m AS p FROM folded s JOIN depth0 d USING (fold)
  UNION ALL
  SELECT 1, s.fold, s.totalFare,
    CASE WHEN g.g = 2 THEN d1.m ELSE d0.m END
  FROM folded s JOIN depth0 d0 USING (fold) JOIN depth1_groups g USING (fold)
  LEFT JOIN depth1 d1 ON d1.fold = s.fold AND d1.isNonStop = s.isNonStop
), fold_r2 AS (
  SELECT maxDepth, fold, count(*) AS n_scored,
    CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - sum(power(y - p, 2)) / (var_pop(y) * count(*)) END AS r2
  FROM scored GROUP BY maxDepth, fold
)
"""

CROSS_VALIDATION_STUMP_FOLDS_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + _FOLD_SCORES
    + """
SELECT CAST(maxDepth AS INTEGER) AS maxDepth, fold,
  (SELECT count(*) FROM folded) - n_scored AS n_fit, n_scored, r2
FROM fold_r2
"""
)

CROSS_VALIDATION_STUMP_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + _FOLD_SCORES
    + """
, means AS (SELECT maxDepth, avg(r2) AS mean_r2 FROM fold_r2 GROUP BY maxDepth)
SELECT CAST(maxDepth AS INTEGER) AS maxDepth, mean_r2,
  maxDepth = (SELECT maxDepth FROM means ORDER BY mean_r2 DESC, maxDepth LIMIT 1) AS chosen
FROM means
"""
)

HOLDOUT_STUMP_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + """
, parted AS (
  SELECT *, CASE WHEN CAST(CAST(('0x' || substr(md5('tv:' || legID), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.75
    THEN 'fit' ELSE 'validate' END AS part
  FROM model_rows WHERE split = 'train'
), fit_overall AS (SELECT avg(totalFare) AS m FROM parted WHERE part = 'fit')
, fit_groups AS (SELECT isNonStop, avg(totalFare) AS m FROM parted WHERE part = 'fit' GROUP BY isNonStop)
, all_overall AS (SELECT avg(totalFare) AS m FROM parted)
, all_groups AS (SELECT isNonStop, avg(totalFare) AS m FROM parted GROUP BY isNonStop)
, validated AS (
  SELECT 0 AS maxDepth, v.totalFare AS y, (SELECT m FROM fit_overall) AS p FROM parted v WHERE v.part = 'validate'
  UNION ALL
  SELECT 1, v.totalFare, CASE WHEN (SELECT count(*) FROM fit_groups) = 2 THEN g.m ELSE (SELECT m FROM fit_overall) END
  FROM parted v LEFT JOIN fit_groups g USING (isNonStop) WHERE v.part = 'validate'
), scores AS (
  SELECT maxDepth,
    CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - sum(power(y - p, 2)) / (var_pop(y) * count(*)) END AS validation_r2
  FROM validated GROUP BY maxDepth
), winner AS (SELECT maxDepth FROM scores ORDER BY validation_r2 DESC, maxDepth LIMIT 1)
, tested AS (
  SELECT t.totalFare AS y,
    CASE WHEN (SELECT maxDepth FROM winner) = 0 OR (SELECT count(*) FROM all_groups) < 2 THEN (SELECT m FROM all_overall)
         ELSE g.m END AS p
  FROM model_rows t LEFT JOIN all_groups g USING (isNonStop) WHERE t.split = 'test'
), test_score AS (
  SELECT CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - sum(power(y - p, 2)) / (var_pop(y) * count(*)) END AS r2 FROM tested
)
SELECT CAST(s.maxDepth AS INTEGER) AS maxDepth, s.validation_r2, s.maxDepth = (SELECT maxDepth FROM winner) AS chosen,
  CASE WHEN s.maxDepth = (SELECT maxDepth FROM winner) THEN (SELECT r2 FROM test_score) END AS test_r2
FROM scores s
"""
)

MAX_BINS_CHECK_SQL = """
WITH dests AS (
  SELECT count(DISTINCT destinationAirport) AS n FROM (
    SELECT * FROM itineraries
    WHERE starts_with(travelDuration, 'P')
      AND isBasicEconomy IS NOT NULL AND isRefundable IS NOT NULL AND isNonStop IS NOT NULL)
), vals AS (
  SELECT family, method, paramName, paramValue, min(entryId) AS entry FROM tuning_grid
  WHERE paramName NOT IN ('numFolds', 'trainRatio') GROUP BY family, method, paramName, paramValue
), params AS (
  SELECT family, method, paramName, min(entry) AS first_entry, count(*) AS width
  FROM vals GROUP BY family, method, paramName
), weights AS (
  SELECT p.family, p.method, p.paramName,
    coalesce((SELECT product(q.width) FROM params q
              WHERE q.family = p.family AND q.method = p.method AND q.first_entry > p.first_entry), 1) AS weight
  FROM params p
), positioned AS (
  SELECT v.family, v.method, v.paramName, v.paramValue,
    (row_number() OVER (PARTITION BY v.family, v.method, v.paramName ORDER BY v.entry) - 1) * w.weight AS w
  FROM vals v JOIN weights w USING (family, method, paramName)
), combos AS (
  SELECT s.family, s.method,
    CAST(1 + coalesce(a.w, 0) + coalesce(b.w, 0) + coalesce(c.w, 0) + coalesce(d.w, 0) AS INTEGER) AS candidate,
    c.paramValue AS maxBins
  FROM (SELECT DISTINCT family, method FROM tuning_grid) s
  LEFT JOIN (SELECT * FROM positioned WHERE paramName = 'numTrees') a USING (family, method)
  LEFT JOIN (SELECT * FROM positioned WHERE paramName = 'maxDepth') b USING (family, method)
  LEFT JOIN (SELECT * FROM positioned WHERE paramName = 'maxBins') c USING (family, method)
  LEFT JOIN (SELECT * FROM positioned WHERE paramName = 'maxIter') d USING (family, method)
)
SELECT family, method, candidate, CAST(coalesce(maxBins, 32) AS INTEGER) AS max_bins,
  CAST((SELECT n FROM dests) AS BIGINT) AS categories,
  (SELECT n FROM dests) <= coalesce(maxBins, 32) AS fits
FROM combos
"""
