"""How far the fare models can be trusted: over time, by origin, row by row and feature by feature."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare import workspace
from aerofare.columns import FEATURES, KEY, LABEL, SEED
from aerofare.concurrent import run_all, run_together
from aerofare.functions.dates import utc_month
from aerofare.operators.groups import GroupedRows, write_groups
from aerofare.operators.metrics import metric_columns, metrics_row, regression_metrics
from aerofare.operators.slices import numbered
from aerofare.operators.split import assign_holdout
from aerofare.plans import training
from aerofare.plans.model_table import ORIGIN, ModelTable, model_table_for
from aerofare.plans.training import spread, with_vector


def _vectors(rows: DataFrame, labels: tuple[str, ...], fit_rows: int) -> DataFrame:
    """Feature vectors for a model of ``fit_rows`` rows.

    Spark splits a category only where there are at least as many rows as categories. With
    fewer, the destination's index is read as a number.
    """
    return with_vector(rows, labels if fit_rows >= len(labels) else None)


# ---------------------------------------------------------------- backtest

BACKTEST_SCHEMA = "month string, family string, n_fit bigint, n_scored bigint, rmse double, r2 double, mean_error double"


def backtest(spark: SparkSession, rows: DataFrame, labels: tuple[str, ...], parallelism: int = training.DEFAULT_PARALLELISM) -> DataFrame:
    """Fit each family on all months before a month and score that month, for every month but the first.

    ``rows`` are model rows. They are stored by month first: a fit opens the files of
    earlier months only, and neither their content nor their layout depends on what was
    captured later, so a model cannot learn from its future. Each month's two fits are
    jobs of their own, ``parallelism`` at a time.
    """
    path = workspace.new_folder(spark, "rows-by-month")
    months = write_groups(rows.select(*KEY, "features", LABEL, utc_month("capturedAt").alias("month")), "month", path)

    def trial(at: int, family: str) -> Callable[[], tuple]:
        def run() -> tuple:
            earlier, month = months.groups[:at], months.groups[at]
            n_fit = sum(g.rows for g in earlier)
            model = training.FAMILIES[family]().fit(_vectors(months.read(spark, earlier), labels, n_fit))
            scored = model.transform(_vectors(months.read(spark, [month]), labels, n_fit))
            found = scored.agg(*metric_columns(), F.avg(F.col("prediction") - F.col(LABEL)).alias("mean_error")).first()
            return month.value, family, n_fit, found["n"], found["rmse"], found["r2"], found["mean_error"]

        return run

    # The largest fits start first, so that none is left running alone at the end.
    trials = [trial(at, family) for at in range(len(months.groups) - 1, 0, -1) for family in ("boosted", "forest")]
    return spark.createDataFrame(run_all(spark, trials, parallelism), BACKTEST_SCHEMA)


def fare_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the default forest and boosted trees in each month after the first."""
    table = model_table_for(spark, folder)
    return backtest(spark, table.rows(spark), table.labels)


# ---------------------------------------------------------------- models by origin

ORIGIN_SCHEMA = "startingAirport string, n_train bigint, n_test bigint, rmse double, r2 double"
#: Fits of one-task groups that are submitted at once: each keeps one core busy.
SMALL_FITS = 16


def models_by_group(spark: SparkSession, train: GroupedRows, test: GroupedRows, labels: tuple[str, ...]) -> list[tuple]:
    """(value, n_train, n_test, rmse, r2) of a default forest for every group, on its own rows.

    A group that fills several tasks is fitted by the whole cluster, a few at a time. The
    small groups, which would leave it idle, run beside them as many one-task fits.
    """
    fitted = {g.value: g for g in train.groups}
    scored = {g.value: g for g in test.groups}

    def fit(value: str | None) -> Callable[[], tuple]:
        def run() -> tuple:
            own, held = fitted.get(value), scored.get(value)
            if own is None or held is None:
                return value, own.rows if own else 0, held.rows if held else 0, None, None
            model = training.forest().fit(_vectors(train.read(spark, [own]), labels, own.rows))
            n, r2, rmse = metrics_row(model.transform(_vectors(test.read(spark, [held]), labels, own.rows)))
            return value, own.rows, n, rmse, r2

        return run

    values = sorted(fitted.keys() | scored.keys(), key=lambda v: -fitted[v].rows if v in fitted else 0)
    large = [fit(v) for v in values if v in fitted and fitted[v].parts > 1]
    small = [fit(v) for v in values if v not in fitted or fitted[v].parts == 1]
    both = run_together(spark, lambda: run_all(spark, large, training.DEFAULT_PARALLELISM), lambda: run_all(spark, small, SMALL_FITS))
    return both[0] + both[1]


def origin_models(spark: SparkSession, table: ModelTable) -> DataFrame:
    """One forest per origin airport beside the one forest for all, on each origin's test rows."""
    columns = (*KEY, "features", LABEL, ORIGIN)
    train, test = run_together(
        spark,
        *[lambda rows=rows, name=name: write_groups(rows.select(*columns), ORIGIN, workspace.new_folder(spark, name))
          for rows, name in ((table.train(spark), "train-by-origin"), (table.test(spark), "test-by-origin"))],
    )
    own = spark.createDataFrame(models_by_group(spark, train, test, table.labels), ORIGIN_SCHEMA)
    fit_rows, held = training.train_and_test(spark, table, table.labels)
    if not train.groups:
        return own.withColumn("pooled_rmse", F.lit(None).cast("double"))
    pooled = regression_metrics(training.forest().fit(fit_rows).transform(held), by=[ORIGIN])
    pooled = pooled.select(F.col(ORIGIN).alias("_origin"), F.col("rmse").alias("pooled_rmse"))
    return own.join(pooled, F.col(ORIGIN).eqNullSafe(F.col("_origin")), "left").drop("_origin")


def origin_fare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of one model per origin airport, next to that of one model for all origins."""
    return origin_models(spark, model_table_for(spark, folder))


# ---------------------------------------------------------------- prediction intervals

INTERVAL_RATIO = 0.8
COVERAGE = 0.9
#: Held-out rows behind the range of one price level, and the most levels told apart.
LEVEL_ROWS, MAX_LEVELS = 250, 20


def error_levels(held_out: DataFrame, coverage: float = COVERAGE) -> tuple[list[float], list[tuple[float, float]]]:
    """Cuts between price levels, and the range of errors at each level.

    ``held_out`` has ``prediction`` and the label, for rows the model was not fitted on.
    Levels hold equally many of them. A range leaves out the same share of errors at
    either end; both come from mergeable quantile sketches, and only the few numbers
    returned reach the driver. Without rows there is no level.
    """
    n = held_out.count()
    if not n:
        return [], []
    levels = max(1, min(MAX_LEVELS, n // LEVEL_ROWS))
    cuts = sorted(set(held_out.approxQuantile("prediction", [k / levels for k in range(1, levels)], 0.001)))
    # With few rows the outermost errors must reach a little further out to cover new rows.
    outside = max(0.0, (1 - coverage) / 2 - (1 + coverage) / 2 * (len(cuts) + 1) / n)
    ends = F.percentile_approx("error", F.array(F.lit(outside), F.lit(1 - outside)), 10_000)
    found = held_out.select(level_of(cuts).alias("level"), (F.col(LABEL) - F.col("prediction")).alias("error")).groupBy("level").agg(ends.alias("ends"))
    by_level = {r["level"]: r["ends"] for r in found.collect()}
    return cuts, [tuple(by_level[k]) if k in by_level else (0.0, 0.0) for k in range(len(cuts) + 1)]


def level_of(cuts: list[float]) -> Column:
    """The price level of a prediction: how many cuts it reaches."""
    return sum((F.when(F.col("prediction") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))


def with_range(predictions: DataFrame, cuts: list[float], ranges: list[tuple[float, float]]) -> DataFrame:
    """Predictions with ``lower`` and ``upper``; both are null where nothing was held out."""
    if not ranges:
        return predictions.withColumns({end: F.lit(None).cast("double") for end in ("lower", "upper")})
    at = level_of(cuts)
    below, above = (F.array(*[F.lit(r[k]) for r in ranges])[at] for k in (0, 1))
    return predictions.withColumns(
        {"lower": F.col("prediction") + F.least(below, F.lit(0.0)), "upper": F.col("prediction") + F.greatest(above, F.lit(0.0))}
    )


def fare_prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each test fare's prediction with a range that holds the fare nine times in ten.

    The forest is fitted on one part of the training rows and its errors are measured on
    the other, whose itineraries it has not seen.
    """
    table = model_table_for(spark, folder)
    parted = with_vector(assign_holdout(table.train(spark), INTERVAL_RATIO), table.labels)
    model = training.forest().fit(spread(parted.filter("part = 'fit'")))
    held_out = workspace.stored(spark, model.transform(parted.filter("part = 'validate'")).select("prediction", LABEL), "held-out-errors")
    predictions = model.transform(with_vector(table.test(spark), table.labels)).select(*KEY, LABEL, "prediction")
    return with_range(predictions, *error_levels(held_out))


# ---------------------------------------------------------------- permutation importance


def shuffled_features(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with ``shuffled``: for each feature its value in another row drawn at random.

    ``rows`` are numbered from 0 to ``count`` - 1 in a random order. Feature k takes its
    value from the row some fixed steps further in that order, going round at the end, so
    every value is used once. Each value travels alone to the row that takes it.
    """
    steps = [1 + (k * 2_654_435_761 + SEED) % (count - 1) if count > 1 else 0 for k in range(len(FEATURES))]
    taken = F.array(*[F.struct(F.pmod(F.col("number") - step, F.lit(count)).alias("number"), F.lit(k).alias("slot"), F.col("features")[k].alias("value")) for k, step in enumerate(steps)])
    values = rows.select(F.inline(taken)).groupBy("number")
    values = values.agg(F.array(*[F.max(F.when(F.col("slot") == k, F.col("value"))) for k in range(len(FEATURES))]).alias("shuffled"))
    return rows.join(values, "number")


def permutation_errors(model, test: DataFrame, labels: tuple[str, ...]) -> dict[int, float]:
    """The error of a fitted model on ``test`` with each feature shuffled in turn; slot -1 is unshuffled.

    All eleven versions of a row are scored in one pass.
    """
    test = numbered(test.select("features", LABEL, F.xxhash64(F.lit(SEED), *KEY).alias("draw"), *KEY), ("draw", *KEY), "number", "test-rows")
    rows = shuffled_features(test, test.count())
    versions = [F.struct(F.lit(-1).alias("slot"), F.col("features").alias("version"))]
    for k in range(len(FEATURES)):
        mixed = F.array(*[F.col("shuffled" if i == k else "features")[i] for i in range(len(FEATURES))])
        versions.append(F.struct(F.lit(k).alias("slot"), mixed.alias("version")))
    rows = rows.select(LABEL, F.inline(F.array(*versions)))
    scored = model.transform(with_vector(rows, labels, source="version"))
    return {r["slot"]: r["rmse"] for r in regression_metrics(scored, by=["slot"]).collect()}


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features ranked by how much the forest's test error grows when one is shuffled."""
    table = model_table_for(spark, folder)
    train, _ = training.train_and_test(spark, table, table.labels)
    errors = permutation_errors(training.forest().fit(train), table.test(spark), table.labels)
    base = errors.get(-1)
    rows = [(name, base, errors.get(k), None if base is None else errors[k] - base) for k, name in enumerate(FEATURES)]
    rows.sort(key=lambda r: -(r[3] or 0.0))
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], "rank int, feature string, test_rmse double, shuffled_rmse double, importance double")
