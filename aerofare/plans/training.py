"""Model training on the model table: feature vectors, estimators, selection and scoring.

Fits use ``pyspark.ml`` tree ensembles, which bin the rows once, cache the binned
rows and build each tree level with one distributed histogram aggregation. Only
split decisions, fitted models and scores come back to the driver.

The destination slot of the feature vector carries nominal attribute metadata
with the dictionary, so trees split it as an unordered category; ``maxBins`` must
cover the number of categories.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.columns import CATEGORY_SLOT, FEATURES, LABEL, NUM_FOLDS, SEED
from aerofare.concurrent import run_all
from aerofare.operators.metrics import metrics_row
from aerofare.operators.split import assign_folds, assign_holdout

VECTOR = "vector"


def feature_metadata(labels: Sequence[str] | None, names: Sequence[str] = FEATURES) -> dict:
    """ML attribute metadata for a vector of the named features.

    With ``labels`` the destination is nominal with those values; without, every
    feature is numeric.
    """
    numeric, nominal = [], []
    for idx, name in enumerate(names):
        entry = {"idx": idx, "name": name}
        if labels is not None and name == FEATURES[CATEGORY_SLOT]:
            nominal.append({**entry, "vals": list(labels)})
        else:
            numeric.append(entry)
    attrs = {"numeric": numeric}
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(names)}}


def with_vector(df: DataFrame, labels: Sequence[str] | None, slots: Sequence[int] | None = None, source: str = "features", output: str = VECTOR) -> DataFrame:
    """Add the feature vector built from (some slots of) the feature array."""
    slots = tuple(range(len(FEATURES))) if slots is None else tuple(slots)
    arr = F.col(source) if slots == tuple(range(len(FEATURES))) else F.array(*[F.col(source)[i] for i in slots])
    return df.withColumn(output, array_to_vector(arr)).withMetadata(output, feature_metadata(labels, [FEATURES[i] for i in slots]))


FIT_PARTITIONS = 4
"""The fewest partitions that training rows are fitted in."""


def spread(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Training rows in at least so many partitions.

    A seeded forest depends on how its rows are placed. The number is never taken from the
    cluster, so a table gives the same model wherever it is read in the same partitions.
    """
    return df if df.rdd.getNumPartitions() >= partitions else df.repartition(partitions)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` computed once for all fits of a search, and let go after it.

    A fit reads its rows three times before it has binned them. They stay on disk, since
    the binned rows need the memory, and are filled before fits start side by side.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def forest(**params) -> RandomForestRegressor:
    params.setdefault("seed", SEED)
    params.setdefault("featuresCol", VECTOR)
    return RandomForestRegressor(labelCol=LABEL, **params)


def boosted(**params) -> GBTRegressor:
    params.setdefault("seed", SEED)
    params.setdefault("featuresCol", VECTOR)
    return GBTRegressor(labelCol=LABEL, **params)


def stump(**params) -> RandomForestRegressor:
    """A single tree on every row without resampling, as a forest of one."""
    params.setdefault("numTrees", 1)
    return forest(bootstrap=False, featureSubsetStrategy="all", subsamplingRate=1.0, **params)


FAMILIES = {"forest": forest, "boosted": boosted, "stump": stump}


def estimator_for(family: str) -> Estimator:
    return FAMILIES[family]()


def param_map(estimator: Estimator, params: dict) -> dict:
    return {estimator.getParam(name): value for name, value in params.items()}


def score(model: Model, df: DataFrame) -> tuple[int, float | None, float | None]:
    return metrics_row(model.transform(df))


DEFAULT_PARALLELISM = 4
"""Model fits of one tuning run submitted at the same time, whatever the size of the input.

Each fit caches its binned rows; pass 1 where executor memory holds only one copy."""


@dataclass
class Selection:
    """Outcome of a tuning run: one validation score per candidate and the refitted winner."""

    candidates: list[dict]
    scores: list[float | None]
    chosen: int
    model: Model
    seconds: float
    fold_scores: list[list[tuple[int, float | None]]] | None = None
    """Per candidate, per fold: rows scored and R² on the held-out fold."""


def first_best(scores: Sequence[float | None]) -> int:
    """Index of the highest score, the first one on ties; missing scores never win."""
    best = None
    for i, s in enumerate(scores):
        if s is not None and (best is None or s > scores[best]):
            best = i
    return 0 if best is None else best


def _select(estimator: Estimator, candidates: list[dict], train: DataFrame, trials: list[tuple[int, DataFrame, DataFrame]], parallelism: int):
    """Fit every (candidate, fit rows) trial and score it; refit the winner on all rows.

    With a single candidate the winner is known before any score, so its refit runs
    alongside the trials.
    """
    maps = [param_map(estimator, c) for c in candidates]

    def trial(ci: int, fit_rows: DataFrame, scored: DataFrame):
        return lambda: (ci, *score(estimator.copy(maps[ci]).fit(fit_rows), scored)[:2])

    jobs = [trial(ci, fit_rows, scored) for ci, fit_rows, scored in trials]
    refit_now = len(candidates) == 1
    if refit_now:
        jobs.append(lambda: estimator.copy(maps[0]).fit(train))
    results = run_all(train.sparkSession, jobs, parallelism)
    model = results.pop() if refit_now else None
    per_candidate: list[list[tuple[int, float | None]]] = [[] for _ in candidates]
    for ci, n_scored, r2 in results:
        per_candidate[ci].append((n_scored, r2))
    return per_candidate, model


def _mean(values: list[float | None]) -> float | None:
    return None if not values or any(v is None for v in values) else sum(values) / len(values)


def fold_rows(estimator: Estimator, train: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """What fits and scores of a cross-validation read: label, feature vector and hash fold."""
    return assign_folds(train, folds=folds).select(LABEL, estimator.getFeaturesCol(), "fold")


def cross_validate(estimator: Estimator, candidates: list[dict], train: DataFrame, folds: int = NUM_FOLDS, parallelism: int = DEFAULT_PARALLELISM) -> Selection:
    """k-fold cross-validation on hash folds of the training rows, then a refit on all of them.

    Folds come from the salted hash of the itinerary id, so they repeat and keep
    each itinerary in one fold. A candidate's score is its mean R² over the held-out
    folds; all candidate-fold fits run concurrently.
    """
    start = time.perf_counter()
    with kept(fold_rows(estimator, train, folds)) as data:
        trials = [
            (ci, spread(data.filter(F.col("fold") != k)), data.filter(F.col("fold") == k))
            for ci in range(len(candidates))
            for k in range(folds)
        ]
        per_candidate, model = _select(estimator, candidates, spread(data), trials, parallelism)
        scores = [_mean([r2 for _, r2 in rows]) for rows in per_candidate]
        chosen = first_best(scores)
        if model is None:
            model = estimator.copy(param_map(estimator, candidates[chosen])).fit(spread(data))
    return Selection(candidates, scores, chosen, model, time.perf_counter() - start, per_candidate)


def fold_trials(estimator: Estimator, params: dict, data: DataFrame, folds: int = NUM_FOLDS) -> list[Callable[[], tuple[int, int, float | None]]]:
    """One job per hash fold, giving the rows fitted, the rows held out and the R² on them.

    ``data`` are the ``fold_rows``. The fits are those of ``cross_validate``, without its refit.
    Where either side of a fold is empty nothing is fitted and the score is missing.
    """
    held = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
    total = sum(held.values())

    def trial(k: int) -> Callable[[], tuple[int, int, float | None]]:
        def run() -> tuple[int, int, float | None]:
            n = held.get(k, 0)
            if n in (0, total):
                return total - n, n, None
            model = estimator.copy(param_map(estimator, params)).fit(spread(data.filter(F.col("fold") != k)))
            return total - n, *score(model, data.filter(F.col("fold") == k))[:2]

        return run

    return [trial(k) for k in range(folds)]


def holdout_validate(estimator: Estimator, candidates: list[dict], train: DataFrame, ratio: float, parallelism: int = DEFAULT_PARALLELISM) -> Selection:
    """Fit each candidate on the hash 'fit' part, score R² on 'validate', refit the best on all rows."""
    start = time.perf_counter()
    with kept(assign_holdout(train, ratio).select(LABEL, estimator.getFeaturesCol(), "part")) as parted:
        fit_rows = spread(parted.filter(F.col("part") == "fit"))
        validate_rows = parted.filter(F.col("part") == "validate")
        trials = [(ci, fit_rows, validate_rows) for ci in range(len(candidates))]
        per_candidate, model = _select(estimator, candidates, spread(parted), trials, parallelism)
        scores = [rows[0][1] for rows in per_candidate]
        chosen = first_best(scores)
        if model is None:
            model = estimator.copy(param_map(estimator, candidates[chosen])).fit(spread(parted))
    return Selection(candidates, scores, chosen, model, time.perf_counter() - start, per_candidate)


def vector_rows(spark: SparkSession, table, labels: Sequence[str] | None, slots: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a model table with their feature vectors, for a search, which spreads what it fits."""
    return with_vector(table.train(spark), labels, slots), with_vector(table.test(spark), labels, slots)


def train_and_test(spark: SparkSession, table, labels: Sequence[str] | None, slots: Sequence[int] | None = None, partitions: int = FIT_PARTITIONS) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a model table with their feature vectors, ready for one fit."""
    train, test = vector_rows(spark, table, labels, slots)
    return spread(train, partitions), test
