"""Choosing between model families: one search over forests and boosted trees, and the scores of every fold."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare import workspace
from aerofare.columns import LABEL, NUM_FOLDS
from aerofare.concurrent import run_all
from aerofare.operators.split import assign_holdout
from aerofare.plans import training
from aerofare.plans.model_table import ModelTable, model_table_for
from aerofare.plans.models import scoring_pipeline
from aerofare.plans.tuning import TUNED, Method, check_max_bins, grid_rows, methods
from aerofare.sources.tables import tuning_grid

#: In the order in which ties are settled.
FAMILIES = ("forest", "boosted")
SEARCH_RATIO = 0.8
BOOSTED_BINS = 25

# ---------------------------------------------------------------- one search over both families


@dataclass(frozen=True)
class Candidate:
    """A tree ensemble of one family: its trees (rounds, when boosted) and their depth."""

    family: str
    trees: int
    depth: int

    def estimator(self):
        if self.family == "forest":
            return training.forest(numTrees=self.trees, maxDepth=self.depth)
        return training.boosted(maxIter=self.trees, maxDepth=self.depth, maxBins=BOOSTED_BINS)


@dataclass(frozen=True)
class Search:
    """Validation scores of all candidates, and the best one refitted and tested."""

    scores: dict[Candidate, float | None]
    chosen: Candidate
    model: PipelineModel
    test_r2: float | None
    test_rmse: float | None


def shared_candidates(grid: DataFrame) -> list[Candidate]:
    """Every family with every size and depth that the grid names for either; simpler ones first."""
    rows = [r for r in grid_rows(grid) if r["family"] in FAMILIES]
    trees = sorted({int(r["paramValue"]) for r in rows if r["paramName"] in ("numTrees", "maxIter")})
    depths = sorted({int(r["paramValue"]) for r in rows if r["paramName"] == "maxDepth"})
    return [Candidate(family, t, d) for family in FAMILIES for t in trees for d in depths]


def validation_scores(candidates: list[Candidate], fit_rows: DataFrame, held_out: DataFrame, parallelism: int = training.DEFAULT_PARALLELISM) -> dict[Candidate, float | None]:
    """R² of each candidate on ``held_out`` after a fit on ``fit_rows``.

    Boosting adds its trees one after the other, so the first rounds of a long run are the
    shorter run: boosted candidates of one depth share a single fit, scored after each round.
    """
    variance = held_out.agg(F.var_pop(LABEL)).first()[0]
    if not variance:
        return dict.fromkeys(candidates)

    def alone(candidate: Candidate) -> Callable[[], dict]:
        return lambda: {candidate: training.score(candidate.estimator().fit(fit_rows), held_out)[1]}

    def rounds(same_depth: list[Candidate]) -> Callable[[], dict]:
        def run() -> dict:
            longest = max(same_depth, key=lambda c: c.trees)
            errors = longest.estimator().fit(fit_rows).evaluateEachIteration(held_out, "squared")
            return {c: 1.0 - errors[c.trees - 1] / variance for c in same_depth}

        return run

    boosted = [c for c in candidates if c.family == "boosted"]
    jobs = [rounds([c for c in boosted if c.depth == d]) for d in sorted({c.depth for c in boosted}, reverse=True)]
    jobs += [alone(c) for c in candidates if c.family == "forest"]
    found = {c: score for part in run_all(fit_rows.sparkSession, jobs, parallelism) for c, score in part.items()}
    return {c: found[c] for c in candidates}


def search_models(spark: SparkSession, table: ModelTable, candidates: list[Candidate], ratio: float = SEARCH_RATIO) -> Search:
    """Score all candidates on held-out training rows, refit the best on all of them, then test it.

    Of equal scores the first candidate wins. Test rows are read only after the choice.
    """
    check_max_bins(Method("boosted", "search", candidates=[{"maxBins": BOOSTED_BINS}]), len(table.labels))
    train, test = training.vector_rows(spark, table, table.labels)
    with training.kept(assign_holdout(train, ratio).select(LABEL, training.VECTOR, "part")) as parted:
        scores = validation_scores(candidates, training.spread(parted.filter("part = 'fit'")), parted.filter("part = 'validate'"))
        chosen = candidates[training.first_best(list(scores.values()))]
        model = chosen.estimator().fit(training.spread(parted))
    _, r2, rmse = training.score(model, test)
    return Search(scores, chosen, scoring_pipeline(table.labels, model), r2, rmse)


def best_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forests and boosted trees compared over one grid; the winner is saved with its preparation."""
    found = search_models(spark, model_table_for(spark, folder), shared_candidates(tuning_grid(spark, folder)))
    found.model.write().save(workspace.new_folder(spark, "best-fare-model"))
    rows = [
        (c.family, c.trees, c.depth, score, c == found.chosen, *((found.test_r2, found.test_rmse) if c == found.chosen else (None, None)))
        for c, score in found.scores.items()
    ]
    return spark.createDataFrame(rows, "family string, trees int, maxDepth int, validation_r2 double, chosen boolean, test_r2 double, test_rmse double")


# ---------------------------------------------------------------- scores by fold


def forest_cross_validation_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Each fold's validation R² for every cross-validated forest and boosted-tree candidate."""
    table = model_table_for(spark, folder)
    found = methods(tuning_grid(spark, folder))
    train, _ = training.vector_rows(spark, table, table.labels)
    keys, scores = [], []
    for family in FAMILIES:
        m = found.get((family, "cross_validation"), Method(family, "cross_validation"))
        check_max_bins(m, len(table.labels))
        estimator, folds = training.estimator_for(family), int(m.settings.get("numFolds", NUM_FOLDS))
        with training.kept(training.fold_rows(estimator, train, folds)) as data:
            jobs = []
            for number, params in enumerate(m.candidates, start=1):
                keys += [(family, number, fold, *(params.get(p) for p in TUNED)) for fold in range(folds)]
                jobs += training.fold_trials(estimator, params, data, folds)
            scores += run_all(spark, jobs, training.DEFAULT_PARALLELISM)
    schema = "family string, candidate int, fold int, numTrees int, maxDepth int, maxBins int, maxIter int, n_fit bigint, n_scored bigint, r2 double"
    return spark.createDataFrame([(*key, *score) for key, score in zip(keys, scores, strict=True)], schema)
