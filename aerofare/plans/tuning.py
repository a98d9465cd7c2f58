"""The tuning grid: candidate parameter combinations per model family and method.

The grid is a small configuration table (one row per parameter value). It is
read whole, after a size check, and expanded the way ``ParamGridBuilder`` does:
``numFolds`` and ``trainRatio`` are settings of a method, every other parameter
is tuned, and a candidate is one value of each tuned parameter.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aerofare.sources.tables import tuning_grid

SETTINGS = ("numFolds", "trainRatio")
TUNED = ("numTrees", "maxDepth", "maxBins", "maxIter")
INTEGER_PARAMS = ("numTrees", "maxDepth", "maxBins", "maxIter", "numFolds")
DEFAULT_MAX_BINS = 32
MAX_GRID_ROWS = 10_000


class CandidateDoesNotFit(ValueError):
    """A tree candidate's bin count is below the number of categories of a categorical feature."""


@dataclass
class Method:
    family: str
    method: str
    settings: dict[str, float] = field(default_factory=dict)
    candidates: list[dict[str, float]] = field(default_factory=list)


def grid_rows(grid: DataFrame) -> list[Row]:
    rows = grid.select("entryId", "family", "method", "paramName", "paramValue").limit(MAX_GRID_ROWS + 1).collect()
    if len(rows) > MAX_GRID_ROWS:
        raise ValueError(f"tuning grid has more than {MAX_GRID_ROWS} rows")
    return sorted(rows, key=lambda r: r["entryId"])


def _typed(name: str, value: float):
    return int(value) if name in INTEGER_PARAMS else float(value)


def methods(grid: DataFrame) -> dict[tuple[str, str], Method]:
    """Every (family, method) of the grid with its settings and numbered candidates."""
    out: dict[tuple[str, str], Method] = {}
    values: dict[tuple[str, str], dict[str, list[float]]] = {}
    for r in grid_rows(grid):
        key = (r["family"], r["method"])
        m = out.setdefault(key, Method(*key))
        if r["paramName"] in SETTINGS:
            m.settings.setdefault(r["paramName"], _typed(r["paramName"], r["paramValue"]))
            continue
        seen = values.setdefault(key, {}).setdefault(r["paramName"], [])
        if r["paramValue"] not in seen:
            seen.append(r["paramValue"])
    for key, m in out.items():
        params = values.get(key, {})
        names = list(params)
        for combo in itertools.product(*(params[n] for n in names)):
            m.candidates.append({n: _typed(n, v) for n, v in zip(names, combo)})
    return out


def method(grid: DataFrame, family: str, name: str) -> Method:
    found = methods(grid).get((family, name))
    if found is None:
        raise KeyError(f"the tuning grid has no {family} {name} rows")
    return found


def setting_values(grid: DataFrame, name: str) -> list[float]:
    """Distinct values of one method setting across the grid, ascending."""
    rows = grid.filter(F.col("paramName") == name).select("paramValue").distinct().collect()
    return sorted(r[0] for r in rows)


def candidate_rows(grid: DataFrame) -> list[tuple]:
    rows = []
    for (family, name), m in methods(grid).items():
        for i, c in enumerate(m.candidates, start=1):
            rows.append(
                (
                    family,
                    name,
                    i,
                    *(c.get(p) for p in TUNED),
                    m.settings.get("numFolds"),
                    m.settings.get("trainRatio"),
                )
            )
    return rows


CANDIDATE_SCHEMA = (
    "family string, method string, candidate int, numTrees int, maxDepth int, maxBins int, "
    "maxIter int, numFolds int, trainRatio double"
)


def tuning_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (family, method) and candidate parameter combination of the tuning grid."""
    return spark.createDataFrame(candidate_rows(tuning_grid(spark, folder)), CANDIDATE_SCHEMA)


def max_bins(candidate: dict[str, float]) -> int:
    return int(candidate.get("maxBins", DEFAULT_MAX_BINS))


def check_max_bins(m: Method, categories: int) -> None:
    """Stop before tuning when a candidate cannot split the categorical feature."""
    for i, c in enumerate(m.candidates, start=1):
        if categories > max_bins(c):
            raise CandidateDoesNotFit(
                f"{m.family} {m.method} candidate {i}: maxBins {max_bins(c)} is below the "
                f"{categories} destination categories"
            )


def max_bins_report(candidates: DataFrame, categories: int) -> DataFrame:
    bins = F.coalesce(F.col("maxBins"), F.lit(DEFAULT_MAX_BINS)).cast("int")
    return candidates.select(
        "family",
        "method",
        "candidate",
        bins.alias("max_bins"),
        F.lit(categories).cast("bigint").alias("categories"),
        (F.lit(categories) <= bins).alias("fits"),
    )


# Reference SQL (DuckDB). Views: tuning_grid. A candidate number is a mixed-radix
# number whose digits are the value positions, the earliest parameter most significant.
def _param_sql(name: str) -> str:
    return (
        f"{name} AS (SELECT family, method, CAST(paramValue AS INTEGER) AS {name}, pos * weight AS w "
        f"FROM positioned JOIN weights USING (family, method, paramName) WHERE paramName = '{name}')"
    )


TUNING_CANDIDATES_SQL = f"""
WITH vals AS (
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
  SELECT family, method, paramName, paramValue,
    row_number() OVER (PARTITION BY family, method, paramName ORDER BY entry) - 1 AS pos
  FROM vals
), {_param_sql('numTrees')}, {_param_sql('maxDepth')}, {_param_sql('maxBins')}, {_param_sql('maxIter')},
settings AS (
  SELECT family, method,
    CAST(max(CASE WHEN paramName = 'numFolds' THEN paramValue END) AS INTEGER) AS numFolds,
    max(CASE WHEN paramName = 'trainRatio' THEN paramValue END) AS trainRatio
  FROM tuning_grid GROUP BY family, method
)
SELECT s.family, s.method,
  CAST(1 + coalesce(a.w, 0) + coalesce(b.w, 0) + coalesce(c.w, 0) + coalesce(d.w, 0) AS INTEGER) AS candidate,
  a.numTrees, b.maxDepth, c.maxBins, d.maxIter, s.numFolds, s.trainRatio
FROM settings s
LEFT JOIN numTrees a USING (family, method)
LEFT JOIN maxDepth b USING (family, method)
LEFT JOIN maxBins c USING (family, method)
LEFT JOIN maxIter d USING (family, method)
"""
