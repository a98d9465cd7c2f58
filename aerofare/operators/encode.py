"""Feature encoding: the category dictionary, the index, feature arrays and min-max scaling.

The dictionary is fitted with a grouped count, which Spark combines map-side, so
a destination holding a large share of the rows costs one partial row per task.
Its size is the number of categories, which is checked as it is brought to the
driver, ranked there and shipped to the executors inside a ``StringIndexerModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.columns import FEATURES

MAX_CATEGORIES = 65536
"""Upper bound on a category dictionary that is collected and shipped to executors."""


class DictionaryTooLarge(ValueError):
    pass


def category_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def dictionary_rows(df: DataFrame, column: str, limit: int = MAX_CATEGORIES) -> list[tuple[str, int, float]]:
    """(value, rows, index): 0-based rank by row count, most frequent first, ties by value.

    The grouped count is combined map-side; at most ``limit + 1`` of its rows are
    brought back, so an unbounded column fails the check instead of flooding the
    driver. Python orders text by code point, as Spark orders UTF-8 bytes.
    """
    rows = category_counts(df, column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise DictionaryTooLarge(f"{column} has more than {limit} categories")
    ordered = sorted(rows, key=lambda r: (-r["rows"], r[column] is None, r[column] or ""))
    return [(r[column], int(r["rows"]), float(i)) for i, r in enumerate(ordered)]


def fit_dictionary(df: DataFrame, column: str, output: str, limit: int = MAX_CATEGORIES) -> DataFrame:
    """The ranked dictionary of ``column`` as a small DataFrame: value, rows, index."""
    schema = f"`{column}` string, rows bigint, `{output}` double"
    return df.sparkSession.createDataFrame(dictionary_rows(df, column, limit), schema)


def dictionary_labels(df: DataFrame, column: str, limit: int = MAX_CATEGORIES) -> list[str]:
    """Category values of ``column`` in index order."""
    return [r[0] for r in dictionary_rows(df, column, limit)]


def indexer(labels: Sequence[str], column: str, output: str, handle_invalid: str = "error") -> StringIndexerModel:
    """A fitted ``StringIndexerModel`` for a dictionary; ``keep`` gives unseen values len(labels)."""
    return StringIndexerModel.from_labels(
        list(labels), inputCol=column, outputCol=output, handleInvalid=handle_invalid
    )


def feature_array(columns: Sequence[str] = FEATURES) -> Column:
    """The features as one array of doubles in slot order; booleans become 1.0 and 0.0."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def minmax_ranges(train: DataFrame, features: str = "features", names: Sequence[str] = FEATURES) -> DataFrame:
    """Minimum and maximum of each feature slot: one aggregation pass, one row per slot."""
    aggs = []
    for i in range(len(names)):
        aggs += [F.min(F.col(features)[i]).alias(f"min_{i}"), F.max(F.col(features)[i]).alias(f"max_{i}")]
    wide = train.agg(*aggs)
    slots = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.lit(n).alias("feature"), F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"))
            for i, n in enumerate(names)
        ]
    )
    return wide.select(F.inline(slots))


def minmax_scale(df: DataFrame, ranges: Sequence[tuple[float, float]], features: str = "features", output: str = "normFeatures") -> DataFrame:
    """``(x - min) / (max - min)`` per slot, 0.5 for a constant slot; values are not clipped."""
    scaled = []
    for i, (lo, hi) in enumerate(ranges):
        x = F.col(features)[i]
        if lo == hi:
            scaled.append(F.lit(0.5))
        else:
            scaled.append((x - F.lit(lo)) / F.lit(hi - lo))
    return df.withColumn(output, F.array(*scaled))


def out_of_fold_means(rows: DataFrame, column: str, label: str, output: str, folds: int) -> DataFrame:
    """Each row's ``n`` and mean label of ``column``'s value, from rows that it may learn from.

    ``rows`` have a ``fold``, null outside the training rows. A training row learns from the
    training rows of the other folds, any other row from all of them, so no row sees its own
    label. A value without such rows gets the mean over all values and an ``n`` of 0.

    The sums of a value for every fold left out stand in one row, so the number of values
    is unlimited and each row is joined once; a hot value is summed in each task first.
    """
    train = rows.filter("fold is not null")
    left_out = [F.lit(True)] + [F.col("fold") != k for k in range(folds)]
    sums = F.array(*[F.struct(F.count_if(use).alias("n"), F.sum(F.when(use, F.col(label))).alias("sum")) for use in left_out])
    per_value = train.groupBy(F.col(column).alias("_value")).agg(sums.alias("_sums"))
    overall = F.array(*[F.lit(s["sum"] / s["n"] if s["n"] else None).cast("double") for s in train.agg(sums).first()[0]])
    found = rows.join(per_value, F.col(column).eqNullSafe(F.col("_value")), "left")
    at = F.coalesce(F.col("fold") + 1, F.lit(0))
    own = F.col("_sums")[at]
    n = F.coalesce(own["n"], F.lit(0))
    return found.withColumns({"n": n, output: F.when(n > 0, own["sum"] / n).otherwise(overall[at])}).drop("_value", "_sums")
