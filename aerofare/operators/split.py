"""Train/test splits, cross-validation folds and holdout parts.

The default rules hash the itinerary id with a salt, so they repeat across runs,
partitionings and row orders, and all observations of one itinerary stay on one
side: no itinerary leaks from train into test. ``seeded_split`` keeps the
per-row random draw of a plain ``randomSplit`` for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofare.columns import FOLD_SALT, HOLDOUT_SALT, NUM_FOLDS, SPLIT_SALT, TRAIN_FRACTION
from aerofare.functions.hashing import salted_bucket, salted_fraction

SPLITS = ("train", "test")


def assign_split(df: DataFrame, key: str = "legID", salt: str = SPLIT_SALT, train_fraction: float = TRAIN_FRACTION, output: str = "split") -> DataFrame:
    draw = salted_fraction(key, salt)
    return df.withColumn(output, F.when(draw < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def assign_folds(df: DataFrame, key: str = "legID", salt: str = FOLD_SALT, folds: int = NUM_FOLDS, output: str = "fold") -> DataFrame:
    return df.withColumn(output, salted_bucket(key, salt, folds))


def holdout_part(key: str = "legID", salt: str = HOLDOUT_SALT, ratio: float = 0.75):
    """``'fit'`` when the salted draw is below ``ratio``, else ``'validate'``.

    One draw serves every ratio, so rows fitted at a smaller ratio are fitted at
    every larger one.
    """
    return F.when(salted_fraction(key, salt) < F.lit(ratio), F.lit("fit")).otherwise(F.lit("validate"))


def assign_holdout(df: DataFrame, ratio: float, key: str = "legID", salt: str = HOLDOUT_SALT, output: str = "part") -> DataFrame:
    return df.withColumn(output, holdout_part(key, salt, ratio))


def seeded_split(df: DataFrame, seed: int, train_fraction: float = TRAIN_FRACTION, output: str = "split") -> DataFrame:
    """An independent seeded draw per row, as ``randomSplit`` makes it, in one pass.

    The draw depends on the seed and on the partitioning of ``df``.
    """
    return df.withColumn(output, F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def split_counts(df: DataFrame, split: str = "split") -> DataFrame:
    """One row per split value, zero when empty, from a single aggregation pass."""
    counts = df.agg(*[F.count_if(F.col(split) == F.lit(s)).alias(s) for s in SPLITS])
    pairs = F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).cast("bigint").alias("rows")) for s in SPLITS])
    return counts.select(F.inline(pairs))
