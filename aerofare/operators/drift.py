"""Distribution changes from month to month, from counts that add up over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofare.operators.slices import SLICE, across, in_slices, within


def _beside_previous(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per month and ``keys`` next to those of the latest earlier month with rows."""
    months = counts.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    now = counts.select("month", *keys, F.col("rows").alias("now"), F.lit(0).cast("long").alias("before"))
    then = counts.join(F.broadcast(months.filter("next is not null")), "month")
    then = then.select(F.col("next").alias("month"), *keys, F.lit(0).cast("long").alias("now"), F.col("rows").alias("before"))
    return now.union(then).groupBy("month", *keys).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def month_sizes(rows: DataFrame) -> DataFrame:
    """(month, previous, n, n_previous) of every month with rows, except the earliest."""
    order = Window.orderBy("month")
    sizes = rows.groupBy("month").agg(F.count("*").alias("n"))
    return sizes.select("month", F.lag("month").over(order).alias("previous"), "n", F.lag("n").over(order).alias("n_previous")).filter("previous is not null")


def number_drift(rows: DataFrame, features: Sequence[str], sizes: DataFrame, slices: int | None = None) -> DataFrame:
    """(month, feature, drift, mean, mean_previous) of numeric features.

    ``drift`` is the largest difference between the two months' shares of rows up to any
    value. Values are counted first; the running counts over them are taken in slices, so a
    feature with as many values as rows is no burden to one task.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    counts = rows.select("month", F.inline(values)).groupBy("month", "feature", "value").agg(F.count("*").alias("rows"))
    both = _beside_previous(counts, ("feature", "value"))
    both = in_slices(both.join(F.broadcast(sizes), "month"), ("month", "feature"), ("value",), "value-counts", slices)

    key = ("month", "feature")
    earlier = across(key).rowsBetween(Window.unboundedPreceding, -1)
    parts = both.groupBy(*key, SLICE).agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
    parts = parts.select(*key, SLICE, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_now", "_before")])
    up_to = within(key, ("value",)).rowsBetween(Window.unboundedPreceding, 0)
    running = both.withColumns({"now_up_to": F.sum("now").over(up_to), "before_up_to": F.sum("before").over(up_to)}).join(parts, [*key, SLICE])
    apart = F.abs((F.col("now_up_to") + F.col("_now")) / F.col("n") - (F.col("before_up_to") + F.col("_before")) / F.col("n_previous"))
    return running.groupBy(*key).agg(
        F.max(apart).alias("drift"),
        (F.sum(F.col("value") * F.col("now")) / F.max("n")).alias("mean"),
        (F.sum(F.col("value") * F.col("before")) / F.max("n_previous")).alias("mean_previous"),
    )


def category_drift(rows: DataFrame, feature: str, sizes: DataFrame) -> DataFrame:
    """The same row for a category: half the sum of all differences in share."""
    counts = rows.groupBy("month", F.col(feature).alias("value")).agg(F.count("*").alias("rows"))
    both = _beside_previous(counts, ("value",)).join(F.broadcast(sizes), "month")
    apart = F.abs(F.col("now") / F.col("n") - F.col("before") / F.col("n_previous"))
    none = F.lit(None).cast("double")
    return both.groupBy("month").agg((F.sum(apart) / 2).alias("drift")).select("month", F.lit(feature).alias("feature"), "drift", none.alias("mean"), none.alias("mean_previous"))
