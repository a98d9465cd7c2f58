"""Ranks and running totals inside groups of any size, in a hashed order.

A window over a whole group would put a group that holds a third of all rows into one
task. Here each group is cut into slices of its hashed order; slice totals are summed
first, and rows only need a window over their own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a group's order. Each is sorted by one task at a time.
SLICES = 4096


def slice_of(order: str, slices: int = SLICES) -> Column:
    """The slice of a 64-bit hashed order, ascending with it."""
    return F.floor((F.shiftright(order, 11).cast("double") + 2.0**52) / 2.0**53 * slices).cast("int")


def running_total(rows: DataFrame, group: list[str], order: str, amount: str, output: str, slices: int = SLICES) -> DataFrame:
    """``rows`` with the sum of ``amount`` over the earlier rows of the same group.

    ``order`` is a column of 64-bit hashes; rows with equal hashes follow each other in
    any order. The columns of ``group`` must not be null.
    """
    rows = rows.withColumn("_slice", slice_of(order, slices))
    totals = rows.groupBy(*group, "_slice").agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    placed = rows.join(totals, [*group, "_slice"]).withColumn("_sum", before)
    return placed.drop("_slice", "_before").withColumnRenamed("_sum", output)
