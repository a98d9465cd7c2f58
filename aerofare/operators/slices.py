"""Ordered work inside keys of any size: a table cut into slices of one global order.

A window partitioned by a data key puts a hot key into one task. ``in_slices`` deals the
rows into range partitions of (key, order) instead and keeps the partition number in the
column ``SLICE``. A key's rows then lie in consecutive slices, each small enough for a
task, and ``within`` is the window over one of them. What has to pass from one slice of a
key to the next is summarised in one row per key and slice; ``across`` is the window over
those, which are never more per key than there are slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerofare.workspace import stored

SLICE = "slice"


def in_slices(rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str, slices: int | None = None) -> DataFrame:
    """``rows`` with their ``SLICE`` of the order (key, order), written once.

    Rows that are equal in key and order share a slice. By default there are as many
    slices as shuffle partitions.
    """
    spark = rows.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(slices, *key, *order).withColumn(SLICE, F.spark_partition_id())
    return stored(spark, dealt, name)


def within(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """The window over a key's rows in one slice, in order."""
    return Window.partitionBy(*key, SLICE).orderBy(*order)


def across(key: Sequence[str]) -> WindowSpec:
    """The window over a key's slices, for tables with one row per key and slice."""
    return Window.partitionBy(*key).orderBy(SLICE)


def numbered(rows: DataFrame, order: Sequence[str], output: str, name: str, slices: int | None = None) -> DataFrame:
    """``rows`` with their gapless number from 0 in the order of the columns ``order``.

    The order should tell all rows apart; rows that tie are numbered in any order.
    """
    rows = in_slices(rows, (), order, name, slices)
    sizes = rows.groupBy(SLICE).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(SLICE, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order)) - 1
    return rows.withColumn("_own", own).join(before, SLICE).withColumn(output, F.col("_before") + F.col("_own")).drop("_before", "_own", SLICE)
