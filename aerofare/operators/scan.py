"""An exclusive running maximum over a global order, computed without one-partition windows.

A window ordered over the whole table would move every row into one task. Instead:

1. collapse rows to one per distinct order value (a hash aggregation);
2. range-partition those values, so each partition holds one contiguous, balanced
   slice of the order, and checkpoint that layout to the shared folder;
3. take each partition's maximum and the exclusive prefix over partitions (one row
   per partition, a table bounded by the partition count);
4. finish with a running maximum inside each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofare import workspace


def max_before(df: DataFrame, order: str, value: str, output: str, partitions: int | None = None) -> DataFrame:
    """For each distinct ``order`` value t: the greatest ``value`` among rows with order < t.

    Null when no row comes strictly earlier. Ties on ``order`` never see each other.
    """
    spark = df.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_value = df.groupBy(order).agg(F.max(value).alias("_v"))
    ranged = per_value.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    part_max = ranged.groupBy("_part").agg(F.max("_v").alias("_pmax"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select("_part", F.max("_pmax").over(earlier_parts).alias("_before"))
    earlier_rows = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_v").over(earlier_rows))
    joined = local.join(F.broadcast(prefix), on="_part", how="inner")
    return joined.select(order, F.greatest("_before", "_local").alias(output))
