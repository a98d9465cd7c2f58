"""Idempotent appends of itinerary observations into day-partitioned tables.

A batch of rows (a micro-batch, or the captures of some days) is appended only
after dropping the keys the target already holds. Copies of an observation share
their capture time, so they share the target partition: the key lookup reads only
the partitions the batch touches. Re-running a batch, or restarting a stream that
stopped after writing, therefore adds nothing, and no state grows with the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from aerofare.columns import KEY
from aerofare.functions.dates import lenient_date, utc_date

AVAILABLE_NOW = {"availableNow": True}
"""Default trigger: take everything that has landed, then stop. Pass e.g.
``{"processingTime": "1 minute"}`` to keep a stream running."""

BATCH_BYTES = 256 << 20
"""Size of the files that one micro-batch takes; a single larger file makes a batch of its own.

Bounded by bytes and not by a number of files, so that many small files cost few batches."""

MAX_PRUNED_PARTITIONS = 10_000
"""Largest number of partition values listed explicitly for pruning; more reads every partition."""


def with_search_day(df: DataFrame) -> DataFrame:
    """The partition value: the searched day, or null (its own partition) for an unreadable text."""
    return df.withColumn("searchDay", lenient_date("searchDate"))


def with_capture_day(df: DataFrame) -> DataFrame:
    return df.withColumn("captureDay", utc_date("capturedAt"))


def table_schema(rows: DataFrame, partition: str) -> StructType:
    fields = [f for f in rows.schema.fields if f.name != partition]
    return StructType([*fields, StructField(partition, DateType())])


def existing(spark: SparkSession, path: str, schema: StructType, partition: str) -> DataFrame:
    """The target table, created empty on first use so that it always reads."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(path)
    return spark.read.schema(schema).parquet(path)


def partition_values(batch: DataFrame, partition: str) -> list | None:
    values = [r[0] for r in batch.select(partition).distinct().limit(MAX_PRUNED_PARTITIONS + 1).collect()]
    return None if len(values) > MAX_PRUNED_PARTITIONS else values


def append_new(spark: SparkSession, batch: DataFrame, path: str, partition: str, key: Sequence[str] = KEY) -> None:
    """Append the rows of ``batch`` whose key the table at ``path`` does not hold yet.

    ``batch`` must already carry the partition column and hold no copies itself.
    """
    schema = table_schema(batch, partition)
    batch = batch.persist()
    try:
        _append_fresh(spark, batch, path, partition, key, schema)
    finally:
        batch.unpersist()


def _append_fresh(spark: SparkSession, batch: DataFrame, path: str, partition: str, key: Sequence[str], schema: StructType) -> None:
    held = existing(spark, path, schema, partition)
    values = partition_values(batch, partition)
    if values == []:
        return
    if values is not None:
        known = [v for v in values if v is not None]
        cond = F.col(partition).isin(known) if known else F.lit(False)
        if None in values:
            cond = cond | F.col(partition).isNull()
        held = held.filter(cond)
    fresh = batch.join(held.select(*key), on=list(key), how="left_anti")
    # Rebalance by the partition column so each day gets few, evenly sized files:
    # adaptive execution merges small days and splits a day that holds many rows.
    fresh.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)
