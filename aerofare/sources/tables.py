"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def itineraries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "itineraries")


def fare_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fare_updates")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def tuning_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tuning_grid")
