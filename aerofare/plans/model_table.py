"""The model table: raw itineraries to validated, indexed, split feature rows.

Steps, each written once to the shared workspace so later passes (dictionary,
model fits, reports) read files instead of re-running the deduplication shuffle:

1. drop whole-row copies and reject unreadable rows (quarantined with a reason);
2. derive calendar and duration features and fill missing numbers with zero;
3. fit the destination dictionary on the accepted rows (a grouped count);
4. index the destination, assign the hashed split and lay out the feature array.

5. write the row counts per split beside the table.
Within one session a model table built from the same input files is reused, as a
pipeline reuses its materialised model table for every model job of a data refresh.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare import workspace
from aerofare.concurrent import run_together
from aerofare.columns import FEATURES
from aerofare.operators.encode import dictionary_rows, feature_array, indexer
from aerofare.operators.prepare import accepted_rows, rejected_rows
from aerofare.operators.split import assign_split, split_counts as counts_of
from aerofare.sources import csv
from aerofare.sources.tables import itineraries as read_itineraries

MODEL_COLUMNS = (
    "legID",
    "capturedAt",
    "split",
    "flightDayOfYear",
    "flightMonth",
    "flightYear",
    "SearchDayoftheYear",
    "travelDurationMin",
    "destinationAirport",
    "destinationAirportId",
    "features",
    "totalFare",
)

ORIGIN = "startingAirport"
"""Stands in the written table beside the model columns, for reports and models by origin."""


@dataclass(frozen=True)
class ModelTable:
    """Locations of a written model table and its companions."""

    folder: str
    labels: tuple[str, ...]

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    @property
    def prepared_path(self) -> str:
        return f"{self.folder}/prepared"

    @property
    def rejects_path(self) -> str:
        return f"{self.folder}/rejects"

    @property
    def dictionary_path(self) -> str:
        return f"{self.folder}/dictionary"

    @property
    def counts_path(self) -> str:
        return f"{self.folder}/split-counts"

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table_path)

    def prepared(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.prepared_path)

    def train(self, spark: SparkSession) -> DataFrame:
        return self.rows(spark).filter(F.col("split") == "train")

    def test(self, spark: SparkSession) -> DataFrame:
        return self.rows(spark).filter(F.col("split") == "test")

    def dictionary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.dictionary_path)


def model_rows(prepared: DataFrame, labels: list[str]) -> DataFrame:
    """Index, split and feature array for prepared rows, given the dictionary labels."""
    indexed = indexer(labels, "destinationAirport", "destinationAirportId").transform(prepared)
    return assign_split(indexed).withColumn("features", feature_array(FEATURES))


DICTIONARY_SCHEMA = "destinationAirport string, rows bigint, destinationAirportId double"


def build_model_table(spark: SparkSession, itineraries: DataFrame, folder: str | None = None, required: Sequence[str] = ()) -> ModelTable:
    """Write the model table, its quarantine, dictionary and split counts; return their places.

    Rows with a null in a ``required`` column are quarantined too.

    Independent writes are submitted together: the prepared rows (the one full
    shuffle) with the quarantine, then the model table with the dictionary.
    """
    folder = folder or workspace.new_folder(spark, "model-table")
    run_together(
        spark,
        lambda: accepted_rows(itineraries, keep_missing_flags=True, required=required, carried=(ORIGIN,)).write.mode("errorifexists").parquet(f"{folder}/prepared"),
        lambda: rejected_rows(itineraries, required).write.mode("errorifexists").parquet(f"{folder}/rejects"),
    )
    prepared = spark.read.parquet(f"{folder}/prepared")
    rows = dictionary_rows(prepared, "destinationAirport")
    labels = [r[0] for r in rows]
    run_together(
        spark,
        lambda: model_rows(prepared, labels).select(*MODEL_COLUMNS, ORIGIN).write.parquet(f"{folder}/table"),
        lambda: spark.createDataFrame(rows, DICTIONARY_SCHEMA).coalesce(1).write.parquet(f"{folder}/dictionary"),
    )
    table = ModelTable(folder=folder, labels=tuple(labels))
    counts_of(table.rows(spark)).write.parquet(table.counts_path)
    return table


_BUILT: dict[tuple, ModelTable] = {}


def model_table_for(spark: SparkSession, folder: str, reuse: bool = True) -> ModelTable:
    """The model table of the ``itineraries`` table of a data folder.

    With ``reuse`` a table this session already built from the very same input
    files is returned instead of being rebuilt. Files are told apart by path, size
    and modification time, so new or replaced files give a new build.
    """
    raw = read_itineraries(spark, folder)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = raw.select(file.alias("file")).distinct().agg(F.count("*"), F.sum(F.col("file").cast("decimal(20,0)"))).first()
    key = (spark.sparkContext.applicationId, workspace.root(spark), folder, *files)
    if reuse and key in _BUILT:
        return _BUILT[key]
    table = build_model_table(spark, raw)
    _BUILT[key] = table
    return table


def model_table_from_export(spark: SparkSession, path: str) -> ModelTable:
    """Comma-separated itinerary exports at ``path`` to the model table, in one job.

    The column types found in the text are written beside the table. Empty texts load as
    null, so rows without an itinerary id or destination are quarantined as well.
    """
    folder = workspace.new_folder(spark, "model-table")
    loaded = csv.read_raw(spark, path)
    csv.schema_report(spark, csv.read_inferred(spark, path, multiline=True)).write.parquet(f"{folder}/column-types")
    return build_model_table(spark, loaded, folder, required=("legID", "destinationAirport"))


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows per split; a split without rows reports 0."""
    return spark.read.parquet(model_table_for(spark, folder).counts_path)


def model_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Raw itineraries to the model table; its quarantine and dictionary are written beside it."""
    return model_table_for(spark, folder).rows(spark).select(*MODEL_COLUMNS)


# Reference SQL (DuckDB) for the prepared and model rows, shared by the checks of
# every query that starts from the model table. Views: itineraries.
MODEL_ROWS_CTE = r"""
deduped AS (
  SELECT * FROM itineraries
  QUALIFY row_number() OVER (PARTITION BY legID, capturedAt ORDER BY legID) = 1
), accepted AS (
  SELECT * FROM deduped
  WHERE starts_with(travelDuration, 'P')
    AND isBasicEconomy IS NOT NULL AND isRefundable IS NOT NULL AND isNonStop IS NOT NULL
), dated AS (
  SELECT *,
    CASE WHEN regexp_matches(flightDate, '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?\z')
      THEN CAST(try_strptime(regexp_extract(flightDate, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS flight_day,
    CASE WHEN regexp_matches(searchDate, '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?\z')
      THEN CAST(try_strptime(regexp_extract(searchDate, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS search_day,
    1440 * coalesce(TRY_CAST(regexp_extract(travelDuration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?', 1) AS DOUBLE), 0)
      + 60 * coalesce(TRY_CAST(regexp_extract(travelDuration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?', 2) AS DOUBLE), 0)
      + coalesce(TRY_CAST(regexp_extract(travelDuration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?', 3) AS DOUBLE), 0)
      AS duration_min
  FROM accepted
), prepared AS (
  SELECT legID, capturedAt, searchDate, destinationAirport,
    coalesce(CAST(dayofyear(flight_day) AS INTEGER), 0) AS flightDayOfYear,
    coalesce(CAST(month(flight_day) AS INTEGER), 0) AS flightMonth,
    coalesce(CAST(year(flight_day) AS INTEGER), 0) AS flightYear,
    coalesce(CAST(dayofyear(search_day) AS INTEGER), 0) AS SearchDayoftheYear,
    CAST(duration_min AS DOUBLE) AS travelDurationMin,
    coalesce(elapsedDays, 0) AS elapsedDays,
    isBasicEconomy, isRefundable, isNonStop,
    coalesce(seatsRemaining, 0) AS seatsRemaining,
    coalesce(totalTravelDistance, 0) AS totalTravelDistance,
    CASE WHEN baseFare IS NULL OR isnan(baseFare) THEN CAST(0 AS DOUBLE) ELSE baseFare END AS baseFare,
    CASE WHEN totalFare IS NULL OR isnan(totalFare) THEN CAST(0 AS DOUBLE) ELSE totalFare END AS totalFare,
    (totalFare IS NULL OR isnan(totalFare)) AS labelMissing,
    (baseFare IS NULL OR isnan(baseFare)) AS baseFareMissing
  FROM dated
), dictionary AS (
  SELECT destinationAirport, count(*) AS rows,
    CAST(row_number() OVER (ORDER BY count(*) DESC, destinationAirport) - 1 AS DOUBLE) AS destinationAirportId
  FROM prepared GROUP BY destinationAirport
), model_rows AS (
  SELECT p.*, d.destinationAirportId,
    CASE WHEN CAST(CAST(('0x' || substr(md5('42:' || p.legID), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.7
      THEN 'train' ELSE 'test' END AS split,
    [CAST(p.flightDayOfYear AS DOUBLE), CAST(p.elapsedDays AS DOUBLE), CAST(p.isBasicEconomy AS DOUBLE),
     CAST(p.isRefundable AS DOUBLE), CAST(p.isNonStop AS DOUBLE), d.destinationAirportId,
     CAST(p.seatsRemaining AS DOUBLE), CAST(p.totalTravelDistance AS DOUBLE), p.travelDurationMin,
     p.baseFare] AS features
  FROM prepared p JOIN dictionary d USING (destinationAirport)
)
"""

MODEL_TABLE_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + """
SELECT legID, capturedAt, split, flightDayOfYear, flightMonth, flightYear, SearchDayoftheYear,
  travelDurationMin, destinationAirport, destinationAirportId, features, totalFare
FROM model_rows
"""
)

SPLIT_COUNTS_SQL = "WITH " + MODEL_ROWS_CTE + """
SELECT s.split, CAST(count(m.legID) AS BIGINT) AS rows
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN model_rows m ON m.split = s.split
GROUP BY s.split
"""
