"""Validated, feature-ready itinerary rows, loaded incrementally or from a stream.

Both loaders apply the model-table rules (copies dropped, unreadable rows
quarantined with their reason, calendar and duration features, zero fill) and
append into a table partitioned by the search day. The destination index and the
split need the whole table, so they are left to the model-table build.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerofare import workspace
from aerofare.concurrent import run_together
from aerofare.functions.dates import utc_date
from aerofare.operators.prepare import PREPARED_COLUMNS, accepted_rows, rejected_rows
from aerofare.plans.model_table import MODEL_ROWS_CTE
from aerofare.sources.tables import itineraries as read_itineraries
from aerofare.streaming.sinks import AVAILABLE_NOW, BATCH_BYTES, append_new, with_capture_day, with_search_day


_CLEAN_SCHEMA = """
legID string, capturedAt timestamp, searchDate string, destinationAirport string, flightDayOfYear int,
flightMonth int, flightYear int, SearchDayoftheYear int, travelDurationMin double, elapsedDays int,
isBasicEconomy boolean, isRefundable boolean, isNonStop boolean, seatsRemaining int,
totalTravelDistance int, baseFare double, totalFare double
"""


@dataclass(frozen=True)
class CleanTable:
    """A clean itinerary table and its quarantine, with the stream checkpoint."""

    folder: str

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_CLEAN_SCHEMA).parquet(self.table_path).select(*PREPARED_COLUMNS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path).drop("captureDay")


def load_batch(spark: SparkSession, raw: DataFrame, target: CleanTable) -> None:
    """Prepare one batch of raw rows and append what the clean table and quarantine lack.

    The two targets are independent, so both appends are submitted together.
    """
    run_together(
        spark,
        lambda: append_new(spark, with_search_day(accepted_rows(raw)), target.table_path, "searchDay"),
        lambda: append_new(spark, with_capture_day(rejected_rows(raw)), target.quarantine_path, "captureDay"),
    )


def load_capture_days(spark: SparkSession, itineraries: DataFrame, target: CleanTable, first: dt.date, last: dt.date) -> None:
    """Load the rows captured on UTC days ``first`` to ``last``; loading a day again adds nothing.

    The capture-time range is pushed down to the Parquet scan.
    """
    start = dt.datetime.combine(first, dt.time.min, tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time.min, tzinfo=dt.timezone.utc)
    window = itineraries.filter((F.col("capturedAt") >= F.lit(start)) & (F.col("capturedAt") < F.lit(end)))
    load_batch(spark, window, target)


def capture_day_range(itineraries: DataFrame) -> tuple[dt.date, dt.date] | None:
    r = itineraries.agg(F.min(utc_date("capturedAt")), F.max(utc_date("capturedAt"))).first()
    return None if r[0] is None else (r[0], r[1])


def load_incrementally(spark: SparkSession, itineraries: DataFrame, target: CleanTable | None = None, days_per_run: int = 31) -> CleanTable:
    """Load all capture days in day order, ``days_per_run`` days per run, into a clean table."""
    target = target or CleanTable(workspace.new_folder(spark, "clean-itineraries"))
    span = capture_day_range(itineraries)
    if span is None:
        load_batch(spark, itineraries.filter("capturedAt is not null"), target)
        return target
    day = span[0]
    while day <= span[1]:
        last = min(day + dt.timedelta(days=days_per_run - 1), span[1])
        load_capture_days(spark, itineraries, target, day, last)
        day = last + dt.timedelta(days=1)
    return target


def clean_itinerary_append(spark: SparkSession, folder: str) -> DataFrame:
    """Itineraries loaded one run of capture days at a time into the clean, search-day partitioned table.

    The last run is repeated, as a restarted schedule would do; it adds nothing.
    """
    raw = read_itineraries(spark, folder)
    target = load_incrementally(spark, raw)
    span = capture_day_range(raw)
    if span is not None:
        load_capture_days(spark, raw, target, max(span[0], span[1] - dt.timedelta(days=30)), span[1])
    return target.rows(spark)


def start_prepare_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: CleanTable,
    bytes_per_trigger: int = BATCH_BYTES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Prepare itinerary files as they land; each micro-batch is appended idempotently.

    A copy arriving in a later micro-batch finds its key already in the table and
    is dropped; late rows are kept, since no watermark discards them.
    """
    source = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch.sparkSession, batch, target)

    return (
        source.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", target.checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


# Reference SQL (DuckDB) of the final clean table. Views: itineraries.
CLEAN_ROWS_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + """
SELECT legID, capturedAt, searchDate, destinationAirport, flightDayOfYear, flightMonth, flightYear,
  SearchDayoftheYear, travelDurationMin, elapsedDays, isBasicEconomy, isRefundable, isNonStop,
  seatsRemaining, totalTravelDistance, baseFare, totalFare
FROM prepared
"""
)
