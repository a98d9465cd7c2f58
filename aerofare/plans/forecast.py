"""Fares of open itineraries forecast for every day on which they can still be booked."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare import workspace
from aerofare.columns import FEATURES, LABEL
from aerofare.functions.dates import utc_date
from aerofare.operators.encode import feature_array, indexer
from aerofare.plans import training
from aerofare.plans.model_table import ModelTable, model_table_for
from aerofare.plans.training import VECTOR, feature_metadata, spread

#: What is known about a flight on a later day: neither its base fare nor the seats left then.
TRIP_FEATURES = tuple(f for f in FEATURES if f not in ("baseFare", "seatsRemaining"))
FORECAST_FEATURES = (*TRIP_FEATURES, "daysBefore")
#: How far ahead flights are forecast.
HORIZON_DAYS = 60
FORECAST_SCHEMA = "legID string, bookingDay date, daysBefore int, forecast double"


def priced_departures(spark: SparkSession, table: ModelTable) -> DataFrame:
    """Model rows with a known fare and flight day, with ``flightDay`` and ``capturedDay`` as dates."""
    rows = table.prepared(spark).filter("not labelMissing and flightYear > 0")
    rows = indexer(table.labels, "destinationAirport", "destinationAirportId").transform(rows)
    new_year = F.make_date("flightYear", F.lit(1), F.lit(1))
    days = {"flightDay": F.date_add(new_year, F.col("flightDayOfYear") - 1), "capturedDay": utc_date("capturedAt")}
    return rows.withColumns(days).select("legID", "capturedAt", *days, *TRIP_FEATURES, LABEL)


def _vectors(rows: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    return rows.withColumn(VECTOR, array_to_vector(feature_array(FORECAST_FEATURES))).withMetadata(VECTOR, feature_metadata(labels, FORECAST_FEATURES))


def booking_days(departures: DataFrame, today: Column, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each open itinerary once for every day from ``today`` to the day before its flight.

    An itinerary is described by its latest observation, found by an aggregation that each
    task combines first, and is open if it leaves within ``horizon`` days after today.
    """
    latest = departures.groupBy("legID").agg(F.max_by(F.struct("flightDay", *TRIP_FEATURES), "capturedAt").alias("last")).select("legID", "last.*")
    still_open = latest.filter(F.datediff("flightDay", today).between(1, horizon))
    days = still_open.withColumn("bookingDay", F.explode(F.sequence(today, F.date_sub("flightDay", 1))))
    return days.withColumn("daysBefore", F.datediff("flightDay", "bookingDay"))


def forecast_fares(spark: SparkSession, table: ModelTable) -> DataFrame:
    """legID, bookingDay, daysBefore and the expected fare on that day.

    A default forest learns from all observations how fares move with the days left before
    the flight. Today is the last day on which anything was observed; without observations
    there is nothing to forecast.
    """
    departures = priced_departures(spark, table)
    last = departures.agg(F.max("capturedDay")).first()[0]
    if last is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    observed = departures.withColumn("daysBefore", F.datediff("flightDay", "capturedDay"))
    model = training.forest().fit(spread(_vectors(observed, table.labels)))
    scored = model.transform(_vectors(booking_days(departures, F.lit(last)), table.labels))
    return scored.select("legID", "bookingDay", "daysBefore", F.col("prediction").alias("forecast"))


def fare_forecast_build(spark: SparkSession, folder: str) -> DataFrame:
    """The written forecast table: when each flight that is still to depart is best booked."""
    return workspace.stored(spark, forecast_fares(spark, model_table_for(spark, folder)), "fare-forecast")
