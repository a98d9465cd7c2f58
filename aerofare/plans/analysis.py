"""Fare analysis over deduplicated itinerary observations with a known total fare.

Both jobs drop whole-row copies with a hash aggregation over the columns they read
and aggregate with map-side combine, so a hot route or lead time is combined in
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.functions.dates import lenient_date
from aerofare.operators.prepare import drop_copies
from aerofare.sources.tables import itineraries


def _labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("totalFare").isNotNull() & ~F.isnan("totalFare"))


def fare_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total and base fare by days between the search and the flight.

    Observations whose flight or search date text is not a valid date are left out.
    """
    rows = drop_copies(itineraries(spark, folder).select("legID", "capturedAt", "searchDate", "flightDate", "baseFare", "totalFare"))
    dated = _labelled(rows).withColumn("lead", F.datediff(lenient_date("flightDate"), lenient_date("searchDate")))
    base = F.when(~F.isnan("baseFare"), F.col("baseFare"))
    return (
        dated.filter(F.col("lead").isNotNull())
        .groupBy(F.col("lead").cast("int").alias("lead_days"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg("totalFare").alias("mean_total_fare"),
            F.avg(base).alias("mean_base_fare"),
        )
    )


def route_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Observations, distinct itineraries and the fare range of each origin-destination route.

    Distinct itineraries are counted in two aggregations (per route and itinerary,
    then per route) instead of a distinct count, so both stay hash aggregations.
    """
    rows = drop_copies(itineraries(spark, folder).select("legID", "capturedAt", "startingAirport", "destinationAirport", "totalFare"))
    route = ["startingAirport", "destinationAirport"]
    per_leg = _labelled(rows).groupBy(*route, "legID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("totalFare").alias("total"),
        F.min("totalFare").alias("lo"),
        F.max("totalFare").alias("hi"),
    )
    return per_leg.groupBy(*route).agg(
        F.sum("n").alias("observations"),
        F.count(F.lit(1)).alias("itineraries"),
        F.min("lo").alias("min_total_fare"),
        (F.sum("total") / F.sum("n")).alias("mean_total_fare"),
        F.max("hi").alias("max_total_fare"),
    )


# Reference SQL (DuckDB). Views: itineraries.
_DATE = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?\z"


def _date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_DATE}') THEN CAST(try_strptime(regexp_extract({col}, "
        f"'^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), '%Y-%m-%d') AS DATE) END"
    )


_LABELLED = """
labelled AS (
  SELECT * FROM (
    SELECT * FROM itineraries QUALIFY row_number() OVER (PARTITION BY legID, capturedAt ORDER BY legID) = 1
  ) WHERE totalFare IS NOT NULL AND NOT isnan(totalFare)
)"""

FARE_BY_LEAD_TIME_SQL = f"""
WITH {_LABELLED}, dated AS (
  SELECT *, CAST(date_diff('day', {_date_sql('searchDate')}, {_date_sql('flightDate')}) AS INTEGER) AS lead_days
  FROM labelled
)
SELECT lead_days, count(*) AS observations, avg(totalFare) AS mean_total_fare,
  avg(CASE WHEN NOT isnan(baseFare) THEN baseFare END) AS mean_base_fare
FROM dated WHERE lead_days IS NOT NULL GROUP BY lead_days
"""

ROUTE_FARE_SUMMARY_SQL = f"""
WITH {_LABELLED}
SELECT startingAirport, destinationAirport, count(*) AS observations, count(DISTINCT legID) AS itineraries,
  min(totalFare) AS min_total_fare, avg(totalFare) AS mean_total_fare, max(totalFare) AS max_total_fare
FROM labelled GROUP BY startingAirport, destinationAirport
"""
