"""Which inputs of the fare models, and whether the fare itself, changed from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofare import workspace
from aerofare.columns import CATEGORY_SLOT, FEATURES, LABEL
from aerofare.functions.dates import utc_month
from aerofare.operators.drift import category_drift, month_sizes, number_drift
from aerofare.plans.model_table import MODEL_ROWS_CTE, model_table_for

CATEGORY = "destinationAirport"
#: Reported features in the order that settles ties.
REPORTED = tuple(CATEGORY if i == CATEGORY_SLOT else name for i, name in enumerate(FEATURES)) + (LABEL,)


def drift_report(rows: DataFrame) -> DataFrame:
    """One row per month and feature, compared with the latest earlier month that has rows.

    ``rows`` are model rows; ``rank`` orders the features of a month, most changed first.
    """
    numbers = [name for name in REPORTED if name not in (CATEGORY, LABEL)]
    columns = [F.col("features")[FEATURES.index(name)].alias(name) for name in numbers]
    rows = rows.select(utc_month("capturedAt").alias("month"), *columns, CATEGORY, LABEL)
    sizes = month_sizes(rows)
    found = number_drift(rows, [*numbers, LABEL], sizes).unionByName(category_drift(rows, CATEGORY, sizes))
    place = F.array_position(F.array(*[F.lit(name) for name in REPORTED]), F.col("feature"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("drift").desc(), place))
    return found.join(F.broadcast(sizes), "month").select("month", "feature", "previous", "n_previous", "n", "mean_previous", "mean", "drift", rank.alias("rank"))


def fare_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly drift of the ten model inputs and of the fare, written once."""
    return workspace.stored(spark, drift_report(model_table_for(spark, folder).rows(spark)), "fare-drift")


FARE_DRIFT_SQL = "WITH " + MODEL_ROWS_CTE + """
, monthly AS (
  SELECT strftime(capturedAt AT TIME ZONE 'UTC', '%Y-%m') AS month, * EXCLUDE (features) FROM model_rows
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS previous, n, lag(n) OVER (ORDER BY month) AS n_previous
  FROM (SELECT month, count(*) AS n FROM monthly GROUP BY month)
), numbers AS (
  UNPIVOT (SELECT month, CAST(flightDayOfYear AS DOUBLE) AS flightDayOfYear, CAST(elapsedDays AS DOUBLE) AS elapsedDays,
    CAST(isBasicEconomy AS DOUBLE) AS isBasicEconomy, CAST(isRefundable AS DOUBLE) AS isRefundable, CAST(isNonStop AS DOUBLE) AS isNonStop,
    CAST(seatsRemaining AS DOUBLE) AS seatsRemaining, CAST(totalTravelDistance AS DOUBLE) AS totalTravelDistance,
    travelDurationMin, baseFare, totalFare FROM monthly)
  ON COLUMNS(* EXCLUDE (month)) INTO NAME feature VALUE value
), paired AS (
  SELECT m.month, v.feature, v.value, 1.0 / m.n AS now, 0.0 AS before FROM months m JOIN numbers v ON v.month = m.month
  UNION ALL
  SELECT m.month, v.feature, v.value, 0.0, 1.0 / m.n_previous FROM months m JOIN numbers v ON v.month = m.previous
), shares AS (
  SELECT month, feature, value, sum(now) - sum(before) AS apart FROM paired GROUP BY ALL
), drifts AS (
  SELECT month, feature, max(abs(up_to)) AS drift
  FROM (SELECT month, feature, sum(apart) OVER (PARTITION BY month, feature ORDER BY value) AS up_to FROM shares) GROUP BY ALL
), codes AS (
  SELECT m.month, v.destinationAirport, 1.0 / m.n AS apart FROM months m JOIN monthly v ON v.month = m.month
  UNION ALL
  SELECT m.month, v.destinationAirport, -1.0 / m.n_previous FROM months m JOIN monthly v ON v.month = m.previous
), places AS (
  SELECT month, 'destinationAirport' AS feature, sum(abs(apart)) / 2 AS drift
  FROM (SELECT month, destinationAirport, sum(apart) AS apart FROM codes GROUP BY ALL) GROUP BY month
), means AS (SELECT month, feature, avg(value) AS mean FROM numbers GROUP BY ALL)
SELECT m.month, d.feature, m.previous, m.n_previous, m.n, b.mean AS mean_previous, a.mean, d.drift,
  CAST(row_number() OVER (PARTITION BY m.month ORDER BY round(d.drift, 12) DESC, list_position(['flightDayOfYear', 'elapsedDays', 'isBasicEconomy',
    'isRefundable', 'isNonStop', 'destinationAirport', 'seatsRemaining', 'totalTravelDistance', 'travelDurationMin', 'baseFare', 'totalFare'], d.feature)) AS INTEGER) AS rank
FROM months m JOIN (SELECT * FROM drifts UNION ALL SELECT * FROM places) d ON d.month = m.month
LEFT JOIN means a ON a.month = m.month AND a.feature = d.feature
LEFT JOIN means b ON b.month = m.previous AND b.feature = d.feature
WHERE m.previous IS NOT NULL
"""
