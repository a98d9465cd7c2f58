"""Itinerary tables beside the model table: segments, repaired trip facts, price history, prices known at search time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofare import workspace
from aerofare.concurrent import run_together
from aerofare.operators.history import fare_events, fare_spells, known_at_search
from aerofare.operators.repair import repaired_itineraries
from aerofare.operators.segments import latest_itineraries, unfold_segments, uneven_itineraries
from aerofare.sources.tables import fare_updates
from aerofare.sources.tables import itineraries as read_itineraries


def write_segments(spark: SparkSession, itineraries: DataFrame, folder: str) -> None:
    """Write ``segments`` (one row per flight segment) and ``uneven`` (the quarantine) under ``folder``."""
    latest = workspace.stored(spark, latest_itineraries(itineraries), "latest-itineraries")
    run_together(
        spark,
        lambda: unfold_segments(latest).write.parquet(f"{folder}/segments"),
        lambda: uneven_itineraries(latest).write.parquet(f"{folder}/uneven"),
    )


def flight_segments_build(spark: SparkSession, folder: str) -> DataFrame:
    """The segment table of the ``itineraries`` table; its quarantine is written beside it."""
    target = workspace.new_folder(spark, "flight-segments")
    write_segments(spark, read_itineraries(spark, folder), target)
    return spark.read.parquet(f"{target}/segments")


def fare_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every itinerary's spells of unchanged fare, from searches and the update feed."""
    events = fare_events(read_itineraries(spark, folder), fare_updates(spark, folder))
    return workspace.stored(spark, fare_spells(events), "fare-history")


def fare_known_at_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each fare search with the latest feed price that had arrived by then."""
    return known_at_search(read_itineraries(spark, folder), fare_updates(spark, folder))


def itinerary_repair_build(spark: SparkSession, folder: str) -> DataFrame:
    """The trip facts of every itinerary row, recovered from its segments and written as a table."""
    return workspace.stored(spark, repaired_itineraries(read_itineraries(spark, folder)), "repaired-itineraries")


# Reference SQL (DuckDB). Views: itineraries, fare_updates.
FLIGHT_SEGMENTS_SQL = """
WITH latest AS (
  SELECT * FROM itineraries QUALIFY row_number() OVER (PARTITION BY legID ORDER BY capturedAt DESC) = 1
), cut AS (
  SELECT legID,
    string_split(segmentsDepartureTimeEpochSeconds, '||') AS a, string_split(segmentsDepartureTimeRaw, '||') AS b,
    string_split(segmentsArrivalTimeEpochSeconds, '||') AS c, string_split(segmentsArrivalTimeRaw, '||') AS d,
    string_split(segmentsDepartureAirportCode, '||') AS e, string_split(segmentsArrivalAirportCode, '||') AS f,
    string_split(segmentsAirlineCode, '||') AS g, string_split(segmentsAirlineName, '||') AS h,
    string_split(segmentsEquipmentDescription, '||') AS i, string_split(segmentsDurationInSeconds, '||') AS j,
    string_split(segmentsDistance, '||') AS k, string_split(segmentsCabinCode, '||') AS l
  FROM latest
), counted AS (
  SELECT *, [len(a), len(b), len(c), len(d), len(e), len(f), len(g), len(h), len(i), len(j), len(k), len(l)] AS sizes FROM cut
), placed AS (
  SELECT *, unnest(generate_series(1, len(a))) AS n FROM counted WHERE list_min(sizes) = list_max(sizes)
), texts AS (
  SELECT legID, CAST(n AS INTEGER) AS segment, CAST(len(a) AS INTEGER) AS segments,
    CASE WHEN regexp_full_match(a[n], '[0-9]{1,10}') THEN CAST(a[n] AS BIGINT) END AS departure, b[n] AS departureTimeRaw,
    CASE WHEN regexp_full_match(c[n], '[0-9]{1,10}') THEN CAST(c[n] AS BIGINT) END AS arrival, d[n] AS arrivalTimeRaw,
    e[n] AS departureAirportCode, f[n] AS arrivalAirportCode, g[n] AS airlineCode, h[n] AS airlineName, i[n] AS equipmentDescription,
    CASE WHEN regexp_full_match(j[n], '[0-9]{1,10}') THEN CAST(j[n] AS BIGINT) END AS durationInSeconds,
    CASE WHEN regexp_full_match(k[n], '[0-9]{1,10}') THEN CAST(k[n] AS BIGINT) END AS distance, l[n] AS cabinCode
  FROM placed
)
SELECT legID, segment, segments, make_timestamp(departure * 1000000) AS departureTime, departureTimeRaw,
  make_timestamp(arrival * 1000000) AS arrivalTime, arrivalTimeRaw, departureAirportCode, arrivalAirportCode,
  airlineCode, airlineName, equipmentDescription, durationInSeconds, distance, cabinCode
FROM texts
"""

FARE_HISTORY_SQL = """
WITH observed AS (
  SELECT legID, capturedAt, totalFare AS fare, 0 AS told, 0 AS id FROM itineraries WHERE totalFare IS NOT NULL AND NOT isnan(totalFare)
  UNION ALL
  SELECT legID, capturedAt, CASE WHEN op = 'U' THEN totalFare END, 1, updateId FROM fare_updates
  WHERE op = 'D' OR (op = 'U' AND totalFare IS NOT NULL AND NOT isnan(totalFare))
), events AS (
  SELECT legID, capturedAt, fare FROM observed
  QUALIFY row_number() OVER (PARTITION BY legID, capturedAt ORDER BY told DESC, id DESC) = 1
), marked AS (
  SELECT *, CASE WHEN lag(capturedAt) OVER w IS NOT NULL AND fare IS NOT DISTINCT FROM lag(fare) OVER w THEN 0 ELSE 1 END AS new
  FROM events WINDOW w AS (PARTITION BY legID ORDER BY capturedAt)
), runs AS (
  SELECT legID, run, min(capturedAt) AS since, max(fare) AS fare, count(*) AS n
  FROM (SELECT *, sum(new) OVER (PARTITION BY legID ORDER BY capturedAt) AS run FROM marked) GROUP BY legID, run
), ended AS (
  SELECT *, lead(since) OVER (PARTITION BY legID ORDER BY run) AS until FROM runs
)
SELECT legID, since AS validFrom, until AS validTo, fare AS totalFare, n AS observations,
  fare - lag(fare) OVER (PARTITION BY legID ORDER BY run) AS change
FROM ended WHERE fare IS NOT NULL
"""

KNOWN_AT_SEARCH_SQL = """
WITH searches AS (SELECT DISTINCT legID, capturedAt FROM itineraries),
messages AS (SELECT DISTINCT * FROM fare_updates WHERE op IN ('U', 'D'))
SELECT s.legID, s.capturedAt, m.updateId, m.op, m.capturedAt AS knownAt, m.totalFare AS knownFare, m.seatsRemaining AS knownSeats
FROM searches s LEFT JOIN messages m ON m.legID = s.legID AND m.receivedAt <= s.capturedAt
QUALIFY row_number() OVER (PARTITION BY s.legID, s.capturedAt ORDER BY m.capturedAt DESC, m.updateId DESC) = 1
"""

REPAIRED_ITINERARIES_SQL = r"""
WITH rows AS (
  SELECT * FROM itineraries QUALIFY row_number() OVER (PARTITION BY legID, capturedAt ORDER BY legID) = 1
), cut AS (
  SELECT *, substr(segmentsDepartureTimeRaw, 1, 10) AS first_text, substr(string_split(segmentsArrivalTimeRaw, '||')[-1], 1, 10) AS last_text,
    string_split(segmentsDepartureTimeEpochSeconds, '||')[1] AS departure, string_split(segmentsArrivalTimeEpochSeconds, '||')[-1] AS arrival,
    string_split(segmentsDistance, '||') AS miles
  FROM rows
), found AS (
  SELECT *,
    CASE WHEN regexp_full_match(first_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(first_text, '%Y-%m-%d') AS DATE) END AS first_day,
    CASE WHEN regexp_full_match(last_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_text, '%Y-%m-%d') AS DATE) END AS last_day,
    CASE WHEN regexp_full_match(departure, '[0-9]{1,10}') AND regexp_full_match(arrival, '[0-9]{1,10}')
      THEN (CAST(arrival AS BIGINT) - CAST(departure AS BIGINT)) / 60.0 END AS minutes,
    CASE WHEN segmentsDepartureAirportCode <> '' THEN len(string_split(segmentsDepartureAirportCode, '||')) = 1 END AS direct,
    CASE WHEN len(list_filter(miles, lambda m: NOT regexp_full_match(m, '[0-9]{1,10}'))) = 0
      THEN CAST(list_sum(list_transform(miles, lambda m: TRY_CAST(m AS BIGINT))) AS BIGINT) END AS distance,
    CASE WHEN regexp_matches(flightDate, '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?\z')
      THEN CAST(try_strptime(regexp_extract(flightDate, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS old_day,
    CASE WHEN starts_with(travelDuration, 'P') THEN
      1440 * coalesce(TRY_CAST(regexp_extract(travelDuration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?', 1) AS DOUBLE), 0)
      + 60 * coalesce(TRY_CAST(regexp_extract(travelDuration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?', 2) AS DOUBLE), 0)
      + coalesce(TRY_CAST(regexp_extract(travelDuration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?', 3) AS DOUBLE), 0) END AS old_minutes
  FROM cut
), merged AS (
  SELECT *, coalesce(first_day, old_day) AS new_day, coalesce(minutes, old_minutes) AS new_minutes,
    coalesce(CAST(last_day - first_day AS INTEGER), elapsedDays) AS new_elapsed, coalesce(direct, isNonStop) AS new_direct,
    coalesce(distance, totalTravelDistance) AS new_distance
  FROM found
)
SELECT legID, capturedAt, new_day AS flightDate, CAST(new_minutes AS DOUBLE) AS travelDurationMin, new_elapsed AS elapsedDays,
  new_direct AS isNonStop, CAST(new_distance AS BIGINT) AS totalTravelDistance,
  list_filter([
    CASE WHEN new_day IS NOT NULL AND new_day IS DISTINCT FROM old_day THEN 'flightDate' END,
    CASE WHEN new_minutes IS NOT NULL AND new_minutes IS DISTINCT FROM old_minutes THEN 'travelDurationMin' END,
    CASE WHEN new_elapsed IS NOT NULL AND new_elapsed IS DISTINCT FROM elapsedDays THEN 'elapsedDays' END,
    CASE WHEN new_direct IS NOT NULL AND new_direct IS DISTINCT FROM isNonStop THEN 'isNonStop' END,
    CASE WHEN new_distance IS NOT NULL AND new_distance IS DISTINCT FROM totalTravelDistance THEN 'totalTravelDistance' END
  ], lambda x: x IS NOT NULL) AS repaired
FROM merged
"""
