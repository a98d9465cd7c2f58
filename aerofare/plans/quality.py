"""Jobs over raw itinerary rows: features of the raw text, rejects, copies and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofare import workspace
from aerofare.columns import INTEGER_NUMBERS, KEY
from aerofare.functions.dates import calendar_columns, with_parsed_dates
from aerofare.functions.duration import duration_minutes as minutes_of, has_leading_p
from aerofare.operators import quality
from aerofare.operators.prepare import drop_copies, drop_unused, fill_numbers
from aerofare.sources.tables import airports, itineraries


def _quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = workspace.new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Day of year, month and year of the flight date and day of year of the search date.

    One row per observation; a null or invalid date text gives nulls.
    """
    rows = drop_copies(itineraries(spark, folder).select(*KEY, "flightDate", "searchDate"))
    return with_parsed_dates(rows).select(*KEY, *[c.alias(n) for n, c in calendar_columns().items()])


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Total minutes of each distinct duration text that starts with P."""
    texts = itineraries(spark, folder).select("travelDuration").filter(has_leading_p("travelDuration"))
    return texts.distinct().select("travelDuration", minutes_of("travelDuration").alias("travelDurationMin"))


def duration_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose duration the lenient rule cannot read, written as a quarantine table."""
    return _quarantine(spark, quality.duration_rejects(itineraries(spark, folder)), "duration-rejects")


def date_text_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with a null, malformed or impossible date text, written as a quarantine table."""
    rejects = quality.date_text_rejects(itineraries(spark, folder))
    return _quarantine(spark, rejects, "date-rejects").select(*KEY, "column", "value", "reason")


def fill_numeric_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and NaN numbers replaced with zero; boolean nulls kept."""
    cols = (*KEY, *INTEGER_NUMBERS, "baseFare", "totalFare", "isBasicEconomy", "isRefundable", "isNonStop")
    rows = drop_copies(itineraries(spark, folder).select(*cols))
    return fill_numbers(rows).select(*cols)


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row without the identifier, the origin and the segment columns."""
    return drop_unused(itineraries(spark, folder))


def duplicate_itinerary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row values delivered more than once and their number of copies."""
    return quality.copies_report(itineraries(spark, folder))


def model_input_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaNs and empty texts in each raw column the fare models read."""
    return quality.null_report(itineraries(spark, folder))


def fare_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first rows of the raw table by legID, then capture time: a quick look at the input."""
    return itineraries(spark, folder).orderBy("legID", "capturedAt").limit(rows)


def latest_price_per_search(spark: SparkSession, folder: str) -> DataFrame:
    """The latest captured price of each itinerary per search day."""
    return quality.latest_price_per_search(itineraries(spark, folder))


def unknown_airport_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes unknown to the airports table, written as a quarantine table."""
    flagged = quality.unknown_airport_rows(itineraries(spark, folder), airports(spark, folder))
    return _quarantine(spark, flagged, "unknown-airports")


# Reference SQL (DuckDB). Views: itineraries, airports.
_DEDUPED = """
deduped AS (
  SELECT * FROM itineraries
  QUALIFY row_number() OVER (PARTITION BY legID, capturedAt ORDER BY legID) = 1
)"""

_DATE_SHAPE = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?\z"


def _lenient_date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_DATE_SHAPE}') THEN CAST(try_strptime("
        f"regexp_extract({col}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), '%Y-%m-%d') AS DATE) END"
    )


CALENDAR_FEATURES_SQL = f"""
WITH {_DEDUPED}
SELECT legID, capturedAt,
  CAST(dayofyear({_lenient_date_sql('flightDate')}) AS INTEGER) AS flightDayOfYear,
  CAST(month({_lenient_date_sql('flightDate')}) AS INTEGER) AS flightMonth,
  CAST(year({_lenient_date_sql('flightDate')}) AS INTEGER) AS flightYear,
  CAST(dayofyear({_lenient_date_sql('searchDate')}) AS INTEGER) AS SearchDayoftheYear
FROM deduped
"""

_DURATION = "'^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?'"

DURATION_MINUTES_SQL = f"""
SELECT travelDuration,
  1440 * coalesce(TRY_CAST(regexp_extract(travelDuration, {_DURATION}, 1) AS DOUBLE), 0)
  + 60 * coalesce(TRY_CAST(regexp_extract(travelDuration, {_DURATION}, 2) AS DOUBLE), 0)
  + coalesce(TRY_CAST(regexp_extract(travelDuration, {_DURATION}, 3) AS DOUBLE), 0) AS travelDurationMin
FROM (SELECT DISTINCT travelDuration FROM itineraries WHERE starts_with(travelDuration, 'P'))
"""

DURATION_REJECTS_SQL = f"""
WITH {_DEDUPED}
SELECT legID, capturedAt, travelDuration,
  CASE WHEN travelDuration IS NULL THEN 'null' ELSE 'no leading P' END AS reason
FROM deduped
WHERE travelDuration IS NULL OR NOT starts_with(travelDuration, 'P')
"""

DATE_TEXT_REJECTS_SQL = f"""
WITH {_DEDUPED}, stacked AS (
  SELECT legID, capturedAt, 'flightDate' AS "column", flightDate AS value FROM deduped
  UNION ALL
  SELECT legID, capturedAt, 'searchDate', searchDate FROM deduped
), judged AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN NOT regexp_matches(value, '{_DATE_SHAPE}') THEN 'malformed'
         WHEN {_lenient_date_sql('value')} IS NULL THEN 'impossible' END AS reason
  FROM stacked
)
SELECT legID, capturedAt, "column", value, reason FROM judged WHERE reason IS NOT NULL
"""

FILL_NUMERIC_NULLS_SQL = f"""
WITH {_DEDUPED}
SELECT legID, capturedAt,
  coalesce(elapsedDays, 0) AS elapsedDays,
  coalesce(seatsRemaining, 0) AS seatsRemaining,
  coalesce(totalTravelDistance, 0) AS totalTravelDistance,
  CASE WHEN baseFare IS NULL OR isnan(baseFare) THEN CAST(0 AS DOUBLE) ELSE baseFare END AS baseFare,
  CASE WHEN totalFare IS NULL OR isnan(totalFare) THEN CAST(0 AS DOUBLE) ELSE totalFare END AS totalFare,
  isBasicEconomy, isRefundable, isNonStop
FROM deduped
"""

DROP_UNUSED_COLUMNS_SQL = """
SELECT searchDate, flightDate, destinationAirport, travelDuration, elapsedDays, isBasicEconomy,
  isRefundable, isNonStop, baseFare, totalFare, seatsRemaining, totalTravelDistance, capturedAt
FROM itineraries
"""

ITINERARY_COPIES_SQL = """
SELECT legID, capturedAt, count(*) AS copies FROM itineraries
GROUP BY legID, capturedAt HAVING count(*) > 1
"""


def _null_report_sql() -> str:
    doubles = {"baseFare", "totalFare"}
    texts = {"searchDate", "flightDate", "destinationAirport", "travelDuration"}
    parts = []
    for c in (
        "searchDate", "flightDate", "destinationAirport", "travelDuration", "elapsedDays", "isBasicEconomy",
        "isRefundable", "isNonStop", "seatsRemaining", "totalTravelDistance", "baseFare", "totalFare",
    ):
        nan = f"count(*) FILTER (WHERE isnan({c}))" if c in doubles else "0"
        empty = f"count(*) FILTER (WHERE {c} = '')" if c in texts else "0"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
            f"CAST({nan} AS BIGINT) AS nan_rows, CAST({empty} AS BIGINT) AS empty_text_rows FROM itineraries"
        )
    return "\nUNION ALL\n".join(parts)


MODEL_INPUT_NULLS_SQL = _null_report_sql()

FARE_PREVIEW_SQL = """
SELECT * FROM itineraries ORDER BY legID, capturedAt LIMIT 20
"""

LATEST_PRICE_PER_SEARCH_SQL = f"""
WITH {_DEDUPED}
SELECT legID, searchDate, capturedAt, baseFare, totalFare, seatsRemaining,
  count(*) OVER (PARTITION BY legID, searchDate) AS captures
FROM deduped
QUALIFY row_number() OVER (PARTITION BY legID, searchDate ORDER BY capturedAt DESC) = 1
"""

UNKNOWN_AIRPORT_CODES_SQL = """
WITH codes AS (
  SELECT legID, capturedAt, 'startingAirport' AS "column", startingAirport AS code FROM itineraries
  UNION ALL
  SELECT legID, capturedAt, 'destinationAirport', destinationAirport FROM itineraries
  UNION ALL
  SELECT legID, capturedAt, 'segmentsDepartureAirportCode', unnest(string_split(segmentsDepartureAirportCode, '||')) FROM itineraries
  UNION ALL
  SELECT legID, capturedAt, 'segmentsArrivalAirportCode', unnest(string_split(segmentsArrivalAirportCode, '||')) FROM itineraries
)
SELECT DISTINCT legID, capturedAt, "column", code FROM codes
WHERE code IS NULL OR code NOT IN (SELECT airportCode FROM airports)
"""
