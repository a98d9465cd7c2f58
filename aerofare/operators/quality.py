"""Data-quality reports over raw itinerary rows.

Each report filters or explodes first and deduplicates last, so only the few
flagged rows are shuffled, not the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from aerofare.columns import KEY, MODEL_INPUTS
from aerofare.functions.dates import date_text_problem
from aerofare.functions.duration import duration_problem


def duration_rejects(itineraries: DataFrame) -> DataFrame:
    """Rows whose travel duration is null or lacks a leading upper-case P, once each."""
    flagged = itineraries.select(*KEY, "travelDuration", duration_problem("travelDuration").alias("reason"))
    return flagged.filter(F.col("reason").isNotNull()).distinct()


def date_text_rejects(itineraries: DataFrame, columns: Sequence[str] = ("flightDate", "searchDate")) -> DataFrame:
    """One row per observation and date column whose text is null, malformed or impossible."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), date_text_problem(c).alias("reason")) for c in columns]
    )
    stacked = itineraries.select(*KEY, F.inline(entries))
    return stacked.filter(F.col("reason").isNotNull()).distinct()


def copies_report(itineraries: DataFrame) -> DataFrame:
    """Row values that occur more than once, with their number of copies.

    Rows equal on the key are whole copies, so counting per key counts copies of
    whole rows; the count is combined map-side.
    """
    counts = itineraries.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def null_report(itineraries: DataFrame, columns: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Per column: rows, nulls, NaNs (doubles only) and empty texts (texts only), in one pass."""
    types = {f.name: f.dataType for f in itineraries.schema.fields}
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        nan = F.count_if(F.isnan(col)) if isinstance(types[c], (DoubleType, FloatType)) else F.lit(0)
        empty = F.count_if(col == F.lit("")) if isinstance(types[c], StringType) else F.lit(0)
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), nan.cast("bigint").alias(f"nan{i}"), empty.cast("bigint").alias(f"e{i}")]
    wide = itineraries.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("null_rows"),
                F.col(f"nan{i}").alias("nan_rows"),
                F.col(f"e{i}").alias("empty_text_rows"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


def latest_price_per_search(itineraries: DataFrame) -> DataFrame:
    """The latest capture of each (legID, searchDate) and the number of distinct captures.

    Copies are dropped first (a hash aggregation); then one grouped aggregation takes
    each fare field at the greatest ``capturedAt``. Rows of one itinerary never tie
    on ``capturedAt``, so the fields come from one row; taking them one ``max_by``
    each keeps fixed-width buffers and a hash aggregation combined map-side, so a hot
    pair does not land whole in one task.
    """
    rows = itineraries.select("legID", "searchDate", "capturedAt", "baseFare", "totalFare", "seatsRemaining")
    rows = rows.distinct()
    at = F.col("capturedAt")
    return rows.groupBy("legID", "searchDate").agg(
        F.max(at).alias("capturedAt"),
        F.max_by("baseFare", at).alias("baseFare"),
        F.max_by("totalFare", at).alias("totalFare"),
        F.max_by("seatsRemaining", at).alias("seatsRemaining"),
        F.count(F.lit(1)).alias("captures"),
    )


AIRPORT_CODE_COLUMNS = ("startingAirport", "destinationAirport")
SEGMENT_AIRPORT_COLUMNS = ("segmentsDepartureAirportCode", "segmentsArrivalAirportCode")
SEGMENT_SEPARATOR = "||"


def _tagged(column: str):
    return lambda code: F.struct(F.lit(column).alias("column"), code.alias("code"))


def airport_codes(itineraries: DataFrame) -> DataFrame:
    """Every airport code an itinerary row names: (legID, capturedAt, column, code)."""
    entries = [F.array(F.struct(F.lit(c).alias("column"), F.col(c).alias("code"))) for c in AIRPORT_CODE_COLUMNS]
    for c in SEGMENT_AIRPORT_COLUMNS:
        entries.append(F.transform(F.split(F.col(c), r"\|\|", -1), _tagged(c)))
    return itineraries.select(*KEY, F.inline(F.flatten(F.array(*entries))))


def unknown_airport_rows(itineraries: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes that equal no ``airportCode`` exactly, once per (legID, capturedAt, column, code)."""
    known = airports.select(F.col("airportCode").alias("code")).distinct()
    unknown = airport_codes(itineraries).join(known, on="code", how="left_anti")
    return unknown.select(*KEY, "column", "code").distinct()
