"""Row preparation: copies, rejects, calendar and duration features, zero fill, pruning.

Every step is a native projection or a hash aggregation with a map-side combine,
so a hot key (one destination, one origin, one itinerary holding a large share of
the rows) is collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.columns import FARES, FLAGS, INTEGER_NUMBERS, UNUSED_COLUMNS
from aerofare.functions.dates import PARSED_DATES, calendar_columns, with_parsed_dates
from aerofare.functions.duration import duration_minutes, duration_problem


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of whole-row copies.

    Rows equal on (legID, capturedAt) are whole copies, so this leaves one row per
    key. ``distinct`` runs as a hash aggregation keyed by the projected columns,
    combined map-side before the shuffle; deduplicating on the key alone would need
    ``first`` buffers over text and fall back to a sort-based aggregation.
    """
    return df.distinct()


def rejection_reason(required: Iterable[str] = ()) -> Column:
    """Why a row cannot enter the model table, or null when it can; ``required`` columns must not be null either."""
    problem = duration_problem("travelDuration")
    reason = F.when(problem.isNotNull(), F.concat(F.lit("travelDuration "), problem))
    for flag in (*FLAGS, *required):
        reason = reason.when(F.col(flag).isNull(), F.lit(f"{flag} null"))
    return reason


def with_calendar(df: DataFrame, fill: bool = False) -> DataFrame:
    cols = calendar_columns()
    if fill:
        cols = {name: F.coalesce(c, F.lit(0)) for name, c in cols.items()}
    return with_parsed_dates(df).withColumns(cols).drop(*PARSED_DATES)


def zero_if_missing(c: str, double: bool) -> Column:
    """Zero for a null, and for a double also for NaN."""
    col = F.col(c)
    if double:
        return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col)
    return F.coalesce(col, F.lit(0))


def fill_numbers(df: DataFrame, integers: Iterable[str] = INTEGER_NUMBERS, doubles: Iterable[str] = FARES) -> DataFrame:
    """Replace missing numbers with zero. Booleans, texts and dates keep their nulls.

    The fare label is filled too, so an unlabelled row gets a fare of 0.
    """
    cols = {c: zero_if_missing(c, double=False) for c in integers}
    cols.update({c: zero_if_missing(c, double=True) for c in doubles})
    return df.withColumns(cols)


def with_features(df: DataFrame) -> DataFrame:
    """Calendar and duration features, then the zero fill, for accepted rows."""
    df = with_calendar(df, fill=True)
    df = df.withColumn("travelDurationMin", F.coalesce(duration_minutes("travelDuration"), F.lit(0.0)))
    return fill_numbers(df)


def drop_unused(df: DataFrame, names: Iterable[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop columns by name, ignoring case; repeated or absent names are no error."""
    wanted = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])


PREPARED_COLUMNS = (
    "legID",
    "capturedAt",
    "searchDate",
    "destinationAirport",
    "flightDayOfYear",
    "flightMonth",
    "flightYear",
    "SearchDayoftheYear",
    "travelDurationMin",
    "elapsedDays",
    "isBasicEconomy",
    "isRefundable",
    "isNonStop",
    "seatsRemaining",
    "totalTravelDistance",
    "baseFare",
    "totalFare",
)
"""Columns of a prepared (feature-ready) itinerary row, before indexing and split."""


_RAW_INPUTS = (
    "legID",
    "capturedAt",
    "searchDate",
    "flightDate",
    "destinationAirport",
    "travelDuration",
    "elapsedDays",
    "isBasicEconomy",
    "isRefundable",
    "isNonStop",
    "seatsRemaining",
    "totalTravelDistance",
    "baseFare",
    "totalFare",
)


def accepted_rows(itineraries: DataFrame, keep_missing_flags: bool = False, required: Iterable[str] = (), carried: Iterable[str] = ()) -> DataFrame:
    """Prepared rows: copies dropped, rejects removed, features derived, numbers filled.

    Only the columns the models read are scanned and shuffled. Filtering before the
    deduplication is exact because copies share their rejection reason. With
    ``keep_missing_flags`` the rows also say whether the raw label and base fare
    were missing before the fill. Raw columns named in ``carried`` stay beside the features.
    """
    rows = itineraries.select(*_RAW_INPUTS, *carried).filter(rejection_reason(required).isNull())
    rows = drop_copies(rows)
    extra = list(carried)
    if keep_missing_flags:
        rows = rows.withColumns(
            {
                "labelMissing": F.col("totalFare").isNull() | F.isnan("totalFare"),
                "baseFareMissing": F.col("baseFare").isNull() | F.isnan("baseFare"),
            }
        )
        extra += ["labelMissing", "baseFareMissing"]
    return with_features(rows).select(*PREPARED_COLUMNS, *extra)


def rejected_rows(itineraries: DataFrame, required: Iterable[str] = ()) -> DataFrame:
    """Raw rows that cannot enter the model table, once each, with their reason.

    Only rejected rows are shuffled for the deduplication, with all their columns,
    so a quarantine keeps the whole evidence.
    """
    rows = itineraries.withColumn("reason", rejection_reason(required)).filter(F.col("reason").isNotNull())
    return drop_copies(rows)
