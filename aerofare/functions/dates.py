"""The lenient calendar-date rule for date texts.

A text is a valid date when it is a 4-digit year, a 1-2 digit month and a 1-2 digit
day joined by hyphens, names a real calendar day, and is optionally followed by
``T`` or a space and anything at all (``2026-4-7``, ``2026-04-17T23:10:00``).
Everything else (``04/17/2026``, ``17.04.2026``, the empty text) is malformed,
and a valid shape naming no real day (``2026-02-29``, ``2026-06-31``) is
impossible. Nothing is trimmed or case-folded before judging.

The rule is a regular expression plus ``try_to_date``, so it never raises and
does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?\z"
"""Shape of a date text; groups are year, month and day."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_date_shape(text: Column | str) -> Column:
    return _col(text).rlike(DATE_SHAPE)


def lenient_date(text: Column | str) -> Column:
    """The date a text names under the lenient rule, or null.

    One regular expression checks the shape; the year-month-day part is then the
    text before the first ``T`` or space, parsed strictly (so 2026-02-29 is null).
    """
    t = _col(text)
    ymd = F.substring_index(F.substring_index(t, "T", 1), " ", 1)
    return F.when(has_date_shape(t), F.try_to_date(ymd, "yyyy-M-d"))


def date_text_problem(text: Column | str) -> Column:
    """``'null'``, ``'malformed'``, ``'impossible'``, or null for a valid date text."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(~has_date_shape(t), F.lit("malformed"))
        .when(lenient_date(t).isNull(), F.lit("impossible"))
    )


def calendar_columns(flight: Column | str = "flightDay", search: Column | str = "searchDay") -> dict[str, Column]:
    """Day of year, month and year of the flight day and day of year of the search day.

    The arguments are parsed dates (see ``with_parsed_dates``); invalid or null texts
    give nulls, which the model preparation fills with zero later.
    """
    flight, search = _col(flight), _col(search)
    return {
        "flightDayOfYear": F.dayofyear(flight),
        "flightMonth": F.month(flight),
        "flightYear": F.year(flight),
        "SearchDayoftheYear": F.dayofyear(search),
    }


PARSED_DATES = {"flightDay": "flightDate", "searchDay": "searchDate"}


def with_parsed_dates(df):
    """Add ``flightDay`` and ``searchDay``, each date text parsed once per row.

    Keeping the parsed dates in their own projection stops the optimizer from
    inlining the regular expression into each calendar column that reads them.
    """
    return df.withColumns({day: lenient_date(text) for day, text in PARSED_DATES.items()})


def utc_date(ts: str) -> Column:
    """The UTC day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str) -> Column:
    """The UTC month of a timestamp as ``yyyy-MM``, whatever the session time zone."""
    return F.date_format(utc_date(ts), "yyyy-MM")
