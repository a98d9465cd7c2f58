"""Trip facts of an itinerary read back from its flight segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.columns import KEY
from aerofare.functions.dates import lenient_date
from aerofare.functions.duration import duration_minutes
from aerofare.operators.segments import pieces, whole_number

DAY_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_MINUTE = 60


def opening_day(text: Column) -> Column:
    """The real date in the first ten characters of a text, or null."""
    day = F.substring(text, 1, 10)
    return F.try_to_date(F.when(day.rlike(DAY_TEXT), day), "yyyy-MM-dd")


def facts_from_segments() -> dict[str, Column]:
    """Each trip fact as the packed segment texts give it; null where a piece it needs is unreadable."""
    first_day = opening_day(F.col("segmentsDepartureTimeRaw"))
    last_day = opening_day(F.element_at(pieces("segmentsArrivalTimeRaw"), -1))
    departure = whole_number(F.element_at(pieces("segmentsDepartureTimeEpochSeconds"), 1))
    arrival = whole_number(F.element_at(pieces("segmentsArrivalTimeEpochSeconds"), -1))
    # A sum with a null in it is null, so one unreadable distance leaves the whole unknown.
    distance = F.aggregate(F.transform(pieces("segmentsDistance"), whole_number), F.lit(0).cast("bigint"), lambda total, miles: total + miles)
    airports = F.col("segmentsDepartureAirportCode")
    return {
        "flightDate": first_day,
        "travelDurationMin": (arrival - departure).cast("double") / SECONDS_PER_MINUTE,
        "elapsedDays": F.datediff(last_day, first_day),
        "isNonStop": F.when(airports != "", ~airports.contains("||")),
        "totalTravelDistance": distance,
    }


def stored_facts() -> dict[str, Column]:
    """The same facts as the itinerary row itself states them."""
    return {
        "flightDate": lenient_date("flightDate"),
        "travelDurationMin": duration_minutes("travelDuration"),
        "elapsedDays": F.col("elapsedDays"),
        "isNonStop": F.col("isNonStop"),
        "totalTravelDistance": F.col("totalTravelDistance").cast("bigint"),
    }


def repaired_itineraries(itineraries: DataFrame) -> DataFrame:
    """One row per itinerary observation with its trip facts, and the names of those repaired.

    What the segments say goes before what the row states; where they cannot be read, the
    stated value stays. ``repaired`` lists the facts that are known now and differ from the
    stated value, a missing one included. Copies fall together after the narrow projection,
    so the packed texts are never shuffled.
    """
    stated, found = stored_facts(), facts_from_segments()
    rows = itineraries.select(*KEY, F.struct(*[c.alias(n) for n, c in stated.items()]).alias("stated"), F.struct(*[c.alias(n) for n, c in found.items()]).alias("found"))
    facts = {n: F.coalesce(F.col(f"found.{n}"), F.col(f"stated.{n}")) for n in stated}
    changed = [F.when(facts[n].isNotNull() & ~facts[n].eqNullSafe(F.col(f"stated.{n}")), F.lit(n)) for n in stated]
    return rows.select(*KEY, *[c.alias(n) for n, c in facts.items()], F.array_compact(F.array(*changed)).alias("repaired")).distinct()
