"""Price history of itineraries: from single observations to spells of unchanged fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofare.operators.slices import SLICE, across, in_slices, within

LEG = ("legID",)
#: Priority of an itinerary row among the observations of one moment: below every message id.
_ROW_RANK = "-9223372036854775809"


def fare_events(itineraries: DataFrame, updates: DataFrame) -> DataFrame:
    """(legID, capturedAt, fare): the one observation that counts at each moment; a withdrawal has a null fare.

    Messages go before itinerary rows and larger message ids before smaller ones.
    Observations without a usable fare and messages with an unknown operation are ignored,
    and repeats fall together.
    """
    usable = F.col("totalFare").isNotNull() & ~F.isnan("totalFare")
    seen = itineraries.filter(usable).select("legID", "capturedAt", F.col("totalFare").alias("fare"), F.lit(_ROW_RANK).cast("decimal(20,0)").alias("rank"))
    told = updates.filter((F.col("op") == "D") | ((F.col("op") == "U") & usable))
    told = told.select("legID", "capturedAt", F.when(F.col("op") == "U", F.col("totalFare")).alias("fare"), F.col("updateId").cast("decimal(20,0)").alias("rank"))
    return seen.union(told).groupBy("legID", "capturedAt").agg(F.max_by("fare", "rank").alias("fare"))


def fare_spells(events: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per spell: legID, validFrom, validTo, totalFare, observations, change.

    A spell is a run of neighbouring events with one fare. It ends where the next event
    has another fare or withdraws the offer, and ``change`` compares it with the last fare
    before it. Runs are first built within slices of (legID, capturedAt); a run that goes
    on in the next slice is joined there through one summary row per itinerary and slice,
    so an itinerary with any number of events is shared by many tasks.
    """
    events = in_slices(events, LEG, ("capturedAt",), "fare-events", slices)
    moment = within(LEG, ("capturedAt",))
    new = (F.row_number().over(moment) == 1) | ~F.col("fare").eqNullSafe(F.lag("fare").over(moment))
    runs = events.withColumn("new", new.cast("long")).withColumn("run", F.sum("new").over(moment))
    runs = runs.groupBy(*LEG, SLICE, "run").agg(F.min("capturedAt").alias("since"), F.max("fare").alias("fare"), F.count("*").alias("events"))

    order = within(LEG, ("run",))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "*",
        F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("at"),
        F.lead("since").over(order).alias("until"),
        F.last("fare", ignorenulls=True).over(earlier).alias("fare_before"),
    )

    priced = F.when(F.col("fare").isNotNull(), F.col("run"))
    parts = runs.groupBy(*LEG, SLICE).agg(
        F.min_by("fare", "run").alias("first_fare"),
        F.max_by("fare", "run").alias("last_fare"),
        F.max_by("fare", priced).alias("last_price"),
        F.min("since").alias("first_since"),
        F.min(F.when(F.col("run") == 2, F.col("since"))).alias("second_since"),
        F.min(F.when(F.col("run") == 1, F.col("events"))).alias("first_events"),
        F.sum("events").alias("part_events"),
    )
    order = across(LEG)
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    goes_on = (F.row_number().over(order) > 1) & F.col("first_fare").eqNullSafe(F.lag("last_fare").over(order))
    parts = parts.select("*", goes_on.alias("goes_on"), F.coalesce(F.sum("part_events").over(earlier), F.lit(0)).alias("part_at"))
    # The first event in a slice at which a run begins, by time and by number.
    begins = F.when(F.col("goes_on"), F.col("second_since")).otherwise(F.col("first_since"))
    begins_at = F.when(begins.isNotNull(), F.col("part_at") + F.when(F.col("goes_on"), F.col("first_events")).otherwise(0))
    parts = parts.withColumns({"begins": begins, "begins_at": begins_at}).select(
        *LEG,
        SLICE,
        "goes_on",
        "part_at",
        F.min("begins").over(later).alias("next_since"),
        F.coalesce(F.min("begins_at").over(later), F.sum("part_events").over(Window.partitionBy(*LEG))).alias("next_at"),
        F.last("last_price", ignorenulls=True).over(earlier).alias("price_before"),
    )

    spells = runs.join(parts, [*LEG, SLICE]).filter("fare is not null and not (goes_on and run = 1)")
    last = F.col("until").isNull()
    return spells.select(
        "legID",
        F.col("since").alias("validFrom"),
        F.coalesce("until", "next_since").alias("validTo"),
        F.col("fare").alias("totalFare"),
        F.when(last, F.col("next_at") - F.col("part_at") - F.col("at")).otherwise(F.col("events")).alias("observations"),
        (F.col("fare") - F.coalesce("fare_before", "price_before")).alias("change"),
    )


def known_at_search(itineraries: DataFrame, updates: DataFrame, slices: int | None = None) -> DataFrame:
    """For each search the feed message of its itinerary that was valid and had arrived by then.

    Searches and messages stand in one order of time (arrival for messages), where a
    running maximum over (capturedAt, updateId) carries the newest known price forward.
    Nothing is joined by range. A slice starts from the maximum of the slices before it.
    Redelivered messages repeat a maximum and change nothing.
    """
    message = F.struct(F.col("capturedAt").alias("knownAt"), "updateId", "op", F.col("totalFare").alias("knownFare"), F.col("seatsRemaining").alias("knownSeats"))
    told = updates.filter(F.col("op").isin("U", "D")).select("legID", F.col("receivedAt").alias("moment"), F.lit(0).alias("search"), message.alias("known"))
    searches = itineraries.select("legID", F.col("capturedAt").alias("moment")).distinct()
    searches = searches.select("legID", "moment", F.lit(1).alias("search"), F.lit(None).cast(told.schema["known"].dataType).alias("known"))

    order = ("moment", "search")
    rows = in_slices(told.union(searches), LEG, order, "searches-and-messages", slices)
    parts = rows.groupBy(*LEG, SLICE).agg(F.max("known").alias("newest"))
    parts = parts.select(*LEG, SLICE, F.max("newest").over(across(LEG).rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    rows = rows.withColumn("own", F.max("known").over(within(LEG, order).rowsBetween(Window.unboundedPreceding, 0)))
    known = rows.filter("search = 1").join(parts, [*LEG, SLICE]).withColumn("known", F.greatest("own", "before"))
    return known.select("legID", F.col("moment").alias("capturedAt"), "known.updateId", "known.op", "known.knownAt", "known.knownFare", "known.knownSeats")
