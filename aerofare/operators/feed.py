"""The fare-update feed: message checks, late arrivals and the last-writer-wins merge.

A pair (legID, searchDate) has events: its itinerary captures and its feed
messages. Its state is its latest event by ``capturedAt``; at equal times a message
beats a capture and a larger ``updateId`` a smaller one. A ``D`` message wins as a
tombstone, so the pair is absent but a later-applied older message cannot revive
it. Because the winner is a maximum over events, applying the feed in any order,
in parts, or twice gives the same state.

Every step is a hash aggregation with a map-side combine: a hot pair or a burst
of messages for one itinerary is combined in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.operators.scan import max_before

VALID_OPS = ("U", "D")
STATE_COLUMNS = ("legID", "searchDate", "capturedAt", "fromFeed", "updateId", "op", "baseFare", "totalFare", "seatsRemaining")


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``updateId``, at its earliest ``receivedAt``.

    Redeliveries are whole-row copies; grouping on every other column with the
    minimum arrival time keeps the hash aggregation on fixed-width buffers.
    """
    others = [c for c in feed.columns if c != "receivedAt"]
    return feed.groupBy(*others).agg(F.min("receivedAt").alias("receivedAt"))


def valid_op() -> Column:
    return F.col("op").isin(*VALID_OPS)


def message_rejects(feed: DataFrame) -> DataFrame:
    """Messages that cannot be applied as they stand: a bad op, or a price update without fares."""
    reason = (
        F.when(~F.coalesce(valid_op(), F.lit(False)), F.lit("bad op"))
        .when((F.col("op") == "U") & (F.col("totalFare").isNull() | F.col("baseFare").isNull()), F.lit("missing fare"))
    )
    rows = distinct_messages(feed).select("updateId", "legID", "searchDate", "op", reason.alias("reason"))
    return rows.filter(F.col("reason").isNotNull())


def orphan_messages(feed: DataFrame, itineraries: DataFrame) -> DataFrame:
    """Messages whose itinerary id appears nowhere among the itineraries."""
    known = itineraries.select("legID").distinct()
    orphans = feed.select("updateId", "legID", "searchDate").join(known, on="legID", how="left_anti")
    return orphans.distinct().select("updateId", "legID", "searchDate")


def late_messages(feed: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Messages captured before the feed's event-time watermark when they arrived.

    A message's watermark is the greatest ``capturedAt`` among messages received
    strictly earlier, minus the allowed lateness.
    """
    messages = distinct_messages(feed)
    seen = max_before(messages, "receivedAt", "capturedAt", "maxCapturedBefore")
    watermark = F.col("maxCapturedBefore") - F.make_dt_interval(secs=F.lit(lateness_seconds))
    flagged = messages.join(seen, on="receivedAt").withColumn("watermark", watermark)
    return flagged.filter(F.col("capturedAt") < F.col("watermark")).select(
        "updateId", "legID", "searchDate", "capturedAt", "receivedAt", "watermark"
    )


def capture_events(itineraries: DataFrame) -> DataFrame:
    """Itinerary captures as merge events (copies collapse in the later maximum)."""
    return itineraries.select(
        "legID",
        "searchDate",
        "capturedAt",
        F.lit(False).alias("fromFeed"),
        F.lit(None).cast("bigint").alias("updateId"),
        F.lit(None).cast("string").alias("op"),
        "baseFare",
        "totalFare",
        "seatsRemaining",
    )


def message_events(feed: DataFrame) -> DataFrame:
    """Applicable feed messages as merge events; unknown or null operations are ignored."""
    return feed.filter(valid_op()).select(
        "legID",
        "searchDate",
        "capturedAt",
        F.lit(True).alias("fromFeed"),
        "updateId",
        "op",
        "baseFare",
        "totalFare",
        "seatsRemaining",
    )


def event_order() -> Column:
    """One exact ordering key per event: capture time, then feed over capture, then updateId.

    Packed into a ``decimal(38,0)`` (microseconds times 10^21, plus the feed flag times
    10^20, plus the updateId shifted to be non-negative), which aggregation buffers
    hold in place, so the winner is picked by a hash aggregation. Capture times must
    lie before the year 5138 for the key to fit.
    """
    micros = F.unix_micros("capturedAt").cast(_KEY)
    feed_flag = F.col("fromFeed").cast("int").cast(_KEY)
    update = F.coalesce(F.col("updateId"), F.lit(0)).cast(_KEY) + _decimal(2**63)
    return micros * _decimal(10**21) + feed_flag * _decimal(10**20) + update


_KEY = "decimal(38,0)"


def _decimal(value: int) -> Column:
    return F.lit(str(value)).cast(_KEY)


def merge_events(events: DataFrame) -> DataFrame:
    """The winning event of each pair, tombstones included (the merge state).

    The key is unique per event within a pair (copies aside), so taking each field
    with its own ``max_by`` reads them all from the winning event.
    """
    keyed = events.withColumns({"_order": event_order(), "_delete": F.col("op") == F.lit("D")})
    fields = [c for c in STATE_COLUMNS if c not in ("legID", "searchDate", "op")] + ["_delete"]
    state = keyed.groupBy("legID", "searchDate").agg(*[F.max_by(c, "_order").alias(c) for c in fields])
    op = F.when(F.col("fromFeed"), F.when(F.col("_delete"), F.lit("D")).otherwise(F.lit("U")))
    return state.withColumn("op", op).select(*STATE_COLUMNS)


def apply_feed(state: DataFrame, feed: DataFrame) -> DataFrame:
    """A new merge state: the old state's winners merged with the feed's applicable messages."""
    return merge_events(state.select(*STATE_COLUMNS).unionByName(message_events(feed)))


def initial_state(itineraries: DataFrame) -> DataFrame:
    return merge_events(capture_events(itineraries))


def current_fares(state: DataFrame) -> DataFrame:
    """The published table: one row per live pair; withdrawn pairs are absent."""
    live = state.filter(~F.col("fromFeed") | (F.col("op") != "D"))
    return live.select(
        "legID",
        "searchDate",
        "baseFare",
        "totalFare",
        "seatsRemaining",
        "capturedAt",
        "updateId",
        F.when(F.col("fromFeed"), F.lit("fare_updates")).otherwise(F.lit("itineraries")).alias("source"),
    )


def merge_summary_values(itineraries: DataFrame, feed: DataFrame, state: DataFrame) -> dict[str, int]:
    """Messages, redeliveries, bad operations and the outcome for each pair the feed names.

    Three single-row aggregations; only their totals reach the driver.
    """
    rows = feed.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    dedup = distinct_messages(feed).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.coalesce(valid_op(), F.lit(False))).alias("bad_op"),
    ).first()
    named = feed.filter(valid_op()).select("legID", "searchDate").distinct()
    captured = itineraries.select("legID", "searchDate").distinct().withColumn("hasCapture", F.lit(True))
    pairs = named.join(state, on=["legID", "searchDate"]).join(captured, on=["legID", "searchDate"], how="left")
    has = F.coalesce(F.col("hasCapture"), F.lit(False))
    upd = F.col("fromFeed") & (F.col("op") == "U")
    dele = F.col("fromFeed") & (F.col("op") == "D")
    outcomes = pairs.agg(
        F.count_if(upd & has).alias("updated"),
        F.count_if(upd & ~has).alias("inserted"),
        F.count_if(dele & has).alias("deleted"),
        F.count_if(dele & ~has).alias("withdrawn_new"),
        F.count_if(~F.col("fromFeed")).alias("unchanged"),
    ).first()
    return {
        "messages": dedup["messages"],
        "redelivered": rows - dedup["messages"],
        "bad_op": dedup["bad_op"],
        **outcomes.asDict(),
    }


SUMMARY_SCHEMA = (
    "messages bigint, redelivered bigint, bad_op bigint, updated bigint, inserted bigint, "
    "deleted bigint, withdrawn_new bigint, unchanged bigint"
)
