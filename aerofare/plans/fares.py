"""Jobs on the fare-update feed: message checks, late arrivals, and the current-fares merge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerofare import workspace
from aerofare.operators import feed as fd
from aerofare.sources.tables import fare_updates, itineraries

ALLOWED_LATENESS_SECONDS = 3600


def feed_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with an unknown operation, or price updates without fares, once per updateId."""
    return fd.message_rejects(fare_updates(spark, folder))


def fare_update_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose itinerary id never appears among the itineraries."""
    return fd.orphan_messages(fare_updates(spark, folder), itineraries(spark, folder))


def fare_feed_late_messages(spark: SparkSession, folder: str, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Messages that arrived behind the feed's event-time watermark."""
    return fd.late_messages(fare_updates(spark, folder), lateness_seconds)


@dataclass(frozen=True)
class FareMerge:
    """A written merge: the state with tombstones, the published current fares and the summary."""

    folder: str

    @property
    def state_path(self) -> str:
        return f"{self.folder}/state"

    @property
    def current_path(self) -> str:
        return f"{self.folder}/current"

    @property
    def summary_path(self) -> str:
        return f"{self.folder}/summary"


def merge_fare_feed(spark: SparkSession, captures: DataFrame, feed: DataFrame, folder: str | None = None, summary: bool = True) -> FareMerge:
    """Merge captures and the feed in one aggregation and write state, current fares and (optionally) summary.

    The output folder is new for every run, so a stopped run leaves no partial
    table behind, and re-running it with the same inputs writes the same rows.
    """
    out = FareMerge(folder or workspace.new_folder(spark, "fare-merge"))
    state = fd.merge_events(fd.capture_events(captures).unionByName(fd.message_events(fd.distinct_messages(feed))))
    state.write.parquet(out.state_path)
    written = spark.read.parquet(out.state_path)
    fd.current_fares(written).write.parquet(out.current_path)
    if summary:
        values = fd.merge_summary_values(captures, feed, written)
        spark.createDataFrame([tuple(values[k] for k in SUMMARY_ORDER)], fd.SUMMARY_SCHEMA).write.parquet(out.summary_path)
    return out


SUMMARY_ORDER = ("messages", "redelivered", "bad_op", "updated", "inserted", "deleted", "withdrawn_new", "unchanged")


def apply_more_messages(spark: SparkSession, merge: FareMerge, feed: DataFrame, folder: str | None = None) -> FareMerge:
    """Apply further (or repeated) messages to a written state, writing a new state and table."""
    out = FareMerge(folder or workspace.new_folder(spark, "fare-merge"))
    state = fd.apply_feed(spark.read.parquet(merge.state_path), fd.distinct_messages(feed))
    state.write.parquet(out.state_path)
    fd.current_fares(spark.read.parquet(out.state_path)).write.parquet(out.current_path)
    return out


def fare_update_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current fares per itinerary and search day after applying the whole feed."""
    merge = merge_fare_feed(spark, itineraries(spark, folder), fare_updates(spark, folder), summary=False)
    return spark.read.parquet(merge.current_path)


def fare_merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What applying the feed did, as written next to the merged table."""
    merge = merge_fare_feed(spark, itineraries(spark, folder), fare_updates(spark, folder))
    return spark.read.parquet(merge.summary_path)


# Reference SQL (DuckDB). Views: itineraries, fare_updates.
_MESSAGES = """
messages AS (
  SELECT * FROM fare_updates
  QUALIFY row_number() OVER (PARTITION BY updateId ORDER BY receivedAt) = 1
)"""

FEED_MESSAGE_REJECTS_SQL = f"""
WITH {_MESSAGES}
SELECT updateId, legID, searchDate, op,
  CASE WHEN op IS NULL OR op NOT IN ('U', 'D') THEN 'bad op' ELSE 'missing fare' END AS reason
FROM messages
WHERE op IS NULL OR op NOT IN ('U', 'D') OR (op = 'U' AND (totalFare IS NULL OR baseFare IS NULL))
"""

FARE_UPDATE_ORPHANS_SQL = """
SELECT DISTINCT updateId, legID, searchDate FROM fare_updates
WHERE legID NOT IN (SELECT legID FROM itineraries WHERE legID IS NOT NULL)
"""

LATE_MESSAGES_SQL = f"""
WITH {_MESSAGES}, per_time AS (
  SELECT receivedAt, max(capturedAt) AS m FROM messages GROUP BY receivedAt
), seen AS (
  SELECT receivedAt, max(m) OVER (ORDER BY receivedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM per_time
)
SELECT updateId, legID, searchDate, capturedAt, receivedAt, before - INTERVAL 1 HOUR AS watermark
FROM messages JOIN seen USING (receivedAt)
WHERE capturedAt < before - INTERVAL 1 HOUR
"""

_EVENTS = f"""
{_MESSAGES}, events AS (
  SELECT legID, searchDate, capturedAt, false AS fromFeed, CAST(NULL AS BIGINT) AS updateId,
    CAST(NULL AS VARCHAR) AS op, baseFare, totalFare, seatsRemaining FROM itineraries
  UNION ALL
  SELECT legID, searchDate, capturedAt, true, updateId, op, baseFare, totalFare, seatsRemaining
  FROM messages WHERE op IN ('U', 'D')
), state AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY legID, searchDate
                             ORDER BY capturedAt DESC, fromFeed DESC, updateId DESC NULLS LAST) = 1
)"""

FARE_UPDATE_MERGE_SQL = f"""
WITH {_EVENTS}
SELECT legID, searchDate, baseFare, totalFare, seatsRemaining, capturedAt, updateId,
  CASE WHEN fromFeed THEN 'fare_updates' ELSE 'itineraries' END AS source
FROM state WHERE NOT fromFeed OR op <> 'D'
"""

FARE_MERGE_SUMMARY_SQL = f"""
WITH {_EVENTS}, named AS (
  SELECT DISTINCT legID, searchDate FROM messages WHERE op IN ('U', 'D')
), captured AS (
  SELECT DISTINCT legID, searchDate FROM itineraries
), outcome AS (
  SELECT s.*, c.legID IS NOT NULL AS has FROM named n JOIN state s USING (legID, searchDate)
  LEFT JOIN captured c USING (legID, searchDate)
)
SELECT
  (SELECT count(*) FROM messages) AS messages,
  (SELECT count(*) FROM fare_updates) - (SELECT count(*) FROM messages) AS redelivered,
  (SELECT count(*) FROM messages WHERE op IS NULL OR op NOT IN ('U', 'D')) AS bad_op,
  count(*) FILTER (WHERE fromFeed AND op = 'U' AND has) AS updated,
  count(*) FILTER (WHERE fromFeed AND op = 'U' AND NOT has) AS inserted,
  count(*) FILTER (WHERE fromFeed AND op = 'D' AND has) AS deleted,
  count(*) FILTER (WHERE fromFeed AND op = 'D' AND NOT has) AS withdrawn_new,
  count(*) FILTER (WHERE NOT fromFeed) AS unchanged
FROM outcome
"""
