"""Flight segments: the twelve packed texts of an itinerary unfolded in step.

Each ``segments...`` column holds one piece per flight segment, joined by ``||``. The
pieces at one position describe one segment, so the texts of an itinerary can only be
read together when all of them have the same number of pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.columns import SEGMENT_COLUMNS

SEPARATOR = r"\|\|"
#: Whole numbers that a piece may hold: 1 to 10 ASCII digits.
NUMBER = r"\A[0-9]{1,10}\z"


def piece_name(column: str) -> str:
    """``segmentsCabinCode`` becomes ``cabinCode``."""
    name = column.removeprefix("segments")
    return name[0].lower() + name[1:]


def pieces(column: str) -> Column:
    """The pieces of a packed text; empty ones count, and an empty text is one empty piece."""
    return F.split(F.col(column), SEPARATOR, -1)


def whole_number(piece: Column) -> Column:
    """The number a piece holds, or null where it is no plain number (``None``, empty)."""
    return F.when(piece.rlike(NUMBER), piece).cast("bigint")


def latest_itineraries(itineraries: DataFrame) -> DataFrame:
    """The segment texts of each itinerary as it was captured last.

    One aggregation, combined in each task first: an itinerary that was captured very
    often sends one row per task.
    """
    last = F.max_by(F.struct(*SEGMENT_COLUMNS), "capturedAt").alias("last")
    return itineraries.groupBy("legID").agg(last).select("legID", "last.*")


def piece_counts() -> Column:
    """The number of pieces of each packed text, 0 for a null."""
    return F.array(*[F.coalesce(F.when(F.col(c).isNotNull(), F.size(pieces(c))), F.lit(0)) for c in SEGMENT_COLUMNS])


def in_step() -> Column:
    """Whether the twelve texts have the same number of pieces, and any at all."""
    counts = piece_counts()
    return (F.array_min(counts) == F.array_max(counts)) & (F.array_min(counts) > 0)


def unfold_segments(latest: DataFrame) -> DataFrame:
    """One typed row per segment of the itineraries whose texts are in step."""
    together = F.arrays_zip(*[pieces(c).alias(piece_name(c)) for c in SEGMENT_COLUMNS])
    rows = latest.filter(in_step()).withColumn("together", together)
    rows = rows.select("legID", F.size("together").alias("segments"), F.posexplode("together").alias("at", "piece"))
    piece = F.col("piece").getField
    return rows.select(
        "legID",
        (F.col("at") + 1).alias("segment"),
        "segments",
        F.timestamp_seconds(whole_number(piece("departureTimeEpochSeconds"))).alias("departureTime"),
        piece("departureTimeRaw").alias("departureTimeRaw"),
        F.timestamp_seconds(whole_number(piece("arrivalTimeEpochSeconds"))).alias("arrivalTime"),
        piece("arrivalTimeRaw").alias("arrivalTimeRaw"),
        piece("departureAirportCode").alias("departureAirportCode"),
        piece("arrivalAirportCode").alias("arrivalAirportCode"),
        piece("airlineCode").alias("airlineCode"),
        piece("airlineName").alias("airlineName"),
        piece("equipmentDescription").alias("equipmentDescription"),
        whole_number(piece("durationInSeconds")).alias("durationInSeconds"),
        whole_number(piece("distance")).alias("distance"),
        piece("cabinCode").alias("cabinCode"),
    )


def uneven_itineraries(latest: DataFrame) -> DataFrame:
    """Itineraries whose texts cannot be read together, with the texts and their piece counts."""
    return latest.filter(~in_step()).withColumn("pieceCounts", piece_counts())
