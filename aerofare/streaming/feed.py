"""The latest live price per itinerary and search day, kept from the fare feed read as a stream.

Redelivered messages are dropped by Spark's streaming deduplication on
``updateId`` (state checkpointed with the query, so a restart never counts a
message twice). A streaming aggregation keeps, per pair, the winning message by
capture time, then ``updateId``, and the number of messages. Late messages take
part like any other: no watermark discards them, so the state keeps every pair.

In update mode each micro-batch emits the new aggregate of the pairs it touched;
those rows are written to a folder per batch id (replaced if the batch re-runs).
The result table keeps, per pair, the row of its latest batch.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerofare.columns import PAIR
from aerofare.streaming.sinks import AVAILABLE_NOW, BATCH_BYTES

WINNER_FIELDS = ("updateId", "op", "baseFare", "totalFare", "seatsRemaining", "capturedAt")
RESULT_COLUMNS = ("legID", "searchDate", "updateId", "baseFare", "totalFare", "seatsRemaining", "capturedAt", "messages")


@dataclass(frozen=True)
class LatestFares:
    folder: str

    @property
    def changes_path(self) -> str:
        return f"{self.folder}/changes"

    @property
    def result_path(self) -> str:
        return f"{self.folder}/latest"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"


def latest_per_pair(messages: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Winner and message count per pair, for a batch or a streaming DataFrame of messages.

    By default every ``updateId`` ever seen is remembered, which is exact. A stream
    may pass ``redelivery_window`` (for example ``"7 days"``) to keep only that much
    arrival time in the deduplication state; a redelivery arriving later than that
    would then be counted again.
    """
    live = messages.filter(F.col("op").isNotNull())
    if redelivery_window is None:
        live = live.dropDuplicates(["updateId"])
    else:
        live = live.withWatermark("receivedAt", redelivery_window).dropDuplicatesWithinWatermark(["updateId"])
    winner = F.max_by(F.struct(*WINNER_FIELDS), F.struct("capturedAt", "updateId"))
    return live.groupBy(*PAIR).agg(winner.alias("w"), F.count(F.lit(1)).alias("messages"))


def start_latest_fares(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: LatestFares,
    bytes_per_trigger: int = BATCH_BYTES,
    trigger: dict | None = None,
    redelivery_window: str | None = None,
) -> StreamingQuery:
    source = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.changes_path}/batch={batch_id}")

    return (
        latest_per_pair(source, redelivery_window)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", target.checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def publish_latest(spark: SparkSession, target: LatestFares) -> DataFrame:
    """Write a new version of the result: each pair's row from its latest batch, if its winner is a U.

    Every call writes a folder of its own, so readers of an earlier version are not disturbed.
    """
    changes = spark.read.parquet(target.changes_path)
    last = changes.groupBy(*PAIR).agg(F.max_by(F.struct("w", "messages"), F.col("batch")).alias("r"))
    rows = last.select(*PAIR, "r.w.*", "r.messages").filter(F.col("op") == "U").select(*RESULT_COLUMNS)
    path = f"{target.result_path}/version-{time.time_ns()}"
    rows.write.parquet(path)
    return spark.read.parquet(path)
