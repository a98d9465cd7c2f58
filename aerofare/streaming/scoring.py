"""Score itinerary files as they land with a saved model chain.

The model is loaded once when the stream starts. Each micro-batch is prepared
with the model-table rules, keeps only observations the predictions table does
not hold yet (so a copy or a re-run batch is not scored twice), and appends one
prediction per observation, partitioned by capture day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerofare.columns import KEY, LABEL
from aerofare.operators.prepare import accepted_rows
from aerofare.streaming.sinks import AVAILABLE_NOW, BATCH_BYTES, append_new, read_table, with_capture_day


@dataclass(frozen=True)
class Predictions:
    folder: str

    @property
    def table_path(self) -> str:
        return f"{self.folder}/predictions"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"

    def rows(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.table_path, (*KEY, "prediction", LABEL))


def score_batch(spark: SparkSession, model: PipelineModel, raw: DataFrame, target: Predictions) -> None:
    prepared = accepted_rows(raw)
    scored = model.transform(prepared).select(*KEY, "prediction", LABEL)
    append_new(spark, with_capture_day(scored), target.table_path, "captureDay")


def start_scoring_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model_path: str,
    target: Predictions,
    bytes_per_trigger: int = BATCH_BYTES,
    trigger: dict | None = None,
) -> StreamingQuery:
    model = PipelineModel.load(model_path)
    source = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch.sparkSession, model, batch, target)

    return (
        source.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", target.checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
