"""Ingest export files as they land in a folder into a raw typed table and a bad-records table.

The file source takes whole files, each once: its offset log names the files of a
micro-batch before the batch runs. Each micro-batch writes its rows into a folder
named after its batch id, replacing that folder, so a batch re-run after a
restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerofare.sources.csv import DECLARED_TYPES, bad_records, parse_lines, typed_rows
from aerofare.streaming.sinks import AVAILABLE_NOW, BATCH_BYTES


@dataclass(frozen=True)
class RawTable:
    folder: str

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    @property
    def bad_records_path(self) -> str:
        return f"{self.folder}/bad_records"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table_path).select(*DECLARED_TYPES)

    def bad(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.bad_records_path).drop("batch")


def start_export_ingest(spark: SparkSession, landing: str, target: RawTable, bytes_per_trigger: int = BATCH_BYTES, trigger: dict | None = None) -> StreamingQuery:
    """Watch ``landing`` for export files and ingest every file that is there or arrives."""
    lines = spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger).text(landing)
    parsed = parse_lines(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            typed_rows(batch).write.mode("overwrite").parquet(f"{target.table_path}/batch={batch_id}")
            bad_records(batch).write.mode("overwrite").parquet(f"{target.bad_records_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (
        parsed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", target.checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
