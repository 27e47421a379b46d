"""Streaming landing of raw lines into bronze.

The file sink commits each micro-batch through its own metadata log, and the
checkpoint records which source offsets were committed, so a restart resumes
where the last committed micro-batch ended: nothing is lost and nothing is
landed twice. Payloads are stored byte for byte before any validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.sources.bronze import BRONZE_PARTITIONS, LANDED_COLUMNS, landing_rows, read_landed


def stream_land_bronze(
    lines: DataFrame,
    bronze_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start landing a stream of raw lines into a partitioned Parquet bronze folder."""
    writer = (
        landing_rows(lines)
        .select(*LANDED_COLUMNS)
        .writeStream.format("parquet")
        .option("path", bronze_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*BRONZE_PARTITIONS)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def line_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def landed(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Committed bronze rows (the sink's log hides files of unfinished micro-batches)."""
    return read_landed(spark, bronze_root)
