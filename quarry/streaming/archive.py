"""Archive of every decoded trip message, one JSON folder per micro-batch.

Reading the archive back gives each message exactly once: a retried batch
overwrites its own folder, and the checkpoint makes a restarted query resume
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources import read_table_stream
from quarry.streaming.sinks import batch_folder_writer, run_to_end, with_trigger
from quarry.streaming.topics import (
    DECODED_COLUMNS,
    TRIP_MESSAGE_DECODE_SQL,
    TRIP_MESSAGE_SCHEMA,
    decode_trip_messages,
)

ARCHIVE_SCHEMA = f"partition int, offset bigint, {TRIP_MESSAGE_SCHEMA}"


def start_archive(
    decoded: DataFrame, path: str, checkpoint: str, trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Append each micro-batch of decoded messages as JSON under ``path``."""
    writer = (
        decoded.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(path, fmt="json"))
    )
    return with_trigger(writer, trigger).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived messages with their decoded columns (absent fields NULL)."""
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("timeZone", "UTC")
        .json(path)
        .select(*DECODED_COLUMNS)
    )


def trip_stream_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Consume the landed topic as a stream into an archive and read it back."""
    from quarry.session import work_dir

    base = work_dir(spark, "trip-archive")
    decoded = decode_trip_messages(read_table_stream(spark, root, "trip_messages"))
    run_to_end(start_archive(decoded, f"{base}/archive", f"{base}/checkpoint", "available-now"))
    return read_archive(spark, f"{base}/archive")


# DuckDB SQL stating the final result: every message decoded once.
TRIP_STREAM_ARCHIVE_SQL = TRIP_MESSAGE_DECODE_SQL
