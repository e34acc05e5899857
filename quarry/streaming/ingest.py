"""Continuous trip ingest: new files of raw trip lines become trip messages.

Newly arriving lines, from raw text files or from a table that keeps their
line numbers, are checked with the batch ingest rule, and accepted lines are published as keyless
JSON messages. The file sink commits each batch in its metadata log, so after
any number of stops and restarts every accepted line appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.trips import TRIP_INGEST_SQL, line_origin, trip_message_value, typed_accepted_lines
from quarry.sources import read_table_stream
from quarry.streaming.sinks import run_to_end, with_trigger


def accepted_messages(lines: DataFrame) -> DataFrame:
    """``(file_name, line_number if known, value)`` for each accepted line."""
    return typed_accepted_lines(lines).select(
        *line_origin(lines), trip_message_value().alias("value")
    )


def start_trip_ingest(
    lines: DataFrame,
    checkpoint: str,
    sink_path: str | None = None,
    servers: str | None = None,
    topic: str = "taxi",
    trigger: str | None = "10 seconds",
) -> StreamingQuery:
    """Publish accepted lines to the broker topic, or to a Parquet folder."""
    messages = accepted_messages(lines)
    if servers:
        writer = (
            messages.select(F.col("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
        )
    else:
        writer = messages.writeStream.format("parquet").option("path", sink_path)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def trip_ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed trip lines through ingest and read the messages back."""
    from quarry.session import work_dir

    base = work_dir(spark, "trip-ingest")
    lines = read_table_stream(spark, root, "trip_csv_lines")
    run_to_end(
        start_trip_ingest(
            lines, f"{base}/checkpoint", sink_path=f"{base}/messages", trigger="available-now"
        )
    )
    return spark.read.parquet(f"{base}/messages")


# DuckDB SQL stating the final result: batch ingest's messages.
TRIP_INGEST_STREAM_SQL = f"SELECT file_name, line_number, value FROM ({TRIP_INGEST_SQL})"
