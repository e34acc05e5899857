"""The whole taxi feed: raw files to trip messages, trip messages to running counts.

Two streams share nothing but the topic. The first checks the lines of new
files and appends accepted ones to the topic; the second reads the topic from
its beginning and publishes changed counts. Either may stop at any time and
goes on from its own checkpoint.

Without a broker the topic is a folder. The file sink lists the files of each
finished batch in a log, and the stream that reads the folder follows that log,
so it never sees messages of a batch that was cut off and written again. A
message is known by its segment (the file) and its position there, which
never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.trips import stream_raw_lines
from quarry.streaming.ingest import start_trip_ingest
from quarry.streaming.payments import (
    COUNTED_FIELDS,
    daily_payment_counts,
    latest_counts,
    payment_dimension,
    read_changelog,
    start_changelog,
)
from quarry.streaming.sinks import run_to_end
from quarry.streaming.topics import decode_trips


def read_folder_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic kept as a folder, from its first one on: ``segment``, ``position``, ``value``."""
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(
        F.col("_metadata.file_name").alias("segment"), F.col("_metadata.row_index").alias("position"), "value"
    )


def start_publishing(spark: SparkSession, files: str, base: str, trigger: str | None = "10 seconds", **options) -> StreamingQuery:
    """Append the accepted lines of new files to the topic under ``base``."""
    lines = stream_raw_lines(spark, files, **options)
    return start_trip_ingest(lines, f"{base}/taxi-checkpoint", sink_path=f"{base}/taxi", trigger=trigger)


def start_counting(spark: SparkSession, base: str, trigger: str | None = "10 seconds", **options) -> StreamingQuery:
    """Publish changed counts of the topic under ``base`` to its report topic.

    The topic must exist: start publishing first.
    """
    messages = read_folder_topic(spark, f"{base}/taxi", **options)
    trips = messages.select(decode_trips(F.col("value"), COUNTED_FIELDS).alias("__trip")).select("__trip.*")
    counts = daily_payment_counts(trips, payment_dimension(spark))
    return start_changelog(counts, f"{base}/report-checkpoint", sink_path=f"{base}/report", trigger=trigger)


def run_taxi_feed(spark: SparkSession, files: str, base: str) -> DataFrame:
    """Take in all files that have arrived and return the counts (name, cnt, dt) so far.

    Run again after more files arrive, or after a failure: nothing is lost or
    counted twice.
    """
    run_to_end(start_publishing(spark, files, base, "available-now"))
    run_to_end(start_counting(spark, base, "available-now"))
    return latest_counts(read_changelog(spark, f"{base}/report"))
