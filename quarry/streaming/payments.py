"""Running trip counts per payment type and pickup day, as a changelog topic.

The stream keeps one count per (payment type, pickup day) in the state
store, then labels each changed group from the payment dictionary (a
six-row inline table, broadcast) and emits it as ``{name, cnt, dt}``.
Counts are cumulative and there is no watermark: late messages always
count, whatever their delay, so state grows by one row per payment type and
day. Codes outside the dictionary, NULL codes and unreadable messages give
no output. Progress and state are checkpointed, so a restarted query neither
loses nor recounts messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.trips import PAYMENT_TYPES
from quarry.sources import inline_dimension, read_table, read_table_stream
from quarry.streaming.sinks import batch_folder_writer, run_to_end, with_trigger
from quarry.streaming.topics import decode_trip_messages, utc_date

CHANGELOG_SCHEMA = "name string, cnt bigint, dt date"

# The only trip fields the counts read; decoding skips the rest.
COUNTED_FIELDS = ["payment_type", "tpep_pickup_datetime"]


def payment_dimension(spark: SparkSession) -> DataFrame:
    """The payment dictionary: ``(id, name)`` for codes 1 to 6."""
    return inline_dimension(
        spark, ["id", "name"], [(int(code), name) for code, name in PAYMENT_TYPES.items()]
    )


def daily_payment_counts(decoded: DataFrame, payments: DataFrame) -> DataFrame:
    """Count decoded trips per (payment type, UTC pickup day), then label them.

    Works on a stream (stateful, cumulative) and on a batch table alike.
    The dictionary is joined after counting, so the join sees one row per
    group rather than one per message.
    """
    counts = decoded.groupBy(
        F.col("payment_type"), utc_date(F.col("tpep_pickup_datetime")).alias("dt")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    labels = payments.select(F.col("id").alias("__id"), "name")
    return counts.join(labels, counts["payment_type"] == labels["__id"], "inner").select(
        "name", "cnt", "dt"
    )


def changelog_value(counts: DataFrame) -> DataFrame:
    """Keyless JSON messages ``{name, cnt, dt}`` (a NULL day has no ``dt`` key)."""
    return counts.select(F.to_json(F.struct("name", "cnt", "dt")).alias("value"))


def start_changelog(
    counts: DataFrame,
    checkpoint: str,
    sink_path: str | None = None,
    servers: str | None = None,
    topic: str = "report",
    trigger: str | None = "10 seconds",
) -> StreamingQuery:
    """Publish changed groups after every trigger.

    With ``servers`` the messages go to the broker topic; otherwise each
    micro-batch is written under ``sink_path`` in a folder named by its
    batch id (retries replace their own folder).
    """
    writer = changelog_value(counts).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    if servers:
        writer = (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
        )
    else:
        writer = writer.foreachBatch(batch_folder_writer(sink_path, fmt="text"))
    return with_trigger(writer, trigger).start()


def read_changelog(spark: SparkSession, sink_path: str) -> DataFrame:
    """Messages written by :func:`start_changelog` as ``(batch_id, value)``."""
    return spark.read.text(sink_path).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "value"
    )


def latest_counts(changelog: DataFrame) -> DataFrame:
    """Final count per (name, day): counts only grow, so the largest wins."""
    parsed = changelog.select(F.from_json("value", CHANGELOG_SCHEMA).alias("m")).select("m.*")
    return parsed.groupBy("name", "dt").agg(F.max("cnt").alias("cnt")).select("name", "cnt", "dt")


def _run_changelog(spark: SparkSession, root: str) -> str:
    from quarry.session import work_dir

    base = work_dir(spark, "payment-changelog")
    decoded = decode_trip_messages(
        read_table_stream(spark, root, "trip_messages"), COUNTED_FIELDS
    )
    query = start_changelog(
        daily_payment_counts(decoded, payment_dimension(spark)),
        checkpoint=f"{base}/checkpoint",
        sink_path=f"{base}/messages",
        trigger="available-now",
    )
    run_to_end(query)
    return f"{base}/messages"


def daily_payment_changelog_job(spark: SparkSession, root: str) -> DataFrame:
    """The report topic as written: one message per changed group per batch."""
    return read_changelog(spark, _run_changelog(spark, root))


def daily_payment_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Final cumulative counts after consuming the whole landed topic as a stream."""
    return latest_counts(read_changelog(spark, _run_changelog(spark, root)))


def daily_payment_counts_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same counts computed as one batch query, for comparison."""
    decoded = decode_trip_messages(read_table(spark, root, "trip_messages"), COUNTED_FIELDS)
    return daily_payment_counts(decoded, payment_dimension(spark))


# DuckDB SQL stating the final counts, over the tables as views.

DAILY_PAYMENT_COUNTS_SQL = """
WITH decoded AS (
  SELECT CASE WHEN json_type(j, '$.payment_type') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.payment_type') AS INTEGER) END AS payment_type,
         CAST(CASE WHEN json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR'
                   THEN try_strptime(json_extract_string(j, '$.tpep_pickup_datetime'),
                                     '%Y-%m-%d %H:%M:%S') END AS DATE) AS dt
  FROM (SELECT try_cast(decode(value) AS JSON) AS j FROM trip_messages)
), payments(id, name) AS (
  VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')
)
SELECT p.name, count(*) AS cnt, d.dt
FROM decoded d JOIN payments p ON d.payment_type = p.id
GROUP BY p.name, d.dt
"""
