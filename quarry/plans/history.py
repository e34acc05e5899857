"""A lasting table that takes overlapping deliveries and keeps every different row once.

Suppliers of flight records send months again, corrected or just longer. The
table stores a fingerprint beside each row; a delivery is compared with the
fingerprints of its own months only, and what is new is appended. Nothing
stored is ever rewritten, so a delivery that fails leaves the table as it was,
and sending it again completes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.catalog import quote_name

FINGERPRINT = "row_fingerprint"


def row_fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that are equal for rows equal in all columns, NULL and text case included.

    JSON names each value and leaves NULLs out, so no two different rows read alike.
    """
    return F.unhex(F.md5(F.to_json(F.struct(*sorted(columns))))).alias(FINGERPRINT)


def create_history(
    spark: SparkSession, name: str, like: DataFrame, partition_by: Sequence[str], location: str | None = None
) -> None:
    """Create the table if it is absent; a folder that already has its files is taken over."""
    if spark.catalog.tableExists(name):
        return
    plain = [f for f in like.schema.fields if f.name not in partition_by]
    parts = [like.schema[c] for c in partition_by]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in plain]
    columns += [f"`{FINGERPRINT}` binary"] + [f"`{f.name}` {f.dataType.simpleString()}" for f in parts]
    where = f" LOCATION '{location}'" if location else ""
    by = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {quote_name(name)} ({', '.join(columns)}) USING parquet PARTITIONED BY ({by}){where}")
    # Writing no rows makes the folder if it is missing; partitions can then be looked for.
    spark.createDataFrame([], spark.table(name).schema).write.insertInto(name)
    spark.catalog.recoverPartitions(name)


def merge_delivery(delivery: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Append the rows of a delivery that the history table lacks, each once.

    Columns are matched by name. Partitions must be few, such as months: their
    list passes through the driver and prunes the scan of the table. Deliveries
    to one table must not run at the same time.
    """
    spark = delivery.sparkSession
    table = spark.table(name)
    columns = [c for c in table.columns if c != FINGERPRINT]
    touched = delivery.select(*partition_by).distinct().collect()
    if not touched:
        return

    def is_part(values: Sequence) -> Column:
        return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_by, values)])

    known = table.where(reduce(or_, [is_part(row) for row in touched])).select(FINGERPRINT)
    new = (
        delivery.select(*columns, row_fingerprint(columns))
        .dropDuplicates([FINGERPRINT])
        .join(known, FINGERPRINT, "left_anti")
        # One partition goes to as few files as its size allows, a large one to several tasks.
        .hint("rebalance", *partition_by)
    )
    new.select(*table.columns).write.insertInto(name)


def load_flight_history(
    flights: DataFrame, name: str = "flight_history", location: str | None = None
) -> DataFrame:
    """Merge a delivery of flight records into the history table, which is created if absent.

    Rows equal in all columns are one flight; rows that differ anywhere all
    stay. Returns the whole history with the columns of the delivery.
    """
    spark = flights.sparkSession
    create_history(spark, name, flights, ["year", "month"], location)
    merge_delivery(flights, name, ["year", "month"])
    return spark.table(name).select(*flights.columns)


# DuckDB SQL stating the history after any number of deliveries of the flights table.

FLIGHT_HISTORY_SQL = "SELECT DISTINCT * FROM flights"
