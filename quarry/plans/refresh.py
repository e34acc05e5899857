"""Scheduled mart refresh and publication as catalog tables.

``refresh_marts`` builds chosen marts from an input root, overwrites one
Parquet folder per mart under an output root and registers each folder as a
table once its write has succeeded. A mart is first completed in the shared
checkpoint folder; only then does a plain copy replace the old one, so a build
that fails leaves the files of the last good mart as they were. Tasks are independent: they run as
concurrent Spark jobs, and a failing task neither stops nor alters the
others, nor gets its table registered.

``publish_mart_tables`` re-creates typed tables over existing mart folders,
refusing any folder whose columns differ from the declared mart schema.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import marts
from quarry.session import checkpoint_root, work_dir
from quarry.sources import create_table_at, drop_table, publish_folder, read_table, write_parquet

log = logging.getLogger(__name__)

Reader = Callable[[str], DataFrame]

# Task name -> (mart table name, builder from a table reader).
MART_TASKS: dict[str, tuple[str, Callable[[Reader], DataFrame]]] = {
    "lineitem": ("lineitems_report", lambda read: marts.lineitems_report(read("lineitem"))),
    "orders": (
        "orders_report",
        lambda read: marts.orders_report(read("orders"), read("customer"), read("nation")),
    ),
    "customer": (
        "customers_report",
        lambda read: marts.customers_report(read("customer"), read("nation"), read("region")),
    ),
    "supplier": (
        "suppliers_report",
        lambda read: marts.suppliers_report(read("supplier"), read("nation"), read("region")),
    ),
    "part": (
        "parts_report",
        lambda read: marts.parts_report(
            read("part"), read("partsupp"), read("supplier"), read("nation")
        ),
    ),
    "trade": (
        "trade_flows_report",
        lambda read: marts.trade_flows_report(
            read("lineitem"), read("orders"), read("customer"), read("supplier"), read("nation")
        ),
    ),
}
# The scheduled refresh; trade flows are built on request.
SCHEDULED_TASKS = ["lineitem", "orders", "customer", "supplier", "part"]

REFRESH_SCHEMA = "task string, table_name string, row_count bigint, column_count int"
PUBLISH_SCHEMA = "table_name string, matches boolean, row_count bigint"


def _run_task(
    spark: SparkSession, task: str, read: Reader, output_root: str, register: bool
) -> tuple:
    table_name, build = MART_TASKS[task]
    path = f"{output_root.rstrip('/')}/{table_name}"
    try:
        if register:
            # The write replaces the files of an earlier run, so its table goes first.
            drop_table(spark, table_name)
        checkpoint_root(spark)
        # Keeps rows in order and in the partitions they were sorted into.
        complete = build(read).checkpoint()
        write_parquet(complete, path, mode="overwrite")
        written = spark.read.parquet(path)
        rows, cols = written.count(), len(written.columns)
        if register:
            create_table_at(spark, table_name, written.schema, path)
        log.info("%s: wrote %d rows, %d columns to %s", table_name, rows, cols, path)
        return task, table_name, rows, cols
    except Exception:
        log.exception("mart task %s failed; its table is left unregistered", task)
        return task, table_name, None, None


def refresh_marts(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    tasks: Sequence[str] | None = None,
    reader: Reader | None = None,
    register: bool = True,
    max_parallel: int = 5,
) -> DataFrame:
    """Build, write and register the chosen marts; one report row per task.

    ``tasks`` are taken from ``lineitem``, ``orders``, ``customer``,
    ``supplier``, ``part`` (the default) and ``trade``. ``reader`` maps a table
    name to a DataFrame (default: Parquet under ``input_root``). Each report
    row carries the rows and columns written, or NULLs for a failed task.
    """
    chosen = list(tasks) if tasks else SCHEDULED_TASKS
    unknown = [t for t in chosen if t not in MART_TASKS]
    if unknown:
        raise ValueError(f"unknown mart tasks: {unknown}")
    read = reader or (lambda name: read_table(spark, input_root, name))
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(chosen)))) as pool:
        results = list(
            pool.map(lambda t: _run_task(spark, t, read, output_root, register), chosen)
        )
    return spark.createDataFrame(results, REFRESH_SCHEMA)


def trade_flows_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the trade-flow mart into a folder of its own, register it and read it back in order."""
    refreshed = refresh_marts(spark, root, work_dir(spark, "marts"), ["trade"]).first()
    if refreshed.row_count is None:
        raise RuntimeError("the trade-flow mart could not be built")
    return spark.table(refreshed.table_name).orderBy(
        *[F.asc_nulls_first(c) for c in ("O_MONTH", "SUPPLIER_NATION", "CUSTOMER_NATION")]
    )


def publish_mart_tables(
    spark: SparkSession, output_root: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Re-create a typed table over each mart folder under ``output_root``.

    One row per mart: whether the folder's columns match the declared schema
    (name case-insensitively, order and type) and the rows readable through
    the registered table (NULL when refused). Files are never moved, deleted
    or rewritten.
    """
    results = []
    for name in names or list(marts.MART_SCHEMAS):
        path = f"{output_root.rstrip('/')}/{name}"
        try:
            ok = publish_folder(spark, name, marts.MART_SCHEMAS[name], path)
        except Exception:
            log.exception("cannot read mart folder %s", path)
            ok = False
        rows = spark.table(name).count() if ok else None
        results.append((name, ok, rows))
    return spark.createDataFrame(results, PUBLISH_SCHEMA)
