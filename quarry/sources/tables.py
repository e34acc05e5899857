"""Reading tables and raw input.

Tables are Parquet datasets named ``<root>/<table>.parquet``; the root may be
a local folder or an object-store URI (``s3a://...``), which is only a matter
of the cluster's file-system configuration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, table: str) -> str:
    """Path of a named table under a root folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a named Parquet table with its stored schema.

    Column pruning and filter pushdown happen in the scan, so callers select
    only what they use and Spark reads only those columns.
    """
    return spark.read.parquet(table_path(root, table))


def stream_path(path: str) -> str:
    """A glob that matches ``path`` itself.

    The streaming file source requires a folder or a glob; wrapping the last
    character in a class makes the same path work whether the table is a
    single file or a folder of part files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a named Parquet table as a stream of newly arriving files."""
    path = table_path(root, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def read_csv_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str,
    header: bool = True,
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """Read delimited files with a fixed schema, skipping each file's header.

    No schema inference: the declared types are applied on read, and values
    that do not parse become NULL (permissive mode). Extra reader options
    (date-time formats, quoting, white space) pass through.
    """
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .options(**options)
        .csv(path)
    )


def _mark_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``first_line`` is true where a row opens the part of a file that starts at byte 0.

    A task reads its file parts one after the other, each in order.
    """
    last = None
    for batch in batches:
        if batch.num_rows:
            names, starts = batch.column("file_name"), batch.column("start")
            again = pc.and_(pc.equal(names[1:], names[:-1]), pc.equal(starts[1:], starts[:-1]))
            again = pa.concat_arrays([pa.array([(names[0], starts[0]) == last]), again])
            last = names[-1], starts[-1]
            first = pc.and_(pc.equal(starts, 0), pc.invert(again))
            yield pa.record_batch([batch.column("value"), names, first], ["value", "file_name", "first_line"])


def read_lines(spark: SparkSession, path: str | Sequence[str], first_lines: bool = False) -> DataFrame:
    """Read UTF-8 text lines from one file or every file under a folder.

    Returns ``value`` (the line, which only a line feed ends) and
    ``file_name`` (the source file path), and with ``first_lines`` also
    ``first_line``: whether this is the first physical line of its file, blank
    or not, also when several tasks share a file. No built-in expression knows
    that, so the lines then pass through Arrow once.
    """
    name = F.col("_metadata.file_path").alias("file_name")
    text = spark.read.option("lineSep", "\n").text(path)
    if not first_lines:
        return text.select("value", name)
    return text.select("value", name, F.col("_metadata.file_block_start").alias("start")).mapInArrow(
        _mark_first_lines, "value string, file_name string, first_line boolean"
    )


def inline_dimension(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Make a small dimension table from literal rows (names given, types inferred)."""
    return spark.createDataFrame([tuple(r) for r in rows], list(columns))
