"""Writing results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write a result as Parquet.

    Reports use ``overwrite`` (the folder is replaced whole); predictions use
    ``error`` so an existing result is never clobbered. ``partition_by`` lays
    the folder out for partition pruning by later readers.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_csv(
    df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite"
) -> None:
    """Write a small report as one delimited file with a header line.

    Only for results whose size is bounded by their grouping (a handful of
    vendors or months): everything passes through one task.
    Sorted rows stay sorted. Repartition an unsorted aggregate to one partition
    first, or its last step runs in that one task too.
    """
    (
        df.coalesce(1)
        .write.mode(mode)
        .option("header", str(header).lower())
        .option("sep", sep)
        .csv(path)
    )
