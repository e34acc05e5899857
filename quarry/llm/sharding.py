"""Training shards that all have the mixture of the whole corpus.

Each source is shuffled by a seeded hash and its rows get fractional ranks:
row r of n stands at (r + 1/2) / n. Sorted by fractional rank the sources
interleave in proportion, so every contiguous cut of that order has the same
mixture. Cuts fall so that shard sizes differ by one row at most.

Nothing is ranked in one task: rows first fall into bins of the hash (or of
the fractional rank), counts of the bins give each bin its starting rank, and
only the rows of one bin are sorted together. A source with a third of all
rows is spread over as many bins as its size asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

BIN_ROWS = 10_000


def _ranked(rows: DataFrame, group: list[str], bin_of, order: list[str], name: str) -> DataFrame:
    """Adds the rank from 0 within each group as ``name``, and the group's size as ``<name>_of``.

    ``bin_of`` is a column that ascends with ``order`` and splits groups into bins.
    """
    binned = rows.withColumn("_bin", bin_of)
    keys = [*group, "_bin"]
    # Without a group there is one row for each bin; else a group's bins are added up together.
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        binned.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .select(
            *keys,
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
            F.sum("_rows").over(whole).alias(f"{name}_of"),
        )
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return binned.join(starts, keys).withColumn(name, F.col("_start") + inside - 1).drop("_bin", "_start")


def stratified_shards(docs: DataFrame, shards: int = 8, seed: int = 0, by: str = "source") -> DataFrame:
    """All rows of ``docs`` with ``shard`` (from 0) and ``slot``, the gapless position in the shard.

    The result depends on ``doc_id``, ``source`` and ``seed`` alone; rows
    with equal ids are ordered by their other columns' hash. Rows without a source
    are a source of their own. Repeated rows stay and each gets its own slot.
    Columns of the input called ``shard`` or ``slot`` are replaced.
    """
    total = docs.count()
    bits = max(0, (total // BIN_ROWS).bit_length())
    columns = [f"`{c}`" for c in docs.columns]
    rows = docs.select(
        F.struct(*columns).alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias("_source"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_dice"),
        F.xxhash64(*columns).alias("_tie"),
    )
    # Hashes are signed: the top bits ascend with the hash once the sign is flipped.
    hash_bin = F.shiftright("_dice", 64 - bits) if bits else F.lit(0)
    rows = _ranked(rows, ["_source"], hash_bin, ["_dice", "_tie"], "_rank")
    rows = rows.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_rank_of")).drop("_rank", "_rank_of")
    part_bin = F.floor(F.col("_part") * (1 << bits))
    rows = _ranked(rows, [], part_bin, ["_part", "_source", "_dice", "_tie"], "_place")
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    # The first place of shard s is the smallest one with place * shards >= s * total.
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return rows.withColumn("_shard", shard).select(
        *kept, F.col("_shard").cast("int").alias("shard"), (F.col("_place") - first).alias("slot")
    )


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of the documents table with equal row counts; texts enter as size and checksum only."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return stratified_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
