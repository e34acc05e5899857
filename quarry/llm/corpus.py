"""Small Spark helpers that several operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import token_blocks
from quarry.session import work_dir

BUCKETS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work space and read it back.

    Later steps then start from files that every executor can reach: a lost
    executor repeats its own tasks, not everything before them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_totals(df: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by ``bucket`` into one array of ``size`` entries.

    Counts combine on the map side, and the driver receives at most ``size``
    rows however large the corpus is.
    """
    totals = df.groupBy("bucket").agg(F.sum("amount").alias("amount")).toArrow()
    out = np.zeros(size)
    out[totals["bucket"].to_numpy()] = totals["amount"].to_numpy()
    return out


def word_counts(docs: DataFrame, per_document: bool, size: int = BUCKETS, **split) -> np.ndarray:
    """How often words occur in the corpus, in ``size`` hashed buckets.

    Words that share a bucket add up, so a count is never too small. With
    ``per_document`` each document counts a bucket once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for block in token_blocks(batch.column(0), **split):
                bucket = (block.codes & np.uint64(size - 1)).astype(np.int64)
                if per_document:
                    bucket = np.unique(block.row_of_token() * size + bucket) % size
                total += np.bincount(bucket, minlength=size)
        used = np.flatnonzero(total)
        for lo in range(0, len(used), 50_000):
            part = used[lo : lo + 50_000]
            yield pa.record_batch([pa.array(part), pa.array(total[part])], ["bucket", "amount"])

    return bucket_totals(docs.select("text").mapInArrow(count, "bucket long, amount long"), size)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Documents with their labels, at most about ``max_rows`` of them, chosen by a hash of the id.

    Only for fitting a classifier. The bound is on the label rows, so they can
    be sent to every task and the texts are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = max_rows / max(known.count(), max_rows)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
