"""From raw documents to training shards, one stage after the other.

Each stage takes the session, the documents that the stage before kept, and
the folder with the other tables. Its result is written to the shared work
space and read again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.corpus import stored
from quarry.llm.decontamination import drop_contaminated
from quarry.llm.mixing import mixed
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.sharding import stratified_shards
from quarry.llm.toxicity import reject_toxic, train_severity
from quarry.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose expected severity stays below the limit."""
    return reject_toxic(docs, train_severity(docs, read_table(spark, root, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-equal texts."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed(docs)


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every row with its shard and its slot in that shard."""
    return stratified_shards(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
