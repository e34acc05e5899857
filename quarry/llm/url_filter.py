"""Accept or block web addresses by rules, and by how they read where no rule fits.

Rules state policy for hosts and paths. For all other addresses two character
models decide, one of accepted and one of rejected addresses. Both learn from
the table itself: an address is a rejected example when its host has a telling
word such as "casino", and an accepted one when it has none and no rule blocks
it. Each model is a Markov model of variable order: the chance of a character
blends what followed its last one to five characters, trusting longer contexts
as far as they were seen. So names that only resemble the examples are caught
too. An address is judged by the difference of the two log-likelihoods per
character, against a cut that best separates examples held back from the counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import bucket_totals
from quarry.llm.tokens import mix, text_bytes
from quarry.sources.tables import read_table

ORDER = 5
TABLE = 1 << 19
TRUST = 2.0
STEPS = 500


# Words of host names that mark an address as a rejected example.
TELLING_WORDS = ("ads", "adult", "bets", "casino", "farm", "pills", "poker", "porn", "spam", "viagra", "xxx")


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower())).withColumn(
        "path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    )


def _first_fit(rules: Sequence[Rule], value) -> Column:
    """``value`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        out = F.when(host & F.col("path").startswith(rule.path), F.lit(value(rule))).otherwise(out)
    return out


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For orders 0 to ORDER: places (row * 1 + position are implied), context buckets, gram buckets.

    A context does not reach beyond the start of its address; the first
    characters have only the shorter ones.
    """
    at, data = text_bytes(column)
    text = data[at[0] : at[-1]].astype(np.uint64)
    depth = np.arange(len(text)) - np.repeat(at[:-1] - at[0], np.diff(at))
    context = np.zeros(len(text), np.uint64)
    for order in range(ORDER + 1):
        if order:
            context[order:] = mix(context[order:] * np.uint64(257) + text[:-order] + np.uint64(1))
        places = np.flatnonzero(depth >= order)
        seen = mix(context[places] + np.uint64(order))
        yield places, (seen % np.uint64(TABLE)).astype(np.int64), (mix(seen + text[places] + np.uint64(1)) % np.uint64(TABLE)).astype(np.int64)


def count_characters(addresses: DataFrame) -> np.ndarray:
    """Context and character counts of the addresses in the column ``address``, in tables of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * TABLE, np.int64)
        for batch in batches:
            for _, contexts, grams in _grams(batch.column(0)):
                total += np.bincount(np.concatenate([contexts, grams + TABLE]), minlength=2 * TABLE)
        used = np.flatnonzero(total)
        for lo in range(0, len(used), 50_000):
            part = used[lo : lo + 50_000]
            yield pa.record_batch([pa.array(part), pa.array(total[part])], ["bucket", "amount"])

    return bucket_totals(addresses.select("address").mapInArrow(count, "bucket long, amount long"), 2 * TABLE).astype(np.float32)


def mean_log_ratio(column: pa.Array, accepted: np.ndarray, blocked: np.ndarray) -> np.ndarray:
    """Per address, the mean over its characters of log P(accepted) - log P(blocked); 0 if empty."""
    at, _ = text_bytes(column)
    chance = np.full((2, int(at[-1] - at[0])), 1 / 256)
    for places, contexts, grams in _grams(column):
        for k, table in enumerate((accepted, blocked)):
            chance[k, places] = (table[TABLE + grams] + TRUST * chance[k, places]) / (table[contexts] + TRUST)
    # A context that shares its bucket may make a chance exceed 1.
    ratio = np.diff(np.log(np.minimum(chance[::-1], 1.0)), axis=0)[0]
    sums = np.concatenate([[0], np.cumsum(ratio)])
    return (sums[at[1:] - at[0]] - sums[at[:-1] - at[0]]) / np.maximum(np.diff(at), 1)


def _with_score(pages: DataFrame, accepted: np.ndarray, blocked: np.ndarray) -> DataFrame:
    """Adds ``score`` for the column ``address``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(mean_log_ratio(batch.column("address"), accepted, blocked))
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, "score"])

    return pages.mapInArrow(score, T.StructType([*pages.schema.fields, T.StructField("score", T.DoubleType())]))


def _cut(examples: DataFrame) -> float:
    """The score that best separates held-back examples, both kinds counting alike.

    Scores enter as counts in steps, so the driver receives a bounded number of rows.
    """
    step = F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.floor(F.col("score") * (STEPS / 5)))).cast("int")
    rows = examples.groupBy(step.alias("step"), (F.col("example") == "accepted").alias("good")).count().collect()
    counts = np.zeros((2, 2 * STEPS + 1))
    for row in rows:
        counts[int(row["good"]), row["step"] + STEPS] += row["count"]
    if not counts.sum(axis=1).all():
        return 0.0
    share = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    gain = np.concatenate([[0], share[0] - share[1]])
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[len(best) // 2] - STEPS) * 5 / STEPS)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, telling_words: Sequence[str] = TELLING_WORDS
) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``pages`` has ``page_id`` and ``url``. The longest fitting rule decides;
    else the character models do. Without examples of both kinds there is
    nothing to learn from, and what no rule blocks is allowed. A null address
    has no characters and is never an example; it scores 0.
    """
    told = F.col("host").rlike(r"(^|[.-])(" + "|".join(telling_words) + r")([.-]|$)")
    blocked = F.coalesce(F.col("verdict"), F.lit("")) == "block"
    judged = (
        with_host_and_path(pages.select("page_id", "url"))
        .withColumn("rule", _first_fit(rules, lambda r: r.name))
        .withColumn("verdict", _first_fit(rules, lambda r: r.verdict))
        .withColumn("example", F.when(F.col("host") == "", None).when(told, "rejected").when(~blocked, "accepted"))
        .select("page_id", "host", "path", "rule", "verdict", "example", F.concat("host", "path").alias("address"))
    )
    held_back = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    tables = [count_characters(judged.where((F.col("example") == kind) & ~held_back)) for kind in ("accepted", "rejected")]
    scored = _with_score(judged, *tables)
    cut = _cut(scored.where(held_back & F.col("example").isNotNull())) if all(t.any() for t in tables) else -np.inf
    by_score = F.when(F.col("score") >= F.lit(float(cut)), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_score).alias("verdict"), "score")


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every address of the pages table."""
    return judge_urls(read_table(spark, root, "pages"))
