"""Toxicity as a severity grade, by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, higher is worse. One weight per word moves a
document along a single scale, and thresholds between the grades cut that
scale, so all grades share what is learned about a word. The score of a
document is its expected grade. Features are the words of a text and the first
letters of longer words, which also catch inflected forms of an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import labelled_sample, stored
from quarry.llm.tokens import LOWER, PUNCTUATION, Tokens, hash_spans, mix, token_blocks
from quarry.sources.tables import read_table

TRAINING_ROWS = 20_000
REJECT_FROM = 0.5
STEM_BYTES = (4, 5, 6)
# Training texts are copies of each other when their sets of words begin alike in so many random orders.
COPY_ORDERS = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _parts(block: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and word beginnings of a block, and the row of each."""
    row, codes = [block.row_of_token()], [block.codes]
    text = LOWER[block.data]
    for length in STEM_BYTES:
        longer = np.flatnonzero(block.end - block.start > length)
        row.append(row[0][longer])
        codes.append(mix(hash_spans(text, block.start[longer], block.start[longer] + length) + np.uint64(length)))
    return np.concatenate(row), np.concatenate(codes)


def _copy_code(words: np.ndarray) -> int:
    """A code that near copies of a set of words mostly share, and sets with much of their own do not."""
    seeds = mix(np.arange(1, COPY_ORDERS + 1, dtype=np.uint64))
    return int(mix(np.array([mix(words ^ seed).min(initial=seed) for seed in seeds]) + seeds).sum(dtype=np.uint64).view(np.int64))


@dataclass
class SeverityModel:
    """Word codes in ascending order, their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected_grade(self, position: np.ndarray) -> np.ndarray:
        """Expected grade at each place of the scale: the sum of P(grade > k)."""
        return _sigmoid(position[:, None] - self.thresholds[None, :]).sum(axis=1)


def fit_cumulative_link(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int, prior: float = 0.1, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood.

    The design is sparse and binary: ``rows[i]`` has feature ``columns[i]``.
    P(grade <= k) is the logistic function of threshold k minus the row's sum
    of weights. Thresholds stay in order because their gaps are exponentials.
    """
    n, levels = len(grades), int(grades.max()) + 1
    ridge = prior / n
    share = np.cumsum(np.bincount(grades, minlength=levels))[:-1] / n
    start = np.log(share / (1 - share))
    params = np.concatenate([np.zeros(n_columns), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.exp(params[n_columns + 1 :])
        cuts = params[n_columns] + np.concatenate([[0], np.cumsum(gaps)])
        place = np.bincount(rows, params[columns], n)
        below = _sigmoid(np.concatenate([[-np.inf], cuts, [np.inf]])[None, :] - place[:, None])
        upper, lower = below[np.arange(n), grades + 1], below[np.arange(n), grades]
        chance = np.maximum(upper - lower, 1e-12)
        pull = 1 - upper - lower
        slope = below[:, 1:-1] * (1 - below[:, 1:-1]) / chance[:, None]
        at = np.arange(levels - 1)[None, :]
        cut_gradient = -(slope * ((at == grades[:, None]) - 1.0 * (at == grades[:, None] - 1))).sum(axis=0) / n
        gradient = np.concatenate(
            [
                np.bincount(columns, pull[rows], n_columns) / n + ridge * params[:n_columns],
                [cut_gradient.sum()],
                gaps * np.cumsum(cut_gradient[::-1])[::-1][1:],
            ]
        )
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    cuts = params[n_columns] + np.concatenate([[0], np.cumsum(np.exp(params[n_columns + 1 :]))])
    return params[:n_columns], cuts


def graded(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, levels: int = 4) -> np.ndarray:
    """Ordered grades from labels.

    Labels with more than two values are grades already. Yes/no labels are
    spread: a positive document is graded by how many of its words are typical
    of positive documents, with as many documents in each grade as ties allow.
    """
    if labels.max() > 1:
        return labels
    positive = np.bincount(columns, labels[rows])
    typical = positive / np.maximum(np.bincount(columns), 1) > 0.5
    found = np.bincount(rows, typical[columns], len(labels))
    edges = np.quantile(found[labels == 1], np.arange(1, levels - 1) / (levels - 1))
    grades = np.where(labels == 1, 1 + (found[:, None] > edges[None, :]).sum(axis=1), 0)
    return np.unique(grades, return_inverse=True)[1]


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = TRAINING_ROWS,
    max_words: int = 4_000,
    min_documents: int = 5,
) -> SeverityModel:
    """Fit the model on at most about ``max_rows`` labelled documents.

    Of near copies with the same label mostly one counts, so that a text that
    was copied often does not make its own words look toxic. The ``max_words``
    words that separate the labels best become features. Without positive and
    negative examples every document gets grade 0.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in token_blocks(batch.column("text"), PUNCTUATION):
                row, codes = _parts(block)
                order = np.argsort(row, kind="stable")
                at = [np.unique(x).view(np.int64) for x in np.split(codes[order], np.searchsorted(row[order], np.arange(1, block.rows)))]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in at])]).astype(np.int32)
                part = batch.slice(block.first, block.rows)
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        part.column("label").cast(pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(at))),
                        pa.array([_copy_code(x.view(np.uint64)) for x in at], pa.int64()),
                    ],
                    ["doc_id", "label", "words", "copy"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = labelled_sample(docs, labels, label, max_rows).mapInArrow(words, f"doc_id {kind}, label long, words array<long>, copy long")
    sample = stored(
        sample.where("size(words) > 0")
        .groupBy("copy", F.col("label").alias("_label"))
        .agg(F.min(F.struct("doc_id", "label", "words")).alias("row"))
        .select("row.*"),
        "severity-sample",
    )
    total = sample.agg(F.count("*").alias("n"), F.sum(F.expr("if(label > 0, 1, 0)")).alias("p")).first()
    none = SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.full(1, np.inf))
    if not total.p or total.p == total.n:
        return none
    share = total.p / total.n
    chosen = (
        sample.select(F.explode("words").alias("word"), F.expr("if(label > 0, 1, 0)").alias("hit"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("hit").alias("p"))
        .where(F.col("n") >= min_documents)
        .orderBy(F.desc(F.abs(F.col("p") - F.col("n") * share) / F.sqrt(F.col("n"))), "word")
        .limit(max_words)
        .toArrow()
    )
    if not chosen.num_rows:
        return none
    known = np.sort(chosen["word"].to_numpy().view(np.uint64))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.flatnonzero(np.isin(known, x.values.to_numpy().view(np.uint64))) for x in batch.column("words")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "label", "words"])

    data = sample.mapInArrow(features, sample.schema).orderBy("doc_id").toArrow()
    sizes = data["words"].combine_chunks().value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = data["words"].combine_chunks().flatten().to_numpy()
    grades = graded(rows, columns, data["label"].to_numpy())
    return SeverityModel(known, *fit_cumulative_link(rows, columns, grades, len(known)))


def severity(docs: DataFrame, model: SeverityModel, columns: list[str]) -> DataFrame:
    """``columns`` of every document with its expected grade as ``severity``.

    Words count once per document; a null, empty or unknown text has none and
    gets the grade of a document without telling words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.zeros(batch.num_rows)
            for block in token_blocks(batch.column("text"), PUNCTUATION):
                row, codes = _parts(block)
                at = np.minimum(np.searchsorted(model.words, codes), len(model.words) - 1)
                hit = np.flatnonzero(model.words[at] == codes)
                pairs = np.unique(row[hit] * len(model.words) + at[hit])
                place[block.first : block.first + block.rows] = np.bincount(
                    pairs // len(model.words), model.weights[pairs % len(model.words)], block.rows
                )
            kept = [batch.column(i) for i in range(len(columns))]
            yield pa.record_batch([*kept, pa.array(model.expected_grade(place))], [*columns, "severity"])

    schema = docs.select(*columns).schema.add("severity", "double")
    picked = [F.col(f"`{c}`").alias(c) for c in columns]
    return docs.select(*picked, F.col("text").alias("text")).mapInArrow(score, schema) if "text" not in columns else docs.select(*picked).mapInArrow(score, schema)


def reject_toxic(docs: DataFrame, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Documents whose expected grade is below ``reject_from``, columns unchanged."""
    scored = severity(docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("text", "_row"), model, ["text", "_row"])
    return scored.where(F.col("severity") < reject_from).select("_row.*")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it is to be rejected."""
    docs = read_table(spark, root, "documents")
    model = train_severity(docs, read_table(spark, root, "labels"))
    return severity(docs, model, ["doc_id"]).withColumn("toxic", F.col("severity") >= REJECT_FROM)
