"""Document quality from naive-Bayes features and a linear support vector machine.

Features say which n-grams of word shapes a text has: "Word," is a capital,
small letters and a comma, whatever the word, and a word that repeats the one
before is marked. That catches shouting, symbol noise, menus and stuttering
text in any language. Each indicator is scaled by how much more frequent it is
in good than in bad documents, and a hinge-loss model is fitted on the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import labelled_sample
from quarry.llm.tokens import chain, hash_spans, mix, token_blocks
from quarry.sources.tables import read_table

TRAINING_ROWS = 20_000
FEATURES = 1 << 18
LONGEST = 3
GOOD_FROM = 0.3

# Letters by case, digits as one class; bytes beyond ASCII are small letters.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48
_SHAPE[128:] = 97


def indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the ascending numbers of the features it has."""
    for block in token_blocks(column):
        shaped = _SHAPE[block.data]
        new = np.ones(len(shaped), bool)
        new[1:] = shaped[1:] != shaped[:-1]
        new[block.start] = True
        at = np.cumsum(new) - 1
        codes = hash_spans(shaped[new], at[block.start], at[block.end - 1] + 1) if len(block.start) else block.codes
        again = np.zeros(len(codes), np.uint64)
        again[1:] = block.codes[1:] == block.codes[:-1]
        again[block.bounds[:-1][block.bounds[:-1] < len(codes)]] = 0
        codes = mix(codes * np.uint64(3) + again)
        grams = [(chain(codes, n) % np.uint64(FEATURES)).astype(np.int64) for n in range(1, LONGEST + 1)]
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            yield np.unique(np.concatenate([g[a : max(a, b - n)] for n, g in enumerate(grams)]))


@dataclass
class QualityModel:
    """A weight per feature (log-count ratio times hinge-loss weight), and the map from margins to chances."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    intercept: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        """Margins of documents, each given by its features, scaled to unit length."""
        return np.array([self.weights[x] @ self.ratios[x] / max(1e-9, np.sqrt((self.ratios[x] ** 2).sum())) if len(x) else 0.0 for x in rows])

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 0.5 * (1 + np.tanh(0.5 * (self.slope * self.margins(rows) + self.intercept)))


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, cost: np.ndarray, passes: int = 12) -> np.ndarray:
    """Linear hinge-loss weights by dual coordinate descent, in a seeded order.

    Each document has one dual variable between 0 and its cost; a step solves
    for it exactly and moves the weights along that document.
    """
    weights, dual = np.zeros(len(ratios)), np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    scaled = [ratios[x] / max(1e-9, np.sqrt((ratios[x] ** 2).sum())) for x in rows]
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x, v = rows[i], scaled[i]
            if len(x):
                step = min(max(dual[i] + 1 - sign[i] * (weights[x] @ v), 0.0), cost[i]) - dual[i]
                if step:
                    dual[i] += step
                    weights[x] += step * sign[i] * v
    return weights


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from margin to the chance of being good."""
    slope, intercept = 1.0, 0.0
    design = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 0.5 * (1 + np.tanh(0.5 * (slope * margins + intercept)))
        bend = (design * (p * (1 - p))) @ design.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, design @ (good - p) - 1e-3 * np.array([slope, intercept]))
        slope, intercept = slope + np.clip(step[0], -2, 2), intercept + np.clip(step[1], -2, 2)
    return float(slope), float(intercept)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most about ``max_rows`` labelled documents; a fifth of them only calibrates the scores.

    With labels of one kind only, every document scores that share.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(indicators(batch.column("text"))), pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("label").cast(pa.int64()), rows], ["doc_id", "label", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    data = (
        labelled_sample(docs, labels, label, max_rows)
        .mapInArrow(features, f"doc_id {kind}, label long, features array<int>")
        .orderBy("doc_id")
        .toArrow()
    )
    good = data["label"].to_numpy() > 0
    rows = [x.values.to_numpy() for x in data["features"]]
    if not good.any() or good.all():
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), 0.0, 5.0 if good.any() else -5.0 if len(good) else 0.0)
    aside = np.arange(len(rows)) % 5 == 0 if len(rows) >= 100 else np.zeros(len(rows), bool)
    fit = [x for x, a in zip(rows, aside) if not a]
    y = good[~aside]
    counts = [np.bincount(np.concatenate([x for x, g in zip(fit, y) if g == side]), minlength=FEATURES) + 1.0 for side in (True, False)]
    ratios = np.log(counts[0] / y.sum()) - np.log(counts[1] / (~y).sum())
    ratios[(counts[0] + counts[1]) <= 4] = 0
    cost = np.where(y, 0.5 * len(y) / y.sum(), 0.5 * len(y) / (~y).sum())
    model = QualityModel(fit_hinge(fit, ratios, y, cost), ratios, 1.0, 0.0)
    check = aside if aside.any() else ~aside
    model.slope, model.intercept = _calibrate(model.margins([x for x, c in zip(rows, check) if c]), good[check])
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) of every document.

    A null, empty or blank text has no features and scores like a document at
    margin 0. Repeated rows stay.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(list(indicators(batch.column("text"))))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def quality_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the ids, by checksum, is never learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = quality_scores(docs, train_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
