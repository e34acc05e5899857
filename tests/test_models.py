"""Model pipelines: indexing rules, metric formulas, exact fits and round trips."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from quarry.operators.nested_trees import NestedBoosting, NestedForest
from quarry.plans import models as m
from quarry.sources import read_table


def _train_index(values):
    counts = collections.Counter(values)
    ordered = sorted(counts, key=lambda v: (-counts[v], v))
    return {v: float(i) for i, v in enumerate(ordered)}


def test_credit_features_follow_train_frequencies(spark, sf001):
    rows = read_table(spark, sf001, "borrowers").collect()
    index = _train_index([r.sex for r in rows if r.client_id % 5 != 0])
    table = {r.client_id: r for r in m.credit_feature_table_job(spark, sf001).collect()}
    assert len(table) == len(rows)
    for r in rows:
        t = table[r.client_id]
        assert t.split == ("test" if r.client_id % 5 == 0 else "train")
        expected = [r.age, r.salary, r.successfully_credit_completed, r.credit_completed_amount,
                    r.active_credits, r.active_credits_amount, r.credit_amount,
                    1.0 if r.married else 0.0, index.get(r.sex, float(len(index)))]
        assert t.features == pytest.approx(expected)
        assert t.label == float(r.is_credit_closed)


def test_unseen_category_gets_next_number(spark):
    # Made-up drivers for the test; "zz" appears only among test rows.
    df = spark.createDataFrame(
        [(1, "b", 1), (2, "a", 0), (3, "b", 1), (5, "zz", 0), (10, "a", 1)],
        "driver_id long, car_class string, has_car_accident int",
    )
    out = {r.driver_id: r.features for r in m.feature_table(df, "driver_id", ["car_class"], ["car_class"], "has_car_accident").collect()}
    assert out[1] == [0.0] and out[2] == [1.0] and out[5] == [2.0] and out[10] == [1.0]


def test_category_index_matches_pipeline_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    drivers = read_table(spark, sf001, "drivers")
    got = [(r.car_class, r.category_index) for r in m.category_index_job(spark, sf001).collect()]
    labels = StringIndexer(inputCol="car_class", outputCol="i", stringOrderType="frequencyDesc").fit(
        drivers.where(F.col("driver_id") % 5 != 0)
    ).labelsArray[0]
    assert [c for c, _ in got] == list(labels)
    assert [i for _, i in got] == [float(i) for i in range(len(labels))]


def test_classification_metrics_match_evaluator(spark):
    rows = [(1.0, 1.0)] * 30 + [(1.0, 0.0)] * 7 + [(0.0, 1.0)] * 11 + [(0.0, 0.0)] * 52 + [(2.0, 0.0)] * 3
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = m.classification_metrics(df).first()
    for ours, theirs in (("f1", "f1"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("accuracy", "accuracy")):
        ev = MulticlassClassificationEvaluator(metricName=theirs).evaluate(df)
        assert got[ours] == pytest.approx(ev, rel=1e-12)


def _elastic_net_numpy(X, y, alpha, l1_ratio, iters=20000):
    """Coordinate descent on the stated objective, as a brute-force check."""
    n, p = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    w = np.zeros(p)
    sq = (Xc ** 2).sum(0) / n
    r = yc.copy()
    for _ in range(iters):
        w_old = w.copy()
        for j in range(p):
            r += Xc[:, j] * w[j]
            rho = Xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (sq[j] + l2)
            r -= Xc[:, j] * w[j]
        if np.max(np.abs(w - w_old)) < 1e-13:
            break
    return ym - xm @ w, w


def test_progression_fit_is_the_stated_optimum(spark, sf001):
    rows = read_table(spark, sf001, "patients").where(F.col("patient_id") % 4 != 0).collect()
    X = np.array([[r[c] for c in m.PATIENT_FEATURES] for r in rows])
    y = np.array([r.progression for r in rows])
    b, w = _elastic_net_numpy(X, y, m.PROGRESSION_ALPHA, m.PROGRESSION_L1_RATIO)
    got = {r.term: r.value for r in m.progression_coefficients_job(spark, sf001).collect()}
    scale = max(np.max(np.abs(w)), 1.0)
    assert got["intercept"] == pytest.approx(b, abs=1e-4 * scale)
    for name, wj in zip(m.PATIENT_FEATURES, w):
        assert got[name] == pytest.approx(wj, abs=1e-4 * scale)


def test_progression_metrics_formulas(spark, sf001):
    preds = {r.patient_id: r.prediction for r in m.progression_predictions_job(spark, sf001).collect()}
    test = read_table(spark, sf001, "patients").where(F.col("patient_id") % 4 == 0).collect()
    y = np.array([r.progression for r in test])
    p = np.array([preds[r.patient_id] for r in test])
    got = m.progression_regression_job(spark, sf001).first()
    assert got.rmse == pytest.approx(np.sqrt(np.mean((y - p) ** 2)))
    assert got.mae == pytest.approx(np.mean(np.abs(y - p)))
    assert got.r2 == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))


def test_holdout_split_counts(spark, sf001):
    got = {(r.table_name, r.split): r for r in m.holdout_split_job(spark, sf001).collect()}
    drivers = read_table(spark, sf001, "drivers").collect()
    test = [r for r in drivers if r.driver_id % 5 == 0]
    assert got[("drivers", "test")].rows == len(test)
    assert got[("drivers", "test")].positives == sum(r.has_car_accident == 1 for r in test)
    assert got[("patients", "train")].positives is None


def test_bot_model_round_trip_and_quality(spark, sf001, scratch):
    sessions = read_table(spark, sf001, "web_sessions")
    path = f"{scratch}/bot"
    out = m.bot_detection_train(sessions, path).first()
    assert out.train_rows == sessions.where(F.col("session_id") % 5 != 0).count()
    assert out.test_f1 > 0.8
    test = sessions.where(F.col("session_id") % 5 == 0)
    before = m.bot_pipeline(sessions).fit(sessions.where(F.col("session_id") % 5 != 0))
    expected = {(r.session_id, r.prediction) for r in before.transform(test).collect()}
    preds, f1 = m.bot_detection_score(spark, path, test, f"{scratch}/pred")
    assert {(r.session_id, r.prediction) for r in preds.collect()} == expected
    assert f1 == pytest.approx(out.test_f1)
    with pytest.raises(Exception):
        m.bot_detection_score(spark, path, test, f"{scratch}/pred")


def test_driver_risk_quality_and_saved_scores(spark, sf001, scratch):
    drivers = read_table(spark, sf001, "drivers")
    result = m.driver_risk(drivers, f"{scratch}/driver")
    assert result.metrics["f1"] >= 0.75
    assert result.candidates.count() == 8
    best = max(result.candidates.collect(), key=lambda r: r.validation_f1)
    assert result.metrics and best.validation_f1 == max(r.validation_f1 for r in result.candidates.collect())
    scores = m.driver_risk_score(f"{scratch}/driver", drivers).collect()
    before = {r.driver_id: r.prediction for r in result.predictions.collect()}
    assert {r.driver_id: r.prediction for r in scores} == before
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in scores)
    assert spark.read.text(f"{scratch}/driver_summary").count() == 1
    assert isinstance(PipelineModel.load(f"{scratch}/driver"), PipelineModel)


def test_credit_scoring_full_grid(spark, sf001):
    result = m.credit_scoring(read_table(spark, sf001, "borrowers"))
    cands = result.candidates.collect()
    assert len(cands) == 96
    assert len({(c.max_depth, c.max_bins, c.min_info_gain) for c in cands}) == 96
    top = max(c.validation_accuracy for c in cands)
    chosen = [c for c in cands if (c.max_depth, c.max_bins, c.min_info_gain) ==
              (result.chosen["maxDepth"], result.chosen["maxBins"], result.chosen["minInfoGain"])]
    assert chosen[0].validation_accuracy == top
    assert result.metrics["accuracy"] >= 0.72
    again = m.credit_scoring(read_table(spark, sf001, "borrowers"))
    assert sorted(tuple(r) for r in again.predictions.collect()) == sorted(
        tuple(r) for r in result.predictions.collect()
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (m.holdout_split_job, m.HOLDOUT_SPLIT_SQL),
        (m.category_index_job, m.CATEGORY_INDEX_SQL),
        (m.credit_feature_table_job, m.CREDIT_FEATURE_TABLE_SQL),
        (m.session_feature_table_job, m.SESSION_FEATURE_TABLE_SQL),
        (m.driver_feature_table_job, m.DRIVER_FEATURE_TABLE_SQL),
    ],
)
def test_preparation_matches_duckdb(spark, sf001, job, sql):
    from tests.helpers import assert_matches_sql

    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "task, table, grid, metric, least",
    [
        ("bot", "web_sessions", None, "class_f1", 0.8),
        ("credit", "borrowers", {"maxDepth": [5], "maxBins": [7]}, "accuracy", 0.72),
        ("driver", "drivers", {"maxDepth": [3], "maxIter": [20]}, "f1", 0.75),
    ],
)
def test_training_and_scoring_share_only_the_saved_model(spark, sf001, scratch, monkeypatch, task, table, grid, metric, least):
    id_col, label, _, categorical, tuned_by, _ = m.SCORING_TASKS[task]
    monkeypatch.setitem(m.SCORING_TASKS, task, (*m.SCORING_TASKS[task][:5], grid))
    rows = read_table(spark, sf001, table)
    train, test = rows.where(F.col(id_col) % 5 != 1), rows.where(F.col(id_col) % 5 == 1)
    _, metrics = m.train_and_score(task, train, test, f"{scratch}/model", f"{scratch}/labelled")
    assert metrics[metric] >= least

    # Rows without a label, each twice, with a category that training never saw.
    odd = test.drop(label).withColumn(categorical[-1], F.lit("made up")).limit(50)
    found, nothing = m.score_table(task, odd.unionAll(odd), f"{scratch}/model", f"{scratch}/unlabelled")
    assert nothing is None and found.columns == ["task", "id", "prediction"]
    by_id = {}
    for r in found.collect():
        by_id.setdefault(r.id, []).append(r.prediction)
    assert sum(map(len, by_id.values())) == 100 and {len(set(v)) for v in by_id.values()} == {1}


@pytest.mark.parametrize(
    "nested, separate, settings, grid, fits",
    [
        (NestedForest, RandomForestClassifier, {"numTrees": 20}, {"maxDepth": [1, 2, 3, 5], "minInfoGain": [0.0, 0.02]}, 2),
        (NestedBoosting, GBTClassifier, {"stepSize": 0.1}, {"maxDepth": [3], "maxIter": [2, 7, 9]}, 1),
    ],
)
def test_nested_candidates_share_a_fit_and_predict_as_separate_ones(spark, sf001, monkeypatch, nested, separate, settings, grid, fits):
    _, rows = m.prepare_features(
        read_table(spark, sf001, "drivers"), "driver_id", m.DRIVER_FEATURES, ["sex", "car_class"], m.DRIVER_LABEL, 5
    )
    rows, fitted = rows.cache(), []
    fit = nested._fit
    monkeypatch.setattr(nested, "_fit", lambda self, data: fitted.append(1) or fit(self, data))
    estimator, plain = nested(seed=7, **settings), separate(seed=7, **settings)
    maps = m._grid(estimator, grid)
    found = dict(estimator.fitMultiple(rows, maps))
    assert len(fitted) == fits and sorted(found) == list(range(len(maps)))
    totals = set()
    for i, params in enumerate(m._grid(plain, grid)):
        expected = plain.fit(rows, params).transform(rows).select("driver_id", F.col("prediction").alias("expected"))
        both = found[i].transform(rows, maps[i]).join(expected, "driver_id")
        assert both.where("prediction is distinct from expected").count() == 0
        totals.add(both.agg(F.sum("prediction")).first()[0])
    assert len(totals) > 2
