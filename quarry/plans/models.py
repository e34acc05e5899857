"""Model pipelines: credit scoring, bot detection, accident risk and disease
progression, on Spark ML.

Every model table is split by id, not at random: a row is held out for test
when its id is divisible by the table's modulus (5 for the classifiers, 4
for the regression), so the split is the same on every run and every
cluster. Category indexes number values by falling frequency among train
rows only (ties by value), and values never seen in training get the next
number instead of failing.

Tuning uses ``TrainValidationSplit`` with a fixed seed and runs candidates in
parallel; the winner is refitted on all train rows. Metrics come from one
confusion-matrix aggregation rather than one scoring pass per metric.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import count_where
from quarry.operators import case_flags
from quarry.operators.nested_trees import NestedBoosting, NestedForest
from quarry.session import checkpoint_root
from quarry.sources import read_table, write_parquet

log = logging.getLogger(__name__)

SEED = 42
TUNING_PARALLELISM = 8

# Credit scoring: features in order, the label, and the tuning grid.
CREDIT_FEATURES = [
    "age",
    "salary",
    "successfully_credit_completed",
    "credit_completed_amount",
    "active_credits",
    "active_credits_amount",
    "credit_amount",
    "married",
    "sex",
]
CREDIT_LABEL = "is_credit_closed"
CREDIT_GRID = {
    "maxDepth": [2, 3, 4, 5],
    "maxBins": [4, 5, 6, 7],
    "minInfoGain": [0.001, 0.01, 0.05, 0.1, 0.15, 0.3],
}

# Bot detection: session features (orders placed are deliberately left out).
SESSION_FEATURES = [
    "duration",
    "item_info_events",
    "select_item_events",
    "events_per_min",
    "user_type",
    "platform",
]
SESSION_LABEL = "is_bot"

# Accident risk: driver features, label and tuning grid.
DRIVER_FEATURES = [
    "age",
    "sex",
    "car_class",
    "driving_experience",
    "speeding_penalties",
    "parking_penalties",
    "total_car_accident",
]
DRIVER_LABEL = "has_car_accident"
DRIVER_GRID = {"maxDepth": [3, 5], "maxIter": [20, 30], "maxBins": [16, 32]}

# Disease progression: features, target and the elastic-net penalty.
PATIENT_FEATURES = ["age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6"]
PATIENT_LABEL = "progression"
PROGRESSION_ALPHA = 0.35
PROGRESSION_L1_RATIO = 0.72


def split_label(id_col: str, modulus: int) -> Column:
    """'test' when the id is divisible by ``modulus``, else 'train'."""
    return case_flags([(F.col(id_col) % modulus == 0, "test")], "train")


def feature_stages(
    df: DataFrame, features: list[str], categorical: list[str], vector_col: str = "features"
) -> list:
    """Preparation stages: booleans as 0/1, categories indexed, one vector.

    ``features`` gives the order of the vector; names listed in
    ``categorical`` are replaced by their frequency index.
    """
    stages: list = []
    types = dict(df.dtypes)
    booleans = [c for c in features if types.get(c) == "boolean"]
    if booleans:
        casts = ", ".join(f"CAST(`{c}` AS INT) AS `{c}__int`" for c in booleans)
        stages.append(SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"))
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=categorical,
                outputCols=[f"{c}__index" for c in categorical],
                stringOrderType="frequencyDesc",
                handleInvalid="keep",
            )
        )
        # An expression drops the list of categories that the indexer attaches.
        # Trees then split indexes as numbers, and any number of categories fits their bins.
        numbers = ", ".join(f"`{c}__index` + 0D AS `{c}__number`" for c in categorical)
        stages.append(SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"))
    ordered = [
        f"{c}__number" if c in categorical else f"{c}__int" if c in booleans else c
        for c in features
    ]
    stages.append(VectorAssembler(inputCols=ordered, outputCol=vector_col))
    return stages


def prepare_features(
    df: DataFrame,
    id_col: str,
    features: list[str],
    categorical: list[str],
    label: str,
    modulus: int,
) -> tuple[PipelineModel, DataFrame]:
    """Fit preparation on train rows only; return it and every row prepared.

    Prepared rows carry the id, ``split``, the ``features`` vector and a
    double ``label``.
    """
    with_split = df.withColumn("split", split_label(id_col, modulus))
    prep = Pipeline(stages=feature_stages(df, features, categorical)).fit(
        with_split.where(F.col("split") == "train")
    )
    prepared = prep.transform(with_split).select(
        id_col, "split", "features", F.col(label).cast("double").alias("label")
    )
    return prep, prepared


def feature_table(
    df: DataFrame,
    id_col: str,
    features: list[str],
    categorical: list[str],
    label: str,
    modulus: int = 5,
) -> DataFrame:
    """Feature rows as ``(id, split, features array<double>, label)``."""
    _, prepared = prepare_features(df, id_col, features, categorical, label, modulus)
    return prepared.select(
        id_col, "split", vector_to_array("features").alias("features"), "label"
    )


def category_index(df: DataFrame, column: str, id_col: str, modulus: int = 5) -> DataFrame:
    """Frequency index of a category over train rows, as the pipelines number it.

    ``rows`` is the value's train-row count; the index orders values by
    falling count, ties by value. The window runs over the distinct values
    only, which are few for any column used as a category.
    """
    counts = (
        df.where(split_label(id_col, modulus) == "train")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.orderBy(F.desc("rows"), F.asc(column))
    return counts.select(
        column, "rows", (F.row_number().over(order) - 1).cast("double").alias("category_index")
    ).orderBy("category_index")


def classification_metrics(
    predictions: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall in one row.

    Built from a single confusion-matrix aggregation (one row per label and
    predicted class), so the predictions are scanned once.
    """
    cm = predictions.groupBy(
        F.col(label).alias("y"), F.col(prediction).alias("p")
    ).agg(F.count(F.lit(1)).alias("n"))
    actual = cm.groupBy("y").agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("p").alias("y")).agg(F.sum("n").alias("predicted"))
    hits = cm.where(F.col("y") == F.col("p")).select("y", F.col("n").alias("tp"))
    per_class = (
        actual.join(predicted, "y", "left")
        .join(hits, "y", "left")
        .fillna(0, ["predicted", "tp"])
        .select(
            "support",
            "tp",
            F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0)).alias("precision"),
            F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).alias("recall"),
        )
        .withColumn(
            "f1",
            F.coalesce(
                F.try_divide(
                    2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")
                ),
                F.lit(0.0),
            ),
        )
    )
    total = F.sum("support")
    return per_class.agg(
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum("tp") / total).alias("accuracy"),
    )


def class_f1(predictions: DataFrame, label: str = "label", positive: float = 1.0) -> float | None:
    """F1 of one class (label against prediction); None with no such rows."""
    y, p = F.col(label), F.col("prediction")
    row = predictions.agg(
        count_where((y == positive) & (p == positive)).alias("tp"),
        count_where((y != positive) & (p == positive)).alias("fp"),
        count_where((y == positive) & (p != positive)).alias("fn"),
    ).first()
    denom = 2 * row.tp + row.fp + row.fn
    return None if denom == 0 else 2 * row.tp / denom


def _grid(estimator, grid: dict[str, list]) -> list:
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(estimator.getParam(name), values)
    return builder.build()


def _candidates(tuned, grid: dict[str, list], names: dict[str, str], metric: str):
    rows = []
    for params, score in zip(tuned.getEstimatorParamMaps(), tuned.validationMetrics):
        by_name = {p.name: v for p, v in params.items()}
        rows.append(tuple(by_name[k] for k in grid) + (float(score),))
    spark = SparkSession.getActiveSession()
    cols = ", ".join(f"{names[k]} {'double' if k == 'minInfoGain' else 'int'}" for k in grid)
    return spark.createDataFrame(rows, f"{cols}, {metric} double")


@dataclass
class TuningResult:
    """Outcome of a tuned classifier."""

    model: object
    predictions: DataFrame
    candidates: DataFrame
    chosen: dict
    metrics: dict = field(default_factory=dict)


def credit_scoring(
    borrowers: DataFrame,
    features: list[str] | None = None,
    grid: dict[str, list] | None = None,
    seed: int = SEED,
    parallelism: int = TUNING_PARALLELISM,
) -> TuningResult:
    """Tune a random forest for loan repayment by validation accuracy.

    Candidates are 20-tree Gini forests over ``grid`` (by default maxDepth
    2-5, maxBins 4-7 and six minInfoGain values: 96 in all), compared on a
    seeded 80/20 split of the train rows; the best is refitted on all train
    rows and predicts the test rows.
    """
    grid = grid or CREDIT_GRID
    _, prepared = prepare_features(
        borrowers, "client_id", features or CREDIT_FEATURES, ["sex"], CREDIT_LABEL, 5
    )
    train = prepared.where(F.col("split") == "train").cache()
    rf = NestedForest(numTrees=20, impurity="gini", seed=seed)
    tvs = TrainValidationSplit(
        estimator=rf,
        estimatorParamMaps=_grid(rf, grid),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        trainRatio=0.8,
        seed=seed,
        parallelism=parallelism,
    )
    try:
        tuned = tvs.fit(train)
    finally:
        train.unpersist()
    best = tuned.bestModel
    predictions = best.transform(prepared.where(F.col("split") == "test"))
    chosen = {k: best.getOrDefault(best.getParam(k)) for k in grid}
    scored = predictions.select("client_id", "label", "prediction")
    metrics = classification_metrics(scored).first().asDict()
    log.info("credit scoring: chose %s, test accuracy %.4f", chosen, metrics["accuracy"])
    candidates = _candidates(
        tuned, grid, {"maxDepth": "max_depth", "maxBins": "max_bins", "minInfoGain": "min_info_gain"},
        "validation_accuracy",
    )
    return TuningResult(best, scored.select("client_id", "prediction"), candidates, chosen, metrics)


def bot_pipeline(df: DataFrame, seed: int = SEED) -> Pipeline:
    """Indexing, assembly and a default random forest (20 trees, depth 5,
    32 bins, Gini) as one pipeline."""
    rf = RandomForestClassifier(
        numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=seed, labelCol=SESSION_LABEL
    )
    return Pipeline(
        stages=feature_stages(df, SESSION_FEATURES, ["user_type", "platform"]) + [rf]
    )


def bot_detection_train(web_sessions: DataFrame, model_path: str, seed: int = SEED) -> DataFrame:
    """Fit the session classifier on train rows and save it, overwriting.

    Returns one row: the train rows used and F1 of the bot class on the test
    rows, scored with the model as reloaded from ``model_path``.
    """
    split = split_label("session_id", 5)
    train = web_sessions.where(split == "train")
    model = bot_pipeline(web_sessions, seed).fit(train)
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    f1 = class_f1(reloaded.transform(web_sessions.where(split == "test")), label=SESSION_LABEL)
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(train.count(), f1)], "train_rows bigint, test_f1 double")


def bot_detection_score(
    spark: SparkSession, model_path: str, sessions: DataFrame, output_path: str
) -> tuple[DataFrame, float | None]:
    """Score sessions with the saved model and write ``(session_id, prediction)``.

    The output folder must not exist yet. Returns the written predictions and,
    when the input carries labels, F1 of the bot class.
    """
    model = PipelineModel.load(model_path)
    scored = model.transform(sessions)
    if SESSION_LABEL in sessions.columns:
        # Written and compared with the labels, but scored once.
        checkpoint_root(spark)
        scored = scored.select("session_id", SESSION_LABEL, "prediction").checkpoint()
    write_parquet(scored.select("session_id", "prediction"), output_path, mode="error")
    f1 = None
    if SESSION_LABEL in sessions.columns:
        f1 = class_f1(scored, label=SESSION_LABEL)
        log.info("bot detection: F1 of the bot class %.4f", f1 if f1 is not None else float("nan"))
    return spark.read.parquet(output_path), f1


def driver_risk(
    drivers: DataFrame,
    model_path: str,
    grid: dict[str, list] | None = None,
    seed: int = SEED,
    parallelism: int = TUNING_PARALLELISM,
    features: list[str] | None = None,
) -> TuningResult:
    """Tune boosted trees for accident risk by weighted F1, save the whole.

    Candidates are binary boosted trees (step 0.1, logistic loss) over
    ``grid`` (maxDepth 3/5 x maxIter 20/30 x maxBins 16/32 by default),
    compared on a seeded 80/20 split of train rows; the best is refitted on
    all train rows. Preparation and model are saved together, overwriting,
    with a summary of parameters, features, input columns, target and stages.
    ``features`` replaces the default list (which includes lifetime accident
    counts; drop them when they would leak the label).
    """
    grid = grid or DRIVER_GRID
    features = features or DRIVER_FEATURES
    categorical = [c for c in ("sex", "car_class") if c in features]
    prep, prepared = prepare_features(
        drivers, "driver_id", features, categorical, DRIVER_LABEL, 5
    )
    train = prepared.where(F.col("split") == "train").cache()
    gbt = NestedBoosting(stepSize=0.1, lossType="logistic", seed=seed)
    tvs = TrainValidationSplit(
        estimator=gbt,
        estimatorParamMaps=_grid(gbt, grid),
        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
        trainRatio=0.8,
        seed=seed,
        parallelism=parallelism,
    )
    try:
        tuned = tvs.fit(train)
    finally:
        train.unpersist()
    best = tuned.bestModel
    whole = PipelineModel(stages=list(prep.stages) + [best])
    whole.write().overwrite().save(model_path)
    chosen = {k: best.getOrDefault(best.getParam(k)) for k in grid}
    scored = best.transform(prepared.where(F.col("split") == "test")).select(
        "driver_id", "label", "prediction"
    )
    metrics = classification_metrics(scored).first().asDict()
    summary = {
        "params": chosen,
        "features": features,
        "input_columns": drivers.columns,
        "target": DRIVER_LABEL,
        "stages": [type(s).__name__ for s in whole.stages],
        "metrics": metrics,
    }
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{model_path.rstrip('/')}_summary")
    log.info("driver risk: %s", summary)
    candidates = _candidates(
        tuned, grid, {"maxDepth": "max_depth", "maxIter": "max_iter", "maxBins": "max_bins"},
        "validation_f1",
    )
    return TuningResult(whole, scored, candidates, chosen, metrics)


def driver_risk_score(model_path: str, drivers: DataFrame) -> DataFrame:
    """Predicted class and accident probability for each held-out driver."""
    model = PipelineModel.load(model_path)
    test = drivers.where(split_label("driver_id", 5) == "test")
    return model.transform(test).select(
        "driver_id",
        "prediction",
        vector_to_array("probability")[1].alias("probability"),
    )


# Settings of the jobs that train on one table and score another: id, label, features,
# categories, and the metric that tuning maximises over a grid (none: no tuning).
SCORING_TASKS = {
    "credit": ("client_id", CREDIT_LABEL, CREDIT_FEATURES, ["sex"], "accuracy", CREDIT_GRID),
    "bot": ("session_id", SESSION_LABEL, SESSION_FEATURES, ["user_type", "platform"], None, None),
    "driver": ("driver_id", DRIVER_LABEL, DRIVER_FEATURES, ["sex", "car_class"], "f1", DRIVER_GRID),
}


def train_classifier(
    task: str, train: DataFrame, model_path: str, seed: int = SEED, parallelism: int = TUNING_PARALLELISM
) -> PipelineModel:
    """Fit a task's classifier on every row of ``train`` and save it whole, overwriting.

    ``task`` is ``credit``, ``bot`` or ``driver``. Tuned tasks compare their
    candidates on a fifth of the rows and refit the best on all. Preparation
    and model are saved as one pipeline, which numbers categories as ``train``
    has them and takes unseen ones.
    """
    _, label, features, categorical, metric, grid = SCORING_TASKS[task]
    prep = Pipeline(stages=feature_stages(train, features, categorical)).fit(train)
    rows = prep.transform(train).select("features", F.col(label).cast("double").alias("label")).cache()
    if task == "driver":
        classifier = NestedBoosting(stepSize=0.1, lossType="logistic", seed=seed)
    else:
        classifier = NestedForest(numTrees=20, impurity="gini", seed=seed)
    try:
        if metric:
            tuned = TrainValidationSplit(
                estimator=classifier,
                estimatorParamMaps=_grid(classifier, grid),
                evaluator=MulticlassClassificationEvaluator(metricName=metric),
                trainRatio=0.8,
                seed=seed,
                parallelism=parallelism,
            )
            model = tuned.fit(rows).bestModel
        else:
            model = classifier.fit(rows)
    finally:
        rows.unpersist()
    whole = PipelineModel(stages=list(prep.stages) + [model])
    whole.write().overwrite().save(model_path)
    return whole


def score_table(task: str, test: DataFrame, model_path: str, output_path: str) -> tuple[DataFrame, dict | None]:
    """Predict every row of ``test`` with the saved model and write ``(task, id, prediction)``.

    Repeated rows stay. Returns the written predictions and, when the table has
    labels, the task's metrics: those of :func:`classification_metrics` and the
    F1 of class 1.
    """
    id_col, label = SCORING_TASKS[task][:2]
    scored = PipelineModel.load(model_path).transform(test)
    columns = [F.lit(task).alias("task"), F.col(id_col).cast("long").alias("id"), "prediction"]
    if label not in test.columns:
        write_parquet(scored.select(columns), output_path)
        return test.sparkSession.read.parquet(output_path), None
    # Written and compared with the labels, but scored once.
    checkpoint_root(test.sparkSession)
    found = scored.select(*columns, F.col(label).cast("double").alias("label")).checkpoint()
    write_parquet(found.drop("label"), output_path)
    known = found.where("label is not null")
    metrics = classification_metrics(known).first().asDict() | {"class_f1": class_f1(known)}
    log.info("%s: %s", task, metrics)
    return test.sparkSession.read.parquet(output_path), metrics


def train_and_score(
    task: str, train: DataFrame, test: DataFrame, model_path: str, output_path: str
) -> tuple[DataFrame, dict | None]:
    """Train on the caller's table and predict a separate one; they share only the saved model."""
    train_classifier(task, train, model_path)
    return score_table(task, test, model_path, output_path)


@dataclass
class RegressionResult:
    """Elastic-net fit with its penalty and hold-out metrics."""

    model: object
    alpha: float
    l1_ratio: float
    train: DataFrame
    test: DataFrame


def progression_fit(
    patients: DataFrame,
    alpha: float = PROGRESSION_ALPHA,
    l1_ratio: float = PROGRESSION_L1_RATIO,
    modulus: int = 4,
) -> RegressionResult:
    """Elastic net minimising (1/2n)·Σ(y − b − x·w)² + α·ρ·|w|₁ + ½·α·(1−ρ)·|w|².

    Spark scales the label by its standard deviation σ before applying the
    penalty, so the same objective is reached with regParam
    α·(ρ + (1 − ρ)·σ), elasticNetParam α·ρ / regParam and no feature
    standardisation. The normal-equation solver makes one distributed pass
    for the Gram matrix; the small optimisation then runs on the driver.
    """
    data = VectorAssembler(inputCols=PATIENT_FEATURES, outputCol="features").transform(
        patients.withColumn("split", split_label("patient_id", modulus))
    )
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    sigma = train.agg(F.stddev_pop(PATIENT_LABEL)).first()[0]
    reg = alpha * (l1_ratio + (1 - l1_ratio) * sigma)
    lr = LinearRegression(
        featuresCol="features",
        labelCol=PATIENT_LABEL,
        regParam=reg,
        elasticNetParam=alpha * l1_ratio / reg,
        standardization=False,
        fitIntercept=True,
        solver="normal",
        maxIter=10_000,
        tol=1e-12,
    )
    model = lr.fit(train)
    return RegressionResult(model, alpha, l1_ratio, train, test)


def regression_metrics(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R² (around the scored rows' own mean) in one pass."""
    err = F.col(label) - F.col(prediction)
    agg = predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("__rss"),
        (F.count(F.col(label)) * F.var_pop(label)).alias("__tss"),
    )
    return agg.select("rmse", "mae", (1 - F.try_divide(F.col("__rss"), F.col("__tss"))).alias("r2"))


# Jobs over a root folder of tables.


def credit_feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(
        read_table(spark, root, "borrowers"), "client_id", CREDIT_FEATURES, ["sex"], CREDIT_LABEL
    )


def session_feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(
        read_table(spark, root, "web_sessions"),
        "session_id",
        SESSION_FEATURES,
        ["user_type", "platform"],
        SESSION_LABEL,
    )


def driver_feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(
        read_table(spark, root, "drivers"),
        "driver_id",
        DRIVER_FEATURES,
        ["sex", "car_class"],
        DRIVER_LABEL,
    )


def category_index_job(spark: SparkSession, root: str) -> DataFrame:
    return category_index(read_table(spark, root, "drivers"), "car_class", "driver_id")


def credit_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_scoring(read_table(spark, root, "borrowers")).predictions


def credit_tuning_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_scoring(read_table(spark, root, "borrowers")).candidates


def bot_detection_train_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.session import work_dir

    return bot_detection_train(read_table(spark, root, "web_sessions"), work_dir(spark, "bot-model"))


def bot_detection_score_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.session import work_dir

    sessions = read_table(spark, root, "web_sessions")
    model_path = work_dir(spark, "bot-model")
    bot_detection_train(sessions, model_path)
    test = sessions.where(split_label("session_id", 5) == "test")
    predictions, _ = bot_detection_score(spark, model_path, test, work_dir(spark, "bot-predictions"))
    return predictions


def driver_risk_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.session import work_dir

    result = driver_risk(read_table(spark, root, "drivers"), work_dir(spark, "driver-model"))
    m, c = result.metrics, result.chosen
    return spark.createDataFrame(
        [(m["f1"], m["weighted_precision"], m["weighted_recall"], m["accuracy"],
          c["maxDepth"], c["maxIter"], c["maxBins"])],
        "f1 double, weighted_precision double, weighted_recall double, accuracy double, "
        "max_depth int, max_iter int, max_bins int",
    )


def driver_tuning_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.session import work_dir

    return driver_risk(read_table(spark, root, "drivers"), work_dir(spark, "driver-model")).candidates


def driver_risk_score_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.session import work_dir

    drivers = read_table(spark, root, "drivers")
    model_path = work_dir(spark, "driver-model")
    driver_risk(drivers, model_path)
    return driver_risk_score(model_path, drivers)


def progression_report(patients: DataFrame) -> tuple[RegressionResult, dict]:
    """Fit the progression model and record its penalty with its hold-out
    metrics (``alpha``, ``l1_ratio``, ``rmse``, ``mae``, ``r2``)."""
    fit = progression_fit(patients)
    metrics = regression_metrics(fit.model.transform(fit.test), PATIENT_LABEL).first().asDict()
    record = {"alpha": fit.alpha, "l1_ratio": fit.l1_ratio, **metrics}
    log.info("progression: %s", record)
    return fit, record


def progression_regression_job(spark: SparkSession, root: str) -> DataFrame:
    _, record = progression_report(read_table(spark, root, "patients"))
    return spark.createDataFrame(
        [(record["rmse"], record["mae"], record["r2"])], "rmse double, mae double, r2 double"
    )


def progression_coefficients_job(spark: SparkSession, root: str) -> DataFrame:
    fit = progression_fit(read_table(spark, root, "patients"))
    rows = [("intercept", float(fit.model.intercept))] + [
        (name, float(w)) for name, w in zip(PATIENT_FEATURES, fit.model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, value double")


def progression_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    fit = progression_fit(read_table(spark, root, "patients"))
    return fit.model.transform(fit.test).select("patient_id", "prediction")


def _split_counts(df: DataFrame, table: str, id_col: str, modulus: int, label: str | None):
    positives = count_where(F.col(label) == 1) if label else F.lit(None).cast("bigint")
    return df.groupBy(split_label(id_col, modulus).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), positives.alias("positives")
    ).select(F.lit(table).alias("table_name"), "split", "rows", "positives")


def holdout_split_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        _split_counts(read_table(spark, root, "borrowers"), "borrowers", "client_id", 5, CREDIT_LABEL),
        _split_counts(read_table(spark, root, "web_sessions"), "web_sessions", "session_id", 5, SESSION_LABEL),
        _split_counts(read_table(spark, root, "drivers"), "drivers", "driver_id", 5, DRIVER_LABEL),
        _split_counts(read_table(spark, root, "patients"), "patients", "patient_id", 4, None),
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB SQL stating the deterministic preparation results, over the tables
# as views.


def _feature_table_sql(
    table: str, id_col: str, features: list[str], categorical: list[str], label: str,
    booleans: tuple[str, ...] = (), modulus: int = 5,
) -> str:
    train = f"{id_col} % {modulus} <> 0"
    ctes = []
    joins = []
    items = []
    for c in categorical:
        ctes.append(
            f"idx_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS i "
            f"FROM {table} WHERE {train} GROUP BY {c})"
        )
        joins.append(f"LEFT JOIN idx_{c} ON t.{c} = idx_{c}.v")
    for f in features:
        if f in categorical:
            items.append(f"CAST(coalesce(idx_{f}.i, (SELECT count(*) FROM idx_{f})) AS DOUBLE)")
        elif f in booleans:
            items.append(f"CAST(CAST(t.{f} AS INTEGER) AS DOUBLE)")
        else:
            items.append(f"CAST(t.{f} AS DOUBLE)")
    return f"""
WITH {", ".join(ctes)}
SELECT t.{id_col},
       CASE WHEN t.{id_col} % {modulus} = 0 THEN 'test' ELSE 'train' END AS split,
       [{", ".join(items)}] AS features,
       CAST(t.{label} AS DOUBLE) AS label
FROM {table} t {" ".join(joins)}
"""


CREDIT_FEATURE_TABLE_SQL = _feature_table_sql(
    "borrowers", "client_id", CREDIT_FEATURES, ["sex"], CREDIT_LABEL, booleans=("married",)
)
SESSION_FEATURE_TABLE_SQL = _feature_table_sql(
    "web_sessions", "session_id", SESSION_FEATURES, ["user_type", "platform"], SESSION_LABEL
)
DRIVER_FEATURE_TABLE_SQL = _feature_table_sql(
    "drivers", "driver_id", DRIVER_FEATURES, ["sex", "car_class"], DRIVER_LABEL
)

CATEGORY_INDEX_SQL = """
SELECT car_class, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, car_class) - 1 AS DOUBLE) AS category_index
FROM drivers WHERE driver_id % 5 <> 0
GROUP BY car_class ORDER BY category_index
"""

HOLDOUT_SPLIT_SQL = """
SELECT 'borrowers' AS table_name, CASE WHEN client_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       count(*) AS rows, count(*) FILTER (WHERE is_credit_closed = 1) AS positives
FROM borrowers GROUP BY 2
UNION ALL
SELECT 'web_sessions', CASE WHEN session_id % 5 = 0 THEN 'test' ELSE 'train' END,
       count(*), count(*) FILTER (WHERE is_bot = 1)
FROM web_sessions GROUP BY 2
UNION ALL
SELECT 'drivers', CASE WHEN driver_id % 5 = 0 THEN 'test' ELSE 'train' END,
       count(*), count(*) FILTER (WHERE has_car_accident = 1)
FROM drivers GROUP BY 2
UNION ALL
SELECT 'patients', CASE WHEN patient_id % 4 = 0 THEN 'test' ELSE 'train' END,
       count(*), CAST(NULL AS BIGINT)
FROM patients GROUP BY 2
"""
