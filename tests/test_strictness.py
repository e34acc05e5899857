"""Inputs that only look right: invalid JSON, endless digits, many categories, raw files."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from quarry.plans import models

# Made-up trip line with every field valid.
LINE = "1,2020-03-07 10:00:00,2020-03-07 10:10:00,1,2.5,1,N,10,20,1,9.5,0.5,0.5,1.0,0,0.3,11.8,0"


def test_fleets_count_empty_tail_numbers(spark):
    from quarry.plans.flights import distinct_aircraft_approx

    rows = spark.createDataFrame([("A", ""), ("A", "N1"), ("A", None), ("B", None)], "airline string, tail_number string")
    assert {r.airline: r.aircraft for r in distinct_aircraft_approx(rows).collect()} == {"A": 2, "B": 0}


def test_trees_take_more_categories_than_bins(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier

    rows = spark.range(200).select((F.col("id") % 10).cast("string").alias("kind"), (F.col("id") % 2).cast("double").alias("label"))
    stages = models.feature_stages(rows, ["kind"], ["kind"])
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxBins=4)
    assert Pipeline(stages=[*stages, tree]).fit(rows).transform(rows).count() == 200
