"""Column helpers agree with plain Python on generated inputs."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import  round_like_python, safe_corr

INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
NUM_RE = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")

money = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
field_text = st.text(alphabet=" +-.eE0123456789xa_\t", max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(money, min_size=1, max_size=200))
def test_rounding_matches_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_like_python(F.col("v"), 2)).collect()]
    for v, g in zip(values, got):
        expected = round(v, 2)
        assert g == (0.0 if expected == 0 else expected), (v, g, expected)


def test_safe_corr_matches_pearson(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    x = rng.integers(1, 8, 50).astype(float)
    y = 3 * x + rng.normal(0, 2, 50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = df.select(safe_corr(F.col("y"), F.col("x"))).first()[0]
    assert math.isclose(got, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-12)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c", None]),
            st.one_of(st.none(), st.integers(-3, 3).map(float), money),
        ),
        min_size=1,
        max_size=120,
    )
)
def test_grouped_median_matches_statistics_median(spark, rows):
    import statistics

    from quarry.operators import grouped_median

    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in grouped_median(df, ["g"], "v", "m").collect()}
    assert got == {r.g: r.m for r in grouped_median(df, ["g"], "v", "m", large_groups=True).collect()}
    for g in {k for k, _ in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if values:
            assert math.isclose(got[g], statistics.median(values), rel_tol=1e-12, abs_tol=1e-9)
        else:
            assert g not in got


def test_median_ranges_keep_the_order_of_all_doubles(spark):
    from quarry.operators.quantiles import _value_range

    values = [float("-inf"), -1e308, -2.5, -1.0, -1e-320, -0.0, 0.0, 5e-324, 0.1, 0.999, 1.0, 1.001, 7e9, 1e308, float("inf"), float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    ranges = [r[0] for r in df.orderBy("i").select(_value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges) and ranges[5] == ranges[6]
