"""Tree classifiers that fit the nested candidates of a tuning grid once.

With the same seed and settings, a forest of depth 3 is the top of the forest
of depth 5, and 20 boosting iterations are the first 20 of 30. So of the
candidates that differ in this one setting only the largest is fitted, and the
others are read from its trees. Their predictions are those of separate fits.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quarry.session import work_dir

Tree = dict[int, Row]


def _leaves(tree: Tree, depth: int, at: int = 0) -> list[Row]:
    """For every leaf, from left to right, the node that a row in it reaches within ``depth`` levels.

    Spark joins leaves that predict the same, so that is done here too.
    """
    node = tree[at]
    if node.leftChild < 0:
        return [node]
    left, right = (_leaves(tree, depth - 1, child) for child in (node.leftChild, node.rightChild))
    reached = {leaf.id: leaf.prediction for leaf in left + right}
    if depth <= 0 or (len(reached) == 2 and len(set(reached.values())) == 1):
        return [node] * len(left + right)
    return left + right


def _sum_of_leaves(values: list[list[float]]) -> str:
    """SQL for the sum over trees of the value of the leaf that a row is in."""
    return " + ".join(
        f"array({', '.join(f'{v!r}D' for v in tree)})[cast(leaves[{t}] as int)]" for t, tree in enumerate(values)
    )


class _Smaller(Model):
    """A candidate read from the trees of a larger one.

    ``score`` is SQL over the ``leaves`` that a row is in, and ``prediction`` is SQL over the ``score``.
    """

    def __init__(self, larger: Model, score: str, prediction: str) -> None:
        super().__init__()
        self.larger, self.score, self.prediction = larger, score, prediction

    def _transform(self, dataset: DataFrame) -> DataFrame:
        in_leaves = self.larger.transform(dataset).select(*dataset.columns, vector_to_array("leaves").alias("leaves"))
        scored = in_leaves.select(*dataset.columns, F.expr(self.score).alias("score"))
        return scored.select(*dataset.columns, F.expr(self.prediction).alias("prediction"))


def _fit_largest(
    estimator, name: str, smaller: Callable[[Model, list[Tree], int], Model], dataset: DataFrame, maps: list[dict]
) -> Iterator[tuple[int, Model]]:
    """The models of all parameter maps; those that differ only in ``name`` share one fit."""
    nested = estimator.getParam(name)
    value = lambda i: maps[i].get(nested, estimator.getOrDefault(nested))
    others = lambda i: frozenset((p, v) for p, v in maps[i].items() if p != nested)
    largest: dict[frozenset, int] = {}
    for i in sorted(range(len(maps)), key=value):
        largest[others(i)] = i
    locks = {i: threading.Lock() for i in largest.values()}
    fitted: dict[int, tuple[Model, list[Tree]]] = {}

    def fit(i: int) -> tuple[Model, list[Tree]]:
        model = estimator.fit(dataset, maps[i]).setLeafCol("leaves")
        path = work_dir(dataset.sparkSession, "trees")
        model.write().save(path)
        trees: list[Tree] = [{} for _ in range(model.getNumTrees)]
        for row in dataset.sparkSession.read.parquet(f"{path}/data").collect():
            trees[row.treeID][row.nodeData.id] = row.nodeData
        return model, trees

    def candidate(i: int) -> tuple[int, Model]:
        whole = largest[others(i)]
        with locks[whole]:
            if whole not in fitted:
                fitted[whole] = fit(whole)
        model, trees = fitted[whole]
        return i, model if value(i) == value(whole) else smaller(model, trees, value(i))

    # Tuning threads take candidates at the same time, which a map allows and a generator does not.
    return map(candidate, range(len(maps)))


class NestedForest(RandomForestClassifier):
    """A random forest whose tuning fits candidates of all depths once."""

    def fitMultiple(self, dataset: DataFrame, paramMaps: list[dict]) -> Iterator[tuple[int, Model]]:
        def smaller(model: Model, trees: list[Tree], depth: int) -> Model:
            leaves = [_leaves(tree, depth) for tree in trees]
            share = lambda node, c: node.impurityStats[c] / (sum(node.impurityStats) or 1)
            votes = ", ".join(
                _sum_of_leaves([[share(node, c) for node in tree] for tree in leaves]) for c in range(model.numClasses)
            )
            return _Smaller(model, f"array({votes})", "double(array_position(score, array_max(score)) - 1)")

        return _fit_largest(self, "maxDepth", smaller, dataset, paramMaps)


class NestedBoosting(GBTClassifier):
    """Boosted trees whose tuning fits candidates of all numbers of iterations once."""

    def fitMultiple(self, dataset: DataFrame, paramMaps: list[dict]) -> Iterator[tuple[int, Model]]:
        def smaller(model: Model, trees: list[Tree], iterations: int) -> Model:
            used = zip(trees[:iterations], model.treeWeights)
            values = [[weight * leaf.prediction for leaf in _leaves(tree, len(tree))] for tree, weight in used]
            return _Smaller(model, _sum_of_leaves(values), "double(score > 0)")

        return _fit_largest(self, "maxIter", smaller, dataset, paramMaps)
