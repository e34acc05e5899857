"""Centroid clusters against comparing every vector with every centroid, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from quarry.llm.centroid_clusters import _candidates, centroid_clusters, hilbert_places

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2), (6, 1)])
def test_neighbours_on_the_curve_touch(axes, bits):
    cells = np.stack(np.meshgrid(*[range(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    places = [p.tobytes() for p in hilbert_places(cells, bits)]
    order = sorted(range(len(cells)), key=places.__getitem__)
    assert len(set(places)) == len(cells)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_a_box_keeps_every_nearest_centroid():
    dice = np.random.default_rng(4)
    left = 0
    for _ in range(300):
        centroids = dice.integers(-40, 40, (12, 4))
        vectors = dice.integers(-40, 40, 4) + dice.integers(-5, 5, (20, 4))
        candidates = _candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        assert set(np.nonzero(distances == distances.min(axis=1, keepdims=True))[1]) <= set(candidates)
        left += len(candidates)
    assert left < 300 * 6


def by_comparing_all(rows: list, size: int, clusters: int, rounds: int) -> list[tuple]:
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    code = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=lambda r: (code(r[0]), np.array(r[1], "<i4").tobytes()))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, g in groups.items():
            centroids[k] = [sum(column) // len(g) for column in zip(*g)]
    found = [(i, *nearest(v)[::-1]) for i, v in whole]
    sums = {k: sum(d for _, c, d in found if c == k) for k in range(len(centroids))}
    codes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, sums[k], sum(sums.values()), codes[k]) for i, k, d in found]


@pytest.mark.parametrize("clusters, rounds", [(7, 3), (1, 1), (500, 2)])
def test_clusters_equal_comparing_all(spark, clusters, rounds):
    dice = random.Random(2)
    centres = [[dice.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [float(np.float32(x + dice.gauss(0, 0.1))) for x in dice.choice(centres)]) for i in range(300)]
    rows += rows[:20] + [(1000 + i, rows[0][1]) for i in range(40)] + [(None, rows[1][1])] * 2
    odd = [None, [], [0.5] * 5, [0.5] * 7, [None] + [0.5] * 5, [math.nan] + [0.5] * 5, [-math.inf] + [0.5] * 5, [1e30] * 6]
    table = spark.createDataFrame([(i, v, "x", None) for i, v in rows + [(2000 + i, v) for i, v in enumerate(odd)]], SCHEMA)
    found = [tuple(r) for r in centroid_clusters(table, dimensions=6, clusters=clusters, rounds=rounds).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(found, key=key) == sorted(by_comparing_all(rows, 6, clusters, rounds), key=key)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, "x", None)], SCHEMA)
    assert centroid_clusters(table).collect() == []
    assert centroid_clusters(table.limit(0)).collect() == []
