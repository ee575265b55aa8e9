"""The search against all inner products in Python's whole numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import nearest


def expected(rows, every, k):
    good = {i: [math.floor(float(np.float32(x)) * 1024) for x in v] for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in good:
        if q % every == 0:
            scores = sorted((-max(min(sum(a * b for a, b in zip(good[q], v)), 2 ** 63 - 1), -2 ** 63), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def answers(spark, rows, every, k):
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, part string")
    return sorted(map(tuple, nearest.nearest(vectors, F.col("vec_id") % every == 0, k).collect()))


@pytest.mark.parametrize("tile", [1 << 14, 40])
def test_against_all_products(spark, monkeypatch, tile):
    monkeypatch.setattr(nearest, "CANDIDATES", tile)
    monkeypatch.setattr(nearest, "QUERIES", tile // 8)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 6))
    vectors = [(centres[k % 12] * 0.3 + pick.normal(size=6) * 0.05).tolist() for k in range(200)]
    vectors += [vectors[0]] * 15 + [[0.0] * 6, [1.0, -2.0], [0.5, 0.25]]
    vectors += [None, [], [None] + [1.0] * 5, [float("nan")] + [1.0] * 5, [float("-inf")] * 6]
    rows = list(zip((pick.permutation(len(vectors)) - 50).tolist(), vectors)) + [(None, vectors[1])]
    assert answers(spark, rows, 7, 10) == expected(rows, 7, 10)


def test_large_numbers_and_few_rows(spark):
    rows = [(0, [3e4, 7e3]), (1, [3e4, -1e5]), (2, [1e9, 1e9]), (3, [1e9, 1e9 + 64]), (4, [-3e30, 1.0])]
    assert answers(spark, rows, 2, 10) == expected(rows, 2, 10)
    assert answers(spark, [(0, [1.0])], 1, 3) == answers(spark, [], 1, 3) == []


def test_repeated_ids(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (1, [3.0, 0.0]), (0, [1.0, 0.0])]
    assert answers(spark, rows, 10, 5) == [(0, 1, 1, 2048 * 1024)]


def test_elimination_stops_early():
    """In clusters, most candidates are never scored."""
    pick = np.random.default_rng(6)
    vectors = np.floor(1024 * (np.repeat(np.eye(20), 100, axis=0) + pick.normal(size=(2000, 20)) * 0.01))
    pivots = nearest.spread_out(vectors, 32)
    far = np.linalg.norm(vectors[:, None] - pivots, axis=2)
    squares = (vectors ** 2).sum(axis=1)
    limits = (squares + squares[5]) / 2 - np.abs(far - far[5]).max(axis=1) ** 2 / 2 + 1
    found, scores, done = nearest.best(np.arange(2000), vectors, limits, vectors[5], 10)
    assert done < 500 and scores.tolist() == sorted(vectors @ vectors[5], reverse=True)[:10]
