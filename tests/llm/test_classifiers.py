"""Held-out accuracy of the classifiers on invented texts, and the field's marginals by brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from texts import prose
from tidewatch.llm import quality, toxicity


def test_marginals_against_all_paths():
    pick = np.random.default_rng(0)
    odds, steps = pick.normal(size=(6, 3)), pick.normal(size=(2, 2))
    inside = np.arange(6)[:, None] < np.array([6, 4, 1])
    ahead, behind = toxicity.forward_backward(odds, inside, steps)
    for c, n in enumerate((6, 4, 1)):
        total, marginal = 0.0, np.zeros(n)
        for path in product((0, 1), repeat=n):
            weight = np.exp(np.dot(path, odds[:n, c]) + sum(steps[a, b] for a, b in zip(path, path[1:])))
            total, marginal = total + weight, marginal + weight * np.array(path)
        assert 1 / (1 + np.exp(-(ahead + behind)[:n, c])) == pytest.approx(marginal / total)


@pytest.fixture
def labelled(spark, documents, odd_rows):
    """Every third document holds an invented insult and is written badly."""
    rows = []
    for k in range(600):
        words = prose(k, 40).split()
        if k % 3 == 0:
            words[k % 37] = "grublik" + "aeiou"[k % 5]
            words = [word + "%%%" for word in words]
        rows.append((100 + k, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 1)) for i, _ in rows[:500]] + [(1, None, None), (None, 1, 1), (5, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(rows + odd_rows).withColumn("source", F.lit("x"))
    return docs, labels


def test_toxicity(labelled, odd_rows):
    docs, labels = labelled
    found = toxicity.with_toxicity(docs, labels, F.col("doc_id") < 400).collect()
    assert len(found) == 600 + len(odd_rows)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in found:
        bad = (r["doc_id"] or 0) >= 100 and r["doc_id"] % 3 == 1
        assert (r["score"] >= 0.3) == bad and 0 <= r["score"] <= 1
        assert [texts[r["doc_id"]][s["start"]:s["end"]][:7] for s in r["spans"]] == ["grublik"] * bad
    nothing = toxicity.with_toxicity(docs, labels.limit(0), F.lit(True))
    assert nothing.where("score >= 0.3").count() == 0


def test_quality(labelled, odd_rows):
    docs, labels = labelled
    found = quality.with_quality(docs, labels, F.col("doc_id") < 400).collect()
    assert len(found) == 600 + len(odd_rows)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 != 1) for r in found if (r["doc_id"] or 0) >= 100)
    assert quality.with_quality(docs, labels.limit(0), F.lit(True)).count() == len(found)
    assert quality.with_quality(docs.limit(0), labels, F.lit(True)).count() == 0
