"""Links of vectors against all cosines in double precision."""

import numpy as np
import pytest

from tidewatch.llm import embeddings


def test_quantisation_bound():
    vectors = np.random.default_rng(1).normal(size=(300, 20)) ** 3
    whole, factor, error = embeddings.quantise(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    back = whole / factor[:, None]
    assert (np.abs(unit @ unit.T - back @ back.T) <= error[:, None] + (1 + error[:, None]) * error + 1e-12).all()


@pytest.mark.parametrize("block", [embeddings.BLOCK, 50])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(40, 8))
    vectors = [(centres[k % 40] + pick.normal(size=8) * (0.05 + k / 900)).astype(np.float32).tolist() for k in range(240)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], [1.0, 2.0], [2.0, 4.0]]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] * 8]
    ids = pick.permutation(len(vectors) + len(odd)).tolist()
    rows = list(zip(ids, vectors + odd))
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(
        [(*r, "x") for r in rows], "vec_id long, embedding array<float>, root string")).collect()}
    near = {i: [] for i in ids}
    for i, x in rows[:len(vectors)]:
        for j, y in rows[:len(vectors)]:
            if i != j and len(x) == len(y) and np.dot(x, y) / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.9:
                near[i].append(j)
    root, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for i in ids:
            low = min([root[i], *(root[j] for j in near[i])])
            changed, root[i] = changed or low < root[i], low
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(near[i]), root[i], root[i] == i) for i in ids}


def test_empty(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
