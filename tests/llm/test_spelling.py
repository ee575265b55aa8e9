"""Spelling variants against all pairs of words."""

import random

import pytest

from tidewatch.llm import spelling


def near(a, b):
    """Whether exactly one inserted, deleted or replaced letter tells two words apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, ratio=10):
    found = {}
    for word, n in counts.items():
        others = [(-m, other) for other, m in counts.items() if near(word, other)]
        form = min(others)[1] if others and -min(others)[0] >= ratio * n else None
        found[word] = [form, word, n, len(others), counts[form] if form else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {word: tuple(row) for word, row in found.items()}


def vocabulary(seed, letters="abc", size=400):
    pick = random.Random(seed)
    words = {"".join(pick.choices(letters, k=pick.randint(4, 9))) for _ in range(size)}
    return {word: pick.choice([1, 1, 2, 3, 10, 30, 400, 9000]) for word in sorted(words)}


@pytest.mark.parametrize("counts", [
    vocabulary(1), vocabulary(2, "ab"), vocabulary(3, "aé߀"), {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "baaaaaaaa": 5000},
    {"b" * 20_000: 2, "b" * 20_001: 40}, {}])
def test_against_all_pairs(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.variants(rows).collect()}
    assert found == expected(counts)


def test_vocabulary(documents):
    docs = documents([(1, "Straßen STRAßEN, straßen-bahnen xstraße"), (2, None), (3, ""), (4, "élèvesÉ Élèvesé"), (4, "Bahnen bahnenÿ"), (None, "bahnen1")])
    found = {r["word"]: r["n"] for r in spelling.vocabulary(docs, least_letters=6).collect()}
    assert found == {"straßen": 3, "bahnen": 3}
