"""Benchmark passages planted in documents, whole, cut and with words replaced."""

import random
from itertools import combinations
from math import ceil

import pytest

from texts import prose
from tidewatch.llm import decontaminate


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(k, prose(1000 + k, 40)) for k in range(20)] + [(50, None), (51, ""), (52, "short item"), (0, prose(1000, 40))]
    return spark.createDataFrame(rows, "item_id long, text string")


def planted(seed, item, cut=slice(None), swap=0, before=30):
    words = prose(1000 + item, 40).split()[cut]
    if swap:
        words[3::swap] = ["other"] * len(words[3::swap])
    return f"{prose(seed, before)}, {' '.join(words).upper()}! {prose(seed + 1, 30)}"


def test_finds_planted_passages(documents, benchmark, monkeypatch):
    rows = [(1, planted(1, 3)), (2, planted(2, 4, swap=6)), (3, planted(3, 5, slice(10, 30))), (4, planted(4, 6, slice(20, 40), before=0)),
            (5, planted(5, 7, slice(0, 6))), (6, prose(77, 500)), (7, planted(7, 8, swap=2))]
    for block in (decontaminate.BLOCK, 100):  # one broadcast, and several
        monkeypatch.setattr(decontaminate, "BLOCK", block)
        found = decontaminate.contaminated(documents(rows), benchmark).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 3), (2, 4), (3, 5), (4, 6)}
    assert {r["doc_id"]: (r["start"], r["matched"]) for r in found}[1] == (30, 40)
    kept = decontaminate.keep_clean(documents(rows), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [5, 6, 7]


def test_odd_rows(documents, odd_rows, benchmark):
    docs = documents(odd_rows + [(5, planted(1, 2))])
    kept = decontaminate.keep_clean(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows)
    assert decontaminate.keep_clean(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.contaminated(documents([]), benchmark).count() == 0


def test_runs_without_python(documents, benchmark):
    plan = decontaminate.contaminated(documents([(1, "a")]), benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def overlaps(text, item):
    """(matched, -start) of the best place of ``item`` in ``text``, trying every place."""
    run = min(13, len(item))
    least = run if run < 7 else ceil(0.8 * run)
    best = []
    for start in range(1 - len(item), len(text)):
        same = [text[start + k] == word for k, word in enumerate(item) if 0 <= start + k < len(text)]
        if any(sum(same[k: k + run]) >= least for k in range(len(same) - run + 1)):
            best.append((sum(same), -start))
    return max(best, default=None)


@pytest.mark.parametrize("part", [decontaminate.PART, 1])  # one part a document, and several
def test_agrees_with_trying_every_place(spark, documents, monkeypatch, part):
    monkeypatch.setattr(decontaminate, "PART", part)
    pick = random.Random(3)
    items = {k: [f"w{pick.randrange(60)}" for _ in range(size)] for k, size in enumerate([*range(1, 16), 25, 40, 7, 10, 12] * 3)}
    items[100], items[101] = ["w1"] * 20, ["w1", "w2"] * 9
    texts = {}
    for doc in range(150):
        text = [f"w{pick.randrange(60)}" for _ in range(pick.randrange(30))]
        for _ in range(2):
            part = list(items[pick.choice(list(items))])
            for _ in range(pick.randrange(4)):
                part[pick.randrange(len(part))] = "w0"
            text += part[pick.choice([0, 0, 2]):] + [f"w{pick.randrange(60)}" for _ in range(pick.randrange(9))]
        texts[doc] = text
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    found = decontaminate.contaminated(documents([(k, " ".join(text)) for k, text in texts.items()]), benchmark).collect()
    want = {(doc, k): best for doc, text in texts.items() for k, item in items.items() if (best := overlaps(text, item))}
    assert {(r["doc_id"], r["item_id"]): (r["matched"], -r["start"]) for r in found} == want


@pytest.mark.parametrize("size", range(1, 20))
def test_masks_find_every_accepted_overlap(size):
    run, masks = min(size, 13), decontaminate.masks_for([size])
    replaced = 0 if size < 7 else run - ceil(0.8 * run)
    for gone in combinations(range(run), replaced):
        assert any(all(at + k not in gone for k, bit in enumerate(mask) if bit == "1")
                   for mask in masks for at in range(run - len(mask) + 1))


def test_one_word_over_and_over(spark, documents):
    benchmark = spark.createDataFrame([(1, "go " * 40), (2, "go on " * 20)], "item_id long, text string")
    found = decontaminate.contaminated(documents([(1, "go " * 100_000), (2, "on go " * 50_000)]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): (r["start"], r["matched"]) for r in found} == {(1, 1): (0, 40), (2, 2): (1, 40)}
