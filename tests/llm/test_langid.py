"""Code lengths against a plain implementation, and accuracy on texts not learnt from."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from texts import prose
from tidewatch.llm import langid


def slow_code_length(sample, text, order=3):
    """Nats of ``text`` by escapes with exclusion, byte by byte."""
    data = langid.START + langid.START.join(t.lower().encode() for t in sample)
    follows = {k: {} for k in range(order + 1)}
    for i in range(3, len(data)):
        for k in range(order + 1):
            follows[k].setdefault(data[i - k:i], Counter())[data[i]] += 1
    coded, total = langid.START + text.lower().encode(), 0.0
    for i in range(3, len(coded)):
        chance, out = 1.0, set()
        for k in range(order, -1, -1):
            seen = {b: n for b, n in follows[k].get(coded[i - k:i], {}).items() if b not in out}
            if coded[i] in seen:
                chance *= seen[coded[i]] / (sum(seen.values()) + len(seen))
                break
            if seen:
                chance *= len(seen) / (sum(seen.values()) + len(seen))
                out |= set(seen)
        else:
            chance /= 256 - len(out)
        total -= math.log(chance)
    return total


def test_code_lengths():
    sample = [prose(k, 30) for k in range(5)]
    model = langid.fit({"aa": sample}, least=1)
    texts = [prose(9, 40), "Ta ko rimesu", "zz ta 9", "x"]
    for text, (found,) in zip(texts, langid.code_lengths(model, texts)):
        assert found == pytest.approx(slow_code_length(sample, text), rel=1e-4)


def test_long_texts_are_scored_whole(monkeypatch):
    model = langid.fit({"aa": [prose(1)], "bb": [prose(1, lang="bb")]}, least=1)
    texts = [prose(2, 500), prose(3, 3), prose(4, 700, "bb")]
    whole = langid.code_lengths(model, texts)
    monkeypatch.setattr(langid, "PIECE", 100)
    assert langid.code_lengths(model, texts) == pytest.approx(whole)


def test_held_out_accuracy(documents, odd_rows):
    rows = [(100 + k, prose(k, 15, lang), lang) for k in range(60) for lang in ("aa", "bb")]
    learn = F.col("doc_id") < 130
    docs = documents(rows + odd_rows)
    found = {r["text"]: r["found"] for r in langid.with_language(docs, learn, "found").collect()}
    assert all(found[text]["lang"] == lang for _, text, lang in rows)
    for text in (None, "", " \n\n\n ", "…!?"):
        assert found[text]["lang"] == "und" and found[text]["score"] == 0
    kept = langid.keep_known(docs, learn)
    assert kept.columns == docs.columns
    assert {None, "", "…!?"}.isdisjoint(r["text"] for r in kept.collect())


def test_nothing_to_learn_from(documents):
    assert langid.with_language(documents([(1, "abc")]), F.lit(True), "found").first()["found"]["lang"] == "und"
    assert langid.keep_known(documents([]), F.lit(True)).count() == 0


def test_sample_is_the_smallest_hashes_of_each_language(documents):
    rows = [(k, prose(k, 5, lang), lang) for k in range(90) for lang in ("aa", "bb")[: 1 + (k % 3 == 0)]]
    docs = documents(rows + rows[:20]).repartition(7)
    found = langid.training_sample(docs, F.col("doc_id") >= 0, per_language=10)
    hashed = docs.select("lang", "text", F.xxhash64("text").alias("hash")).distinct().collect()
    for lang in ("aa", "bb"):
        ranked = sorted((r["hash"], r["text"]) for r in hashed if r["lang"] == lang)
        assert sorted(found[lang]) == sorted(text for _, text in ranked[:10])
