"""Document quality by co-training two classifiers on separate views.

One classifier sees the text: shapes of its words, repetition, letters and signs. The other
sees what is known about the page: source, language, length and layout. Each round, either
labels the unlabelled documents it is surest of for the other. At the end a third fit, on
labelled documents that neither has seen, calibrates and combines the two.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.samples import labelled

SHAPES, SOURCES = 64, 32
KNOWN = 400_000


class _Shapes(dict):
    """The group of each word's shape: its letters, digits and signs, runs shortened."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        shape = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "0", word))
        self[word] = group = zlib.crc32(re.sub(r"(.)\1+", r"\1", shape).encode()) % SHAPES
        return group


def text_view(texts: list[str], shapes: _Shapes) -> np.ndarray:
    """What the words of each text look like and how often they repeat."""
    out = np.zeros((len(texts), SHAPES + 4))
    for row, text in zip(out, texts):
        words = text.split()
        n = max(1, len(words))
        row[:SHAPES] = np.sqrt(np.bincount(np.fromiter(map(shapes.__getitem__, words), np.int64, len(words)), minlength=SHAPES) / n)
        row[SHAPES:] = (len(set(words)) / n ** 0.9, sum(map(str.__eq__, words, words[1:])) / n, not words, np.log1p(len(text) / n))
    return out


def page_view(pages: pd.DataFrame) -> np.ndarray:
    """Source, language, length and number of lines of each page, as groups."""
    out = np.zeros((len(pages), 2 * SOURCES + 32))
    rows = np.arange(len(pages))
    for k, name in enumerate(("source", "lang")):
        out[rows, k * SOURCES + np.array([zlib.crc32(str(v).encode()) % SOURCES for v in pages[name]], np.int64)] = 1
    for k, name in enumerate(("chars", "lines")):
        size = np.log2(1 + pages[name].fillna(0).to_numpy(np.float64))
        out[rows, 2 * SOURCES + 16 * k + np.minimum(size, 15).astype(np.int64)] = 1
    return out


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last."""
    x = np.c_[x, np.ones(len(x))]
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, x.T @ (y - chance) - penalty * weights)
    return weights


def odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, free: tuple[np.ndarray, np.ndarray],
             rounds: int = 5, share: float = 0.05, sure: float = 0.95) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the two views and of their combination.

    ``free`` holds the views of unlabelled documents. Each round either classifier hands the
    other up to ``share`` of them, those it is surest of and at least ``sure``.
    """
    fit, rest = np.arange(len(y)) % 4 != 0, np.arange(len(y)) % 4 == 0
    known = [(view[fit], y[fit]) for view in views]
    left = [np.ones(len(free[0]), bool), np.ones(len(free[0]), bool)]
    for _ in range(rounds):
        weights = [logistic(*k) for k in known]
        for mine, other in ((0, 1), (1, 0)):
            chance = 1 / (1 + np.exp(-odds(free[mine], weights[mine])))
            surest = np.argsort(-np.abs(chance - 0.5))
            surest = surest[left[other][surest] & (np.abs(chance[surest] - 0.5) >= sure - 0.5)][: int(share * len(chance))]
            left[other][surest] = False
            known[other] = (np.r_[known[other][0], free[other][surest]], np.r_[known[other][1], chance[surest] > 0.5])
    weights = [logistic(*k) for k in known]
    both = np.stack([odds(view[rest], w) for view, w in zip(views, weights)], axis=1)
    return weights[0], weights[1], logistic(both, y[rest], 0.1)


def with_quality(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = 3000, unlabelled: int = 5000) -> DataFrame:
    """(doc_id, text_score, page_score, score) for every row of ``docs``; higher is better.

    Learnt from up to ``per_class`` good and bad documents of ``labels`` (doc_id, quality) where
    ``learn`` holds, and about ``unlabelled`` others. Null texts count as empty, nulls elsewhere as a
    value of their own. Where one class has no document, every score is that of the other.
    """
    pages = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source", "lang",
                        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                        (F.length(F.coalesce("text", F.lit(""))) - F.length(F.replace(F.coalesce("text", F.lit("")), F.lit("\n")))).alias("lines"))
    columns = ("text", "source", "lang", "chars", "lines")
    sample = labelled(pages, labels, "quality", learn, per_class, columns=columns).sample(frac=1, random_state=0)
    # Every document is as likely; where there are more than enough, a hash of the doc_id thins them out.
    others = pages.where(learn & (F.col("chars") <= 20_000)).join(labels.select("doc_id"), "doc_id", "left_anti")
    keep = F.pmod(F.xxhash64("doc_id", F.lit("pool")), F.lit(docs.count() // unlabelled + 1)) == 0
    free = others.where(keep).select(*columns).limit(2 * unlabelled).toPandas()
    shapes, y = _Shapes(), sample["label"].to_numpy(np.float64)
    views, pool = [(text_view(rows["text"].tolist(), shapes), page_view(rows)) for rows in (sample, free)]
    model = co_train(views, y, pool) if len(set(y)) == 2 else (
        np.zeros(SHAPES + 5), np.zeros(2 * SOURCES + 33), np.array([0, 0, 10 * y.mean() - 5 if len(y) else 0.0]))
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text_score double, page_score double, score double")
    def quality(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        shapes = _Shapes()
        text, page, mix = model.value
        for batch in batches:
            rows = pd.DataFrame(dict(zip(columns, batch)))
            both = np.stack([odds(text_view(rows["text"].tolist(), shapes), text), odds(page_view(rows), page)], axis=1)
            yield pd.DataFrame(1 / (1 + np.exp(-np.c_[both, odds(both, mix)])), columns=["text_score", "page_score", "score"])

    found = pages.select("doc_id", quality.asNondeterministic()(*columns).alias("found"))
    return found.select("doc_id", "found.*")
