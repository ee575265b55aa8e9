"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents, not for words. Words and word beginnings that occur almost only
in toxic documents give the token labels on which the field is fitted. It has two states,
clean and toxic, so a chain's forward and backward scores are one log-odds a token each.
Runs of likely tokens are a document's spans. Its score weighs how many tokens are likely
toxic against how far each of these words can be trusted: some occur in clean texts too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.samples import labelled

# Tokens of one chain; longer texts are several chains.
CHAIN = 64
# Words whose weights a task remembers.
KNOWN = 400_000
EDGES = re.compile(r"^\W+|\W+$")


def features(word: str) -> list[str]:
    """The word without case and outer punctuation, and its beginnings of four to six letters."""
    word = EDGES.sub("", word.lower())
    return [word, *(f"{word[:k]}*" for k in (4, 5, 6) if len(word) > k)]


@dataclass
class Field:
    """Log-odds of toxic against clean: of each token by itself, and of the steps between states."""

    bias: float = -8.0
    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    # Log-odds of a toxic document where a word with the feature is tagged.
    trust: dict[str, float] = field(default_factory=dict)
    # What the score makes of the largest marginal, the number of toxic tokens and the most trusted one.
    mix: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 0.0, 0.0]))


def forward_backward(odds: np.ndarray, inside: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of toxic at each token from what stands before and after it.

    ``odds`` and ``inside`` are (position, chain). The sum of both results is the marginal.
    """
    (cc, ct), (tc, tt) = np.exp(steps)
    ahead, behind = odds.copy(), np.zeros_like(odds)
    for t in range(1, len(odds)):
        x = np.exp(np.minimum(ahead[t - 1], 50))
        ahead[t] += np.log((ct + x * tt) / (cc + x * tc))
    for t in range(len(odds) - 2, -1, -1):
        x = np.exp(np.minimum(odds[t + 1] + behind[t + 1], 50))
        behind[t] = np.where(inside[t + 1], np.log((tc + tt * x) / (cc + ct * x)), 0)
    return ahead, behind


def _neighbours(word: np.ndarray, beside: np.ndarray, label: np.ndarray, size: int) -> np.ndarray:
    """For each word, how many different neighbours it has in clean texts only, and in toxic ones."""
    order = np.lexsort((label, beside, word))
    word, beside, label = word[order], beside[order], label[order]
    once = np.r_[True, (word[1:] != word[:-1]) | (beside[1:] != beside[:-1])]
    return np.stack([np.bincount(word[once & (label == k)], minlength=size) for k in (0, 1)])


def _telling(split: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features found almost only in toxic documents, and too often there for chance.

    A word counts once for each different neighbour, so that copies of one document, which
    repeat its words beside the same neighbours, prove nothing; nor does one long document
    that uses it often. A beginning has to tell without its most frequent word too.
    """
    index: dict[str, int] = {"": 0}
    places = []
    for words, label in zip(split, toxic):
        ids = np.array([0, *(index.setdefault(word, len(index)) for word in words), 0])
        places.append(np.stack([ids[1:-1], ids[:-2], ids[2:], np.full(len(words), label)]))
    word, before, after, label = np.concatenate(places, axis=1)
    counts = np.minimum(*(_neighbours(word, beside, label, len(index)) for beside in (before, after)))
    share = max(1e-6, counts[1].sum() / counts.sum())
    found: dict[str, Counter] = {}
    every: Counter = Counter()
    for name, clean, there in zip(index, *counts.tolist()):
        for f in features(name):
            every[f] += clean + there
            if there:
                found.setdefault(f, Counter())[features(name)[0]] += there
    strength = {}
    for f, words in found.items():
        n, total = sum(words.values()), every[f]
        if f.endswith("*"):
            top, k = words.most_common(1)[0]
            n, total = n - k, total - every[top]
        if f and n and n >= 0.9 * total and n * np.log(n / total / share) >= 11:
            strength[f] = np.log(n / total / share)
    names = list(index)
    wanted = np.array([not strength.keys().isdisjoint(features(name)) for name in names])
    uses: dict[str, tuple[set, set, set]] = {f: (set(), set(), set()) for f in strength}
    text = np.repeat(np.arange(len(split)), [len(words) for words in split])
    at = np.flatnonzero(wanted[word] & (label == 1))
    for use in zip(word[at].tolist(), text[at].tolist(), before[at].tolist(), after[at].tolist()):
        for f in strength.keys() & features(names[use[0]]):
            for seen, value in zip(uses[f], use[1:]):
                seen.add(value)
    return {f for f, seen in uses.items() if min(map(len, seen)) * strength[f] >= 11}


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 60) -> Field:
    """Fit the field on the chains with telling words in toxic texts and on as many of clean ones."""
    model = Field()
    once = dict(zip(texts, toxic.tolist()))
    texts, toxic = list(once), np.array(list(once.values()), np.int64)
    if not toxic.any() or toxic.all():
        return model
    split = [text.split() for text in texts]
    telling = _telling(split, toxic)
    chains, labels, clean = [], [], []
    for words, label in zip(split, toxic):
        for begin in range(0, len(words), CHAIN):
            chain = words[begin: begin + CHAIN]
            tags = [bool(label) and not telling.isdisjoint(features(word)) for word in chain]
            if any(tags):
                chains.append(chain)
                labels.append(tags)
            elif not label:
                clean.append(chain)
    if not chains:
        return model
    # Half of the clean chains hold words that begin like toxic ones, where there are such.
    like = {f for chain, tags in zip(chains, labels) for word, tag in zip(chain, tags) if tag for f in features(word)}
    clean = [clean[k] for k in np.random.default_rng(0).permutation(len(clean))]
    alike = [any(not like.isdisjoint(features(word)) for word in chain) for chain in clean[: 10 * len(chains)]]
    clean = [c for c, a in zip(clean, alike) if a][: len(chains)] + [c for c, a in zip(clean, alike) if not a][: len(chains)]
    chains, labels = chains + clean, labels + [[False] * len(chain) for chain in clean]
    counts = Counter(f for chain in chains for word in chain for f in features(word))
    index = {f: k for k, f in enumerate(f for f, n in counts.items() if n > 2)}
    y, inside = np.zeros((2, CHAIN, len(chains)), bool)
    token, feature = [], []
    for c, (chain, tags) in enumerate(zip(chains, labels)):
        y[: len(chain), c], inside[: len(chain), c] = tags, True
        for t, word in enumerate(chain):
            mine = [index[f] for f in features(word) if f in index]
            token += [t * len(chains) + c] * len(mine)
            feature += mine
    token, feature = np.array(token), np.array(feature)
    pair = inside[1:] & inside[:-1]
    seen = np.array([[np.sum(pair & (y[:-1] == i) & (y[1:] == j)) for j in (0, 1)] for i in (0, 1)])
    # Ascent on the likelihood, with a step size of its own for each weight.
    values, size = np.zeros(len(index) + 5), np.full(len(index) + 5, 1e-8)
    values[-5] = -3
    for _ in range(rounds):
        steps = values[-4:].reshape(2, 2)
        odds = np.bincount(token, values[feature], y.size).reshape(y.shape) + values[-5]
        ahead, behind = forward_backward(odds, inside, steps)
        error = np.where(inside, y - 1 / (1 + np.exp(-np.clip(ahead + behind, -50, 50))), 0)
        after = np.clip(odds[1:] + behind[1:], -50, 50)
        joint = np.exp(np.stack([i * np.clip(ahead[:-1], -50, 50) + steps[i, j] + j * after for i in (0, 1) for j in (0, 1)]))
        expected = np.where(pair, joint / joint.sum(axis=0), 0).sum(axis=(1, 2))
        slope = np.r_[np.bincount(feature, error.ravel()[token], len(index)), error.sum(), seen.ravel() - expected]
        slope -= 0.05 * values
        size += slope ** 2
        values += 0.5 * slope / np.sqrt(size)
    model = Field(float(values[-5]), {f: float(values[k]) for f, k in index.items() if abs(values[k]) > 1e-3},
                  values[-4:].reshape(2, 2))
    return _calibrate(model, texts, toxic)


def _calibrate(model: Field, texts: list[str], toxic: np.ndarray) -> Field:
    """Learn from the sample's documents how far to trust tagged words, and how to score documents."""
    found = [words for _, words in tagged(model, _Odds(model), texts)]
    every, there = Counter(), Counter()
    for words, label in zip(found, toxic):
        mine = {f for _, word in words for f in features(word)}
        every.update(mine)
        there.update(mine if label else ())
    model.trust = {f: float(np.log((there[f] + 0.5) / (n - there[f] + 0.5))) for f, n in every.items() if n > 2}
    x = np.array([evidence(model, words) for words in found])
    mix = np.zeros(4)
    for _ in range(25):  # Newton steps of a logistic regression
        chance = 1 / (1 + np.exp(-np.clip(x @ mix, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(4)
        mix = mix + np.linalg.solve(curve, x.T @ (toxic - chance) - 0.1 * mix)
    model.mix = mix
    return model


def evidence(model: Field, words: list[tuple[float, str]]) -> tuple[float, float, float, float]:
    """What the score of a document rests on, from its likely words and their marginals."""
    if not words:
        return 1.0, 0.0, 0.0, 0.0
    trusted = [next((model.trust[f] for f in (name, *reversed(starts)) if f in model.trust), 0.0)
               for name, *starts in (features(word) for _, word in words)]
    chances = [chance for chance, _ in words]
    return 1.0, max(chances), float(np.log1p(sum(chances))), max(trusted)


class _Odds(dict):
    """The log-odds of each word by itself, worked out once."""

    def __init__(self, model: Field):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN:
            self.clear()
        weights = self.model.weights
        self[word] = odds = self.model.bias + sum(weights.get(f, 0.0) for f in features(word))
        return odds


def marginals(model: Field, odds: _Odds, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each word of all texts to be toxic, end to end, and the number of words of each text."""
    words = [np.fromiter(map(odds.__getitem__, split), np.float64, len(split)) for split in (text.split() for text in texts)]
    sizes = np.array([len(w) for w in words], np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chains = -(-sizes // CHAIN)
    chain = np.repeat(np.cumsum(chains) - chains, sizes) + place // CHAIN
    table, inside = np.full((CHAIN, chains.sum()), -50.0), np.zeros((CHAIN, chains.sum()), bool)
    table[place % CHAIN, chain], inside[place % CHAIN, chain] = np.concatenate([*words, np.zeros(0)]), True
    ahead, behind = forward_backward(table, inside, model.steps)
    return 1 / (1 + np.exp(-np.clip((ahead + behind)[place % CHAIN, chain], -50, 50))), sizes


def spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets of the runs of toxic words."""
    out: list[tuple[int, int]] = []
    last = -2
    for k, word in enumerate(re.finditer(r"\S+", text)):
        if toxic[k]:
            begin = out.pop()[0] if last == k - 1 else word.start()
            out.append((begin, word.end()))
            last = k
    return out


def tagged(model: Field, odds: _Odds, texts: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[float, str]]]]:
    """For each text its words' marginals, and those of at least 0.1 with their words."""
    for part in range(0, len(texts), 1000):
        chance, sizes = marginals(model, odds, texts[part: part + 1000])
        ends = np.cumsum(sizes)
        for text, begin, end in zip(texts[part: part + 1000], ends - sizes, ends):
            mine = chance[begin:end]
            likely = np.flatnonzero(mine >= 0.1)
            words = text.split() if len(likely) else []
            yield mine, [(float(mine[k]), words[k]) for k in likely]


def score(model: Field, odds: _Odds, texts: list[str]) -> pd.DataFrame:
    """(score, spans) of each text."""
    rows = []
    for text, (chance, words) in zip(texts, tagged(model, odds, texts)):
        total = float(np.dot(model.mix, evidence(model, words)))
        found = spans(text, chance >= 0.5) if words else []
        rows.append((1 / (1 + np.exp(-np.clip(total, -30, 30))), [{"start": a, "end": b} for a, b in found]))
    return pd.DataFrame(rows, columns=["score", "spans"])


def with_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = 3000) -> DataFrame:
    """(doc_id, score, spans) for every row of ``docs``.

    Fitted on up to ``per_class`` toxic and clean documents of ``labels`` (doc_id, toxic) where
    ``learn`` holds. Texts without a likely word, null ones included, share the lowest score.
    """
    sample = labelled(docs, labels, "toxic", learn, per_class)
    model = docs.sparkSession.sparkContext.broadcast(fit(sample["text"].tolist(), sample["label"].to_numpy(np.int64)))

    @F.pandas_udf("score double, spans array<struct<start int, end int>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds = _Odds(model.value)
        for texts in batches:
            yield score(model.value, odds, [text or "" for text in texts])

    found = docs.select("doc_id", toxicity.asNondeterministic()("text").alias("found"))
    return found.select("doc_id", "found.score", "found.spans")
