"""Language identification by prediction by partial matching.

A context tree per language holds, for every context of up to three bytes, how often each
byte followed it in a bounded sample of labelled documents. A byte that the context has
not seen costs an escape and is coded in the next shorter context, without the bytes
already ruled out there. The counts are frozen, so each byte's exact code length per
language is a table entry; a text's code length is the sum over all its bytes, and the
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import free_name

UNKNOWN = "und"
# What stands before a text's first byte.
START = b"\n\n\n"
# Bytes scored in one piece.
PIECE = 1 << 22


@dataclass
class Model:
    """``pair_state[b2, b1]`` is the state after bytes b2 b1; ``state[pair, b3]`` refines it by the
    byte before them; ``cost[state, byte]`` holds the nats of a byte in each language."""

    languages: list[str]
    pair_state: np.ndarray
    state: np.ndarray
    cost: np.ndarray


def _bytes(text: str) -> bytes:
    return text.lower().encode()


def _counts(texts: list[bytes]) -> np.ndarray:
    """How often each run of four bytes occurs, as sorted keys and counts."""
    data = np.frombuffer(START + START.join(texts), np.uint8).astype(np.uint32)
    keys, counts = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
    return np.stack([keys.astype(np.int64), counts])


def _table(contexts: np.ndarray, keys: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Counts of each next byte after the last ``order`` bytes of each context."""
    mask = (1 << 8 * order) - 1
    values, place = np.unique(contexts & mask, return_inverse=True)
    at = np.searchsorted(values, keys >> 8 & mask)
    known = (at < len(values)) & (values[np.minimum(at, len(values) - 1)] == (keys >> 8 & mask))
    flat = np.bincount(at[known] * 256 + (keys[known] & 255), counts[known], len(values) * 256)
    return flat.reshape(-1, 256)[place]


def _code_lengths(contexts: np.ndarray, order: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Nats of every byte after each context (its last ``order`` bytes), by escapes with exclusion."""
    chance = np.zeros((len(contexts), 256))
    escape = np.ones((len(contexts), 1))
    ruled_out = np.zeros((len(contexts), 256), bool)
    for k in range(order, -1, -1):
        seen = np.where(ruled_out, 0, _table(contexts, keys, counts, k))
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        weight = np.maximum(total + kinds, 1)
        chance += escape * seen / weight
        escape = escape * np.where(total > 0, kinds / weight, 1)
        ruled_out |= seen > 0
    rest = np.maximum(256 - ruled_out.sum(1, keepdims=True), 1)
    return -np.log(np.where(ruled_out, chance, escape / rest)).astype(np.float32)


def fit(samples: dict[str, list[str]], least: int = 8) -> Model:
    """Freeze the statistics of each language's sample; contexts of three bytes need ``least`` uses."""
    languages = sorted(samples)
    found = [_counts([_bytes(text) for text in samples[name]]) for name in languages]
    keys, counts = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    singles, pairs = np.unique(keys >> 8 & 0xFF), np.unique(keys >> 8 & 0xFFFF)
    triples, place = np.unique(keys >> 8, return_inverse=True)
    triples = triples[np.bincount(place, counts) >= least]
    # State 0 knows no context; then come those of one, two and three bytes.
    contexts = (np.zeros(1, np.int64), singles, pairs, triples)
    first = np.cumsum([0, *map(len, contexts)])
    cost = np.stack([np.concatenate([_code_lengths(c, order, *f) for order, c in enumerate(contexts)]) for f in found], -1)
    single_state = np.zeros(256, np.int32)
    single_state[singles] = first[1] + np.arange(len(singles))
    pair_state = np.tile(single_state, 256)
    pair_state[pairs] = first[2] + np.arange(len(pairs))
    state = np.repeat(np.arange(first[3], dtype=np.int32), 256)
    state[pair_state[triples & 0xFFFF] * 256 + (triples >> 16)] = first[3] + np.arange(len(triples))
    return Model(languages, pair_state, state, cost.reshape(-1, len(languages)))


def code_lengths(model: Model, texts: list[str]) -> np.ndarray:
    """Nats of each whole text in each language."""
    out = np.zeros((len(texts), len(model.languages)))
    parts, owners, size = [], [], 0

    def score() -> None:
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int32)
        pair = model.pair_state[data[1:-2] << 8 | data[2:-1]]
        at = model.state[pair * 256 + data[:-3]].astype(np.int64) * 256 + data[3:]
        # Each part begins with three bytes that are context only.
        ends = np.cumsum([len(p) for p in parts]) - 3
        starts = np.r_[0, ends[:-1] + 3]
        cost = model.cost[at]
        for k, (a, b) in enumerate(zip(starts, ends)):
            out[owners[k]] += cost[a:b].sum(axis=0, dtype=np.float64)

    for k, text in enumerate(texts):
        data = START + _bytes(text)
        for begin in range(0, len(data) - 3, PIECE):
            part = data[begin: begin + PIECE + 3]
            parts.append(part)
            owners.append(k)
            size += len(part)
            if size >= PIECE:
                score()
                parts, owners, size = [], [], 0
    if parts:
        score()
    return out


def training_sample(docs: DataFrame, learn: Column, per_language: int = 600, max_chars: int = 20_000) -> dict[str, list[str]]:
    """Up to ``per_language`` different whole texts of at most ``max_chars`` for each lang, chosen by hash.

    Only rows where ``learn`` holds and lang and text are not null.
    """
    rows = docs.where(learn & F.col("lang").isNotNull() & (F.length("text").between(1, max_chars)))
    rows = rows.select("lang", "text", F.xxhash64("text").alias("hash"))
    hashes = rows.select("lang", "hash").distinct().withColumn("part", F.spark_partition_id() % 16)
    # Ranked within parts of a language first, so that one task gets at most 16 samples of it.
    for group in (("lang", "part"), ("lang",)):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        hashes = hashes.withColumn("rank", rank).where(F.col("rank") <= per_language)
    # The texts follow once their hashes are chosen, one of each group of copies.
    chosen = rows.join(F.broadcast(hashes), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in chosen.select("lang", "text").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


def has_letter(text: str) -> bool:
    return next(filter(str.isalpha, text), None) is not None


def predict(model: Model, texts: pd.Series) -> pd.DataFrame:
    """(lang, score) of each text: the likeliest language and its probability if all are equally frequent."""
    known = [k for k, t in enumerate(texts) if t and has_letter(t)]
    lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if known and model.languages:
        cost = code_lengths(model, [texts.iloc[k] for k in known])
        best = cost.argmin(axis=1)
        lang[known] = np.array(model.languages, object)[best]
        score[known] = 1 / np.exp(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
    return pd.DataFrame({"lang": lang, "score": score})


def with_language(docs: DataFrame, learn: Column, name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` of (lang, score), learnt from its rows where ``learn`` holds.

    Texts that are null or without a letter get lang ``und`` and score 0, as do all texts where
    no row can be learnt from.
    """
    samples = training_sample(docs, learn)
    model = docs.sparkSession.sparkContext.broadcast(
        fit(samples) if samples else Model([], np.zeros(0), np.zeros(0), np.zeros(0)))

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield predict(model.value, texts)

    return docs.withColumn(name, language.asNondeterministic()("text"))


def keep_known(docs: DataFrame, learn: Column, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text is in no known language or whose score is below ``least``."""
    name = free_name(docs, "language")
    return (with_language(docs, learn, name)
            .where((F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= least)).select(*docs.columns))
