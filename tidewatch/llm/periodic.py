"""Periodic runs of words: stretches in which the same words come round again.

The words of a text are compared through a dictionary of basic factors: every stretch of
1, 2, 4, 8, ... words gets a name, and equal names mark equal stretches. Occurrences of one
name that follow each other closely form arithmetic progressions. A run whose period lies
between a stretch's length and twice that begins either such a progression or one step of
it before the next, so looking from every occurrence at the first places of the neighbouring
progressions proposes all periods. Proposals are extended by the same names, longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that are named at once, about; a longer text is named on its own.
CHUNK = 1 << 20


def factor_names(codes: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the name of the stretch that begins at each place, or -1 if it occurs once.

    The lists end where no stretch occurs twice, and each has one more -1 at its end.
    """
    names, places, keys = [], np.arange(len(codes)), codes
    while True:
        found, _ = pd.factorize(keys)
        again = np.bincount(found)[found] > 1
        if not again.any():
            return names
        name = np.full(len(codes) + 1, -1, np.int32)
        name[places[again]] = found[again]
        size = 1 << len(names)
        names.append(name)
        places = np.flatnonzero((name[:-size] >= 0) & (name[size:] >= 0))
        keys = name[places].astype(np.int64) * (len(codes) + 1) + name[places + size]


def proposals(name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``size`` to below ``2 * size`` at which runs may begin."""
    places = np.flatnonzero(name >= 0)
    places = places[np.argsort(name[places], kind="stable")]
    names = name[places]
    # Occurrences at most half their length apart belong to one progression.
    new = np.ones(len(places), bool)
    new[1:] = (names[1:] != names[:-1]) | (2 * (places[1:] - places[:-1]) > size)
    own, first, first_name = np.cumsum(new) - 1, places[new], names[new]
    starts, periods = [], []
    for away in (-3, -2, -1, 1, 2, 3):  # progressions are over half a length apart
        other = own + away
        here = np.flatnonzero((other >= 0) & (other < len(first)))
        here = here[first_name[other[here]] == names[here]]
        pair = np.stack([places[here], first[other[here]]])
        start, period = pair.min(axis=0), np.abs(pair[0] - pair[1])
        fits = (period >= size) & (period < 2 * size)
        starts.append(start[fits])
        periods.append(period[fits])
    return np.concatenate(starts), np.concatenate(periods)


def runs(codes: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``codes``, by start and period.

    A run has a smallest period of at most half its length, is at least ``shortest`` long and
    can't be extended to either side. The first code must occur nowhere else.
    """
    names = factor_names(codes)
    found = [np.zeros((0, 3), np.int64)]
    for level, name in enumerate(names):
        start, period = proposals(name, 1 << level)
        begins = codes[start - 1] != codes[start - 1 + period]
        start, period = start[begins], period[begins]
        end = start.copy()
        for up in range(len(names) - 1, -1, -1):
            other = np.minimum(end + period, len(codes))
            end += ((names[up][end] >= 0) & (names[up][end] == names[up][other])).astype(np.int64) << up
        length = end - start + period
        long = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    smallest = np.ones(len(rows), bool)  # a multiple of a run's period gives the same stretch
    smallest[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[smallest]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of every text, in lists of texts that together have about CHUNK words."""
    part, size = [], 0
    for text in texts:
        part.append((text.as_py() or b"").split())  # at the ASCII blanks
        size += len(part[-1])
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def find(texts: list[list[bytes]], shortest: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """How many runs each text has, all runs with starts counted within their text, and the texts without repeats."""
    sizes = np.array([len(words) for words in texts])
    begins = np.cumsum(sizes + 1) - sizes  # one place in front of each text parts it from the last
    words, _ = pd.factorize(np.array([w for words in texts for w in words], object))
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = -1 - np.arange(sizes.sum() + len(texts))
    codes[np.arange(len(words)) + owner + 1] = words + owner * (len(words) + 1)
    rows = runs(codes, shortest)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, rows[:, 0] + rows[:, 2], 1)
    np.add.at(edges, rows[:, 0] + rows[:, 1], -1)
    gone = np.cumsum(edges) > 0
    kept = [b" ".join([w for w, cut in zip(found, gone[begin: begin + len(found)]) if not cut] if gone[begin: begin + len(found)].any() else found)
            for found, begin in zip(texts, begins.tolist())]
    text = np.searchsorted(begins, rows[:, 0], side="right") - 1
    rows[:, 0] -= begins[text]
    return np.bincount(text, minlength=len(texts)), rows, kept


def with_runs(docs: DataFrame, shortest: int = 12, name: str = "periodic") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) of every periodic run of at least ``shortest`` words,
    counted in words from 0, by start and period. ``collapsed`` is the text's words, joined by
    single spaces, without those that a run repeats: of each run, the first period stays. Words
    are what stands between ASCII blanks, unchanged. Null and blank texts have no runs and an
    empty ``collapsed``. Rows don't affect each other.
    """
    item = pa.struct([(field, pa.int64()) for field in ("start", "length", "period")])

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    def periodic(texts: pa.Array) -> pa.Array:
        counts, rows, kept = [np.zeros(1, np.int64)], [np.zeros((0, 3), np.int64)], []
        for part in _chunks(texts):
            n, found, left = find(part, shortest)
            counts.append(n)
            rows.append(found)
            kept += left
        columns = [pa.array(np.ascontiguousarray(column)) for column in np.concatenate(rows).T]
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                          pa.StructArray.from_arrays(columns, fields=list(item)))
        return pa.StructArray.from_arrays([listed, pa.array(kept, pa.binary())], ["runs", "collapsed"])

    found = docs.withColumn(name, periodic(F.col("text").cast("binary")))
    return found.withColumn(name, F.col(name).withField("collapsed", F.col(f"{name}.collapsed").cast("string")))
