"""Periodic runs against a search through every period."""

import random

import numpy as np

from tidewatch.llm import periodic
from texts import prose


def every_period(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            end = i
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > i and end - i + period >= max(shortest, 2 * period):
                found.setdefault((i, end - i + period), period)
            i = max(end, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def found_in(words, shortest=12):
    rows = periodic.runs(np.array([-1, *words]), shortest)
    return [(start - 1, length, period) for start, length, period in rows.tolist()]


def test_against_every_period():
    pick = random.Random(3)
    for _ in range(2000):
        size, letters = pick.randint(0, 70), pick.choice([1, 2, 2, 3])
        words = []
        while len(words) < size:
            words += [pick.randrange(letters) for _ in range(pick.randint(1, 5))] * pick.choice([1, 1, 2, 5])
        for shortest in (2, 12):
            assert found_in(words, shortest) == every_period(words, shortest)


def test_runs_within_runs():
    fibonacci = [0], [0, 1]
    while len(fibonacci[-1]) < 900:
        fibonacci += (fibonacci[-1] + fibonacci[-2],)
    for words in ([0] * 1000, ([0, 0, 1] * 60 + [0]) * 3, fibonacci[-1]):
        assert found_in(words) == every_period(words, 12)


def test_rows(documents, odd_rows, monkeypatch):
    rows = odd_rows + [(20, "a b " * 6), (21, "x\ta\nb  a b a b a b a b a b a y"), (22, "A a " * 5 + "A"), (23, "a\u00a0b " * 12), (24, "wort " * 50_000)]
    for chunk in (periodic.CHUNK, 1):
        monkeypatch.setattr(periodic, "CHUNK", chunk)
        found = periodic.with_runs(documents(rows)).collect()
        assert sorted(map(str, ((r["doc_id"], r["text"]) for r in found))) == sorted(map(str, rows))
        by_id = {r["doc_id"]: ([tuple(run) for run in r["periodic"]["runs"]], r["periodic"]["collapsed"]) for r in found}
        assert by_id[20] == ([(0, 12, 2)], "a b")
        assert by_id[21] == ([(1, 13, 2)], "x a b y")
        assert by_id[22] == ([], "A a A a A a A a A a A")
        assert by_id[23] == ([(0, 12, 1)], "a\u00a0b")
        assert by_id[24] == ([(0, 50_000, 1)], "wort")
        assert by_id[1] == by_id[2] == by_id[3] == ([], "")
        assert by_id[7] == ([], prose(5))
    assert periodic.with_runs(documents([])).count() == 0
