"""Fingerprints and their links against brute force."""

import re

import numpy as np
import xxhash

from texts import prose
from tidewatch.llm import simhash


def slow_fingerprint(text, size=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, near):
    """Smallest key reachable from each key of ``values``."""
    root = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if root[b] < root[a] and near(values[a], values[b]):
                    root[a], changed = root[b], True
    return root


def test_fingerprint():
    for text in [None, "", " \t", "One", "One two", "one TWO three", "É é É é", "a b c d e", prose(1), "x " * 500]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_near_pairs():
    pick = np.random.default_rng(3)
    values = pick.integers(0, 1 << 63, 200, dtype=np.uint64)
    for k in range(150):
        values[k + 50] = values[k] ^ np.uint64(1 << (k * 7 % 61)) ^ np.uint64(1 << (k * 5 % 59))
    ends = np.repeat([70, 71, 200], [70, 1, 129])
    for distance in (1, 2, 3, 6):
        found = {(i, j) for a, b in simhash.near_pairs(values, ends, distance) for i, j in zip(a.tolist(), b.tolist())}
        assert found == {(i, j) for i in range(200) for j in range(i + 1, ends[i])
                         if (int(values[i]) ^ int(values[j])).bit_count() <= distance}


def edited(seed, at):
    words = prose(seed, 300).split()
    words[at] = "edited"
    return " ".join(words)


def test_groups(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)  # so that the group of near copies is tiled
    rows = odd_rows + [(100 + k, edited(50, 9 * k)) for k in range(30)] + [(200, edited(50, 3))]
    found = simhash.near_duplicates(documents(rows)).collect()
    assert sorted(r["fingerprint"] for r in found) == sorted(f"{slow_fingerprint(t):016x}" for _, t in rows)
    prints = {i: int(r["fingerprint"], 16) for i, r in enumerate(found)}
    groups = slow_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    for i, r in enumerate(found):
        ids = [found[k]["doc_id"] for k in groups if groups[k] == groups[i] and found[k]["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)


def test_one_of_each_group_stays(documents, odd_rows):
    docs = documents(odd_rows)
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    groups = {r["root"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert sorted(kept.toPandas()["doc_id"].fillna(-1)) == sorted(-1 if g is None else g for g in groups.values())


def test_groups_with_null_or_equal_ids_stay_apart(documents):
    """Each unrelated text stays once, whether its rows have no doc_id or share one with other texts."""
    nameless = [(None, prose(k)) for k in range(20, 26)]
    shared = [(9, prose(k)) for k in range(30, 36)]
    kept = simhash.keep_one_each(documents(nameless + shared + nameless[:2] + shared[:2] + [(8, prose(20))])).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(8, prose(20)), *[(0, text) for _, text in nameless[1:]], *shared])


def test_empty(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    assert simhash.keep_one_each(documents([])).count() == 0
