"""Repeated passages against a plain scan of all windows."""

import numpy as np
import pytest

from texts import prose
from tidewatch.llm import substrings


def slow(rows, size=13):
    """(doc_id, kept text, words, removed) by the definition."""
    first = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for k in range(len(words) - size + 1):
            if doc_id is not None:
                window = tuple(words[k:k + size])
                first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, words in split:
        gone = {k + j for k in range(len(words) - size + 1) for j in range(size)
                if doc_id is not None and first[tuple(words[k:k + size])] < doc_id}
        out.append((doc_id, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk", [substrings.CHUNK, 3000])
def test_against_plain_scan(documents, odd_rows, monkeypatch, chunk):
    monkeypatch.setattr(substrings, "CHUNK", chunk)
    source = prose(500, 200).split()
    rows = [r if r[0] != 4 else (4, prose(4, 3000)) for r in odd_rows]
    for k in range(40):  # runs of 8 to 47 shared words, at every offset to the blocks
        rows.append((100 + k * 7 % 40, " \n".join([prose(k, k % 9), *source[3 * k: 4 * k + 8], prose(k + 50, 20)])))
    rows += [(300, "re " * 50), (301, "re " * 30 + "end"), (299, " ".join(source[:13])), (298, " ".join(source[:12]))]
    found = substrings.remove_repeats(documents(rows)).collect()
    assert sorted((tuple(r) for r in found), key=str) == slow(rows)


def test_empty(documents):
    assert substrings.remove_repeats(documents([])).count() == 0


@pytest.mark.parametrize("chunks", [1, 1000, 1 << 40])
def test_keys_differ_however_large_the_corpus(chunks):
    keys, _ = substrings.Chunk([prose(1, 300)]).blocks(substrings.bucket_bits(chunks))
    assert len(np.unique(keys)) > 200
