"""Pieces put together again give every document's tokens."""

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewatch.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
PLAIN = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_tokenizer(odd_rows):
    """The vocabulary's other form, in another library, gives the same ids."""
    with open(PATH, "rb") as file:
        encoder = packing.encoding(file.read())
    plain = Tokenizer.from_file(PLAIN)
    more = ["it's  two   spaces\n\n\n x\t\ty ", "İ ǅ 日本語 🙂‍🙂", "a<|endoftext|>b", "1234 56.7 %%% ###", "\r\n   　a", "'ll 'LL"]
    for text in more + [t for _, t in odd_rows if t]:
        assert encoder.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids


def test_very_long_blank_runs(documents):
    """A document with over a million blanks in a row is packed like any other, and so are its neighbours."""
    plain = Tokenizer.from_file(PLAIN)
    rows = [(1, "before"), (2, "é<|endoftext|>" + "\n" * 1_100_000 + "it's 日本 the end"), (3, " " * 1_200_000), (4, "after")]
    found = packing.pack(documents(rows).coalesce(1), PATH, 1 << 22).collect()
    assert {r["doc_id"]: r["ids"] for r in found} == {
        doc_id: plain.encode(text, add_special_tokens=False).ids + [packing.END] for doc_id, text in rows}


def test_patient_encoder_equals_tokenizer(odd_rows):
    with open(PATH, "rb") as file:
        encoder = packing.patient_encoding(file.read())
    plain = Tokenizer.from_file(PLAIN)
    for text in ["it's  two\n\n x\t\ty ", "İ ǅ 日本語 🙂‍🙂", "a<|endoftext|>b", *[t for _, t in odd_rows if t]]:
        assert encoder.encode(text, add_special_tokens=False).ids == plain.encode(text, add_special_tokens=False).ids


def test_round_trip(documents, odd_rows):
    found = packing.pack(documents(odd_rows).repartition(3), PATH, 256).collect()
    plain, sequences, texts = Tokenizer.from_file(PLAIN), defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    ends = {k: [o + n for o, n in sorted(v)] for k, v in sequences.items()}
    assert all([o for o, _ in sorted(v)] == [0, *ends[k][:-1]] for k, v in sequences.items())
    assert [k for k in sorted(ends) if ends[k][-1] != 256] in ([], [max(ends)])
    stream = []
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        stream += r["ids"]
        if r["start"] + r["length"] == r["doc_tokens"]:
            texts[r["doc_id"]].append(stream)
            stream = []
    want = defaultdict(list)
    for doc_id, text in odd_rows:
        want[doc_id].append(plain.encode(text or "", add_special_tokens=False).ids + [packing.END])
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(v) for k, v in want.items()}


def test_empty(documents):
    assert packing.pack(documents([]), PATH).count() == 0


def test_refuses_a_vocabulary_beyond_16_bits(documents, tmp_path):
    path = tmp_path / "large"
    path.write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(b"%d" % k), k) for k in range(1 << 16)))
    with pytest.raises(ValueError, match="too many tokens"):
        packing.pack(documents([(1, "a")]), str(path))
