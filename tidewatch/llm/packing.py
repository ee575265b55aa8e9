"""Documents packed into training sequences of a fixed length: concatenate and cut.

The token streams of all documents are laid end to end and cut every ``length`` tokens, so
only the last sequence needs padding. No task sees the whole stream: the first pass writes
each partition's tokens with their offset inside the partition; prefix sums over the
partitions' totals, one row each, turn these into global offsets; the second pass cuts.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from tidewatch.llm.common import stored

# A byte-level vocabulary, one base64 token and its id a line.
VOCABULARY = "byte_bpe_50k.tiktoken"
END = 1
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


END_OF_TEXT = "<|endoftext|>"


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=1)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder of a vocabulary file; the end-of-text token follows the vocabulary's last id."""
    ranks = _ranks(vocabulary)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def patient_encoding(vocabulary: bytes) -> Tokenizer:
    """A slower encoder with the same ids, which splits runs of white space of any length."""
    ranks = _ranks(vocabulary)
    # Byte-level vocabularies write each byte as one visible character.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    letters = dict(zip(visible + hidden, map(chr, visible + [256 + k for k in range(len(hidden))])))

    def spelled(token: bytes) -> str:
        return "".join(map(letters.get, token))

    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = [token[k: k + 1] for k in range(len(token))]
        while len(parts) > 2:  # the last two parts are what the token is merged from
            at = min(range(len(parts) - 1), key=lambda k: ranks.get(parts[k] + parts[k + 1], len(ranks)))
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append((spelled(parts[0]), spelled(parts[1])))
    encoder = Tokenizer(models.BPE({spelled(token): rank for token, rank in ranks.items()}, merges))
    encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoder.add_tokens([AddedToken(END_OF_TEXT, normalized=False)])
    return encoder


def token_ids(text: str, vocabulary: bytes) -> np.ndarray:
    """The ids of a text of any length and content."""
    try:
        return encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million blanks in a row exhaust the fast encoder's stack
        return np.array(patient_encoding(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, part, start, ids): each document's ids and end mark, and its offset in its partition's stream.

    The ids are kept as 16-bit integers, which hold vocabularies of up to 65,536 tokens;
    larger ones raise a ValueError.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    if len(content.splitlines()) >= 1 << 16:  # one id more is the end-of-text token's
        raise ValueError(f"{vocabulary} has too many tokens for 16-bit ids")
    tokens = docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, part, offset = tokens.value, TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                rows = batch.iloc[begin: begin + 1000]
                ids = [np.append(token_ids(text or "", known), END).astype("<u2") for text in rows["text"]]
                sizes = np.array([len(i) for i in ids], np.int64)
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "part": part,
                                    "start": offset + np.cumsum(sizes) - sizes, "ids": [i.tobytes() for i in ids]})
                offset += int(sizes.sum())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, part long, start long, ids binary")


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = 2048, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    Returns doc_id, start (the document's ids before the piece), length, ids_crc32 (over the
    ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset (in the sequence)
    and, if asked for, the ids. A null text counts as empty and has its end mark only. Each row
    of ``docs`` is packed once, repeated ones too. ``vocabulary`` is the path of a vocabulary
    file; without it, the one in the folder that TOKENIZER_DIR names is taken.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    streams = stored(tokenize(docs, path))
    totals = streams.groupBy("part").agg(F.max(F.col("start") + F.length("ids") / 2).cast("long").alias("n")).collect()
    base, bases = 0, {}
    for part, n in sorted(totals):  # one row for each partition
        bases[part], base = base, base + n
    first = docs.sparkSession.sparkContext.broadcast(bases)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, part, start, ids in zip(batch["doc_id"].array, batch["part"], batch["start"], batch["ids"]):
                ids = np.frombuffer(ids, "<u2").astype("<u4")
                at, done = first.value[part] + start, 0
                while done < len(ids):
                    sequence, offset = divmod(at + done, length)
                    piece = ids[done: done + length - offset]
                    rows.append((doc_id, done, len(piece), zlib.crc32(piece.tobytes()), len(ids), sequence, offset,
                                 *([piece.astype(np.int32)] if with_ids else [])))
                    done += len(piece)
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names[1:7]) + ", ids array<int>" * with_ids
    return streams.mapInPandas(cut, schema)
