"""Passages of words that repeat across documents, found by fixed-block anchors.

Every document is cut into non-overlapping blocks of seven words, and the blocks are
indexed. All rolling seven-word windows of all documents probe that index: any repeat of
thirteen words holds at least one whole block of its source. The hits are extended: the
thirteen-word windows around a hit are compared exactly across the corpus, and those that
also start in a document with a smaller doc_id merge into maximal repeats, which are cut.

Documents are dealt into chunks of bounded size. A chunk sends each of its distinct hashes
once, however often it occurs, so a passage that half the corpus shares costs a hash
bucket no more than one entry a chunk.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stored, text_hash

BLOCK, WINDOW = 7, 13
# Bytes of text a chunk holds, about, and a hash bucket covers.
CHUNK = 1 << 23
# Odd factors for the hashes of runs of words: one set for blocks, two for whole windows.
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, (3, WINDOW), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
REST = np.uint64(40)


class Chunk:
    """The word hashes of some documents, end to end, and where each document begins."""

    def __init__(self, texts: list[str | None]):
        digest = xxhash.xxh3_64_intdigest
        words = [np.fromiter(map(digest, found), np.uint64, len(found)) for found in
                 ((text or "").encode().split() for text in texts)]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.words = np.concatenate([*words, np.zeros(0, np.uint64)])
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)

    def whole(self, width: int) -> np.ndarray:
        """Whether the run of ``width`` words from each place lies in one document."""
        count = max(0, len(self.words) - width + 1)
        return self.owner[:count] == self.owner[width - 1:]

    def blocks(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``40 + bits`` bits of the hash of each rolling block, and whether it is an indexed block."""
        count = max(0, len(self.words) - BLOCK + 1)
        out = np.zeros(count, np.uint64)
        for k in range(BLOCK):
            out += self.words[k: k + count] * FACTORS[0, k]
        place = np.arange(count) - (self.ends - self.sizes)[self.owner[:count]]
        return out >> (np.uint64(64 - bits) - REST), place % BLOCK == 0

    def around(self, hits: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the windows that hold a hit block, and two hashes of each."""
        keys, anchored = self.blocks(bits)
        whole = self.whole(BLOCK)
        local, _, often = _distinct(keys[whole], anchored[whole])
        hits = np.union1d(hits, local[often])
        if not len(hits):
            return np.zeros(0, np.int64), *np.zeros((2, 0), np.uint64)
        hit = (hits[np.minimum(np.searchsorted(hits, keys), len(hits) - 1)] == keys) & whole
        total = np.r_[0, np.cumsum(hit)]
        windows = self.whole(WINDOW)
        span = WINDOW - BLOCK + 1
        starts = np.flatnonzero(windows & (total[span: span + len(windows)] > total[:len(windows)]))
        first, second = np.zeros((2, len(starts)), np.uint64)
        for k in range(WINDOW):
            word = self.words[starts + k]
            first += word * FACTORS[1, k]
            second += word * FACTORS[2, k]
        return starts, first, second


def _distinct(keys: np.ndarray, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once; whether it is an indexed block anywhere; and whether it is one and occurs again."""
    ordered = np.sort(keys << np.uint64(1) | ~anchored)
    first = np.flatnonzero(np.r_[True, ordered[1:] >> np.uint64(1) != ordered[:-1] >> np.uint64(1)][:len(ordered)])
    anchor = ordered[first] & np.uint64(1) == 0
    return ordered[first] >> np.uint64(1), anchor, anchor & (np.diff(np.r_[first, len(ordered)]) > 1)


def _pack(keys: np.ndarray) -> bytes:
    """The last 40 bits of sorted keys; the high bytes lie together, where they compress."""
    return (keys >> np.uint64(32)).astype(np.uint8).tobytes() + keys.astype(np.uint32).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    count = len(data) // 5
    return np.frombuffer(data, np.uint8, count).astype(np.uint64) << np.uint64(32) | np.frombuffer(data, "<u4", count, count)


def _slices(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, begin, end) of the runs in a sorted array."""
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
    return list(zip(bucket[first].tolist(), first.tolist(), [*first[1:].tolist(), len(bucket)]))


def _send_blocks(bits: int):
    def send(docs: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(docs["text"].tolist())
        keys, anchored = chunk.blocks(bits)
        whole = chunk.whole(BLOCK)
        keys, anchor, _ = _distinct(keys[whole], anchored[whole])
        rows = [(bucket, docs["chunk"].iloc[0], is_anchor, _pack(mine[a:b])) for is_anchor in (True, False)
                for mine in [keys[anchor == is_anchor]] for bucket, a, b in _slices(mine >> REST)]
        return pd.DataFrame(rows, columns=["bucket", "chunk", "anchor", "keys"])

    return send


def _probe(sent: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, its keys that are an indexed block somewhere and occur in another chunk too."""
    keys = [_unpack(data) for data in sent["keys"]]
    sizes = [len(k) for k in keys]
    keys, chunks, other = np.concatenate(keys), np.repeat(sent["chunk"], sizes).to_numpy(), ~np.repeat(sent["anchor"], sizes).to_numpy()
    order = np.argsort(keys << np.uint64(1) | other)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    counts = np.diff(np.r_[first, len(keys)])
    hit = np.repeat((counts > 1) & ~other[order[first]], counts)
    keys, chunks = keys[hit], chunks[order[hit]]
    order = np.argsort(chunks, kind="stable")
    return pd.DataFrame([(chunk, sent["bucket"].iloc[0], _pack(keys[order[a:b]])) for chunk, a, b in _slices(chunks[order])],
                        columns=["chunk", "bucket", "keys"])


def _hits(found: pd.DataFrame) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(
        _unpack(keys) | np.uint64(bucket) << REST for bucket, keys in zip(found["bucket"], found["keys"]) if bucket >= 0)]))


def _first_ids(ids: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows by hash and id, and for each in that order the place of its hash's smallest id."""
    order = np.lexsort((ids, second, first))
    a, b = first[order], second[order]
    new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(order)]
    return order, np.flatnonzero(new)[np.cumsum(new) - 1]


def _send_windows(bits: int):
    def send(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(docs):
            docs = docs[docs["known"]]
            chunk = Chunk(docs["text"].tolist())
            starts, first, second = chunk.around(_hits(found), bits)
            ids = docs["id"].to_numpy()[chunk.owner[starts]]
            order, least = _first_ids(ids, first, second)
            keep = order[np.unique(least)]
            sent = np.stack([first[keep], second[keep], ids[keep].astype(np.int64).view(np.uint64)])
            rows = [(bucket, found["chunk"].iloc[0] if len(found) else docs["chunk"].iloc[0], sent[:, a:b].tobytes())
                    for bucket, a, b in _slices(sent[0] >> np.uint64(64 - bits))]
        return pd.DataFrame(rows, columns=["bucket", "chunk", "windows"])

    return send


def _compare(sent: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, its windows that start in a document with a smaller id in another chunk."""
    parts = [np.frombuffer(data, np.uint64).reshape(3, -1) for data in sent["windows"]]
    first, second, ids = np.concatenate(parts, axis=1)
    chunks = np.repeat(sent["chunk"], [p.shape[1] for p in parts]).to_numpy()
    ids = ids.view(np.int64)
    order, least = _first_ids(ids, first, second)
    later = order[ids[order] > ids[order[least]]]
    later = later[np.argsort(chunks[later], kind="stable")]
    return pd.DataFrame([(chunk, -1, np.stack([first[later[a:b]], second[later[a:b]]]).tobytes())
                         for chunk, a, b in _slices(chunks[later])], columns=["chunk", "bucket", "keys"])


def _cut(bits: int):
    def cut(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        texts = docs["text"].tolist()
        chunk = Chunk([text if known else None for text, known in zip(texts, docs["known"])])
        starts, first, second = chunk.around(_hits(found), bits)
        ids = docs["id"].to_numpy()[chunk.owner[starts]]
        order, least = _first_ids(ids, first, second)
        gone = np.zeros(len(starts), bool)
        gone[order] = ids[order] > ids[order[least]]
        earlier = [np.frombuffer(keys, np.uint64).reshape(2, -1) for bucket, keys in zip(found["bucket"], found["keys"]) if bucket < 0]
        if earlier:
            pairs = np.dtype([("first", np.uint64), ("second", np.uint64)])
            there = np.unique(np.ascontiguousarray(np.concatenate(earlier, axis=1).T).view(pairs)[:, 0])
            at = np.searchsorted(there["first"], first)  # equal first hashes are next to each other
            while (more := (at < len(there)) & ~gone).any():
                entry = there[np.minimum(at, len(there) - 1)]
                same = more & (entry["first"] == first)
                gone |= same & (entry["second"] == second)
                at = np.where(same, at + 1, len(there))
        edge = np.zeros(len(chunk.words) + 1, np.int64)
        np.add.at(edge, starts[gone], 1)
        np.add.at(edge, starts[gone] + WINDOW, -1)
        keep = np.cumsum(edge[:-1]) == 0
        kept, sizes, removed = [], [], []
        for text, end, size in zip(texts, chunk.ends, chunk.sizes):
            words, mine = (text or "").encode().split(), keep[end - size: end]
            sizes.append(len(words))
            removed.append(len(mine) - int(mine.sum()))
            kept.append(b" ".join(compress(words, mine) if removed[-1] else words).decode())
        return pd.DataFrame({"doc_id": docs["id"].astype("Int64").where(docs["known"]), "text": kept, "n_words": sizes, "n_removed": removed})

    return cut


def bucket_bits(chunks: int) -> int:
    """How many leading bits of a hash name its bucket: about one bucket a chunk, as far as the hash has bits."""
    return min(max(1, int(chunks).bit_length()), 64 - int(REST))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed): the words that no earlier document has in a run of thirteen.

    Each row of ``docs`` gives one row; ``text`` holds the kept words, joined by one space, and
    is empty for null texts. doc_id is an integer. Rows with the same doc_id don't count as
    repeats of each other; those without a doc_id stay whole and are no source of repeats.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK + 1
    bits = bucket_bits(chunks)
    rows = docs.select(F.pmod(F.xxhash64("doc_id", text_hash()), F.lit(chunks)).alias("chunk"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                       F.col("doc_id").isNotNull().alias("known"), "text")
    reply = "chunk long, bucket long, keys binary"
    sent = rows.where("known").groupBy("chunk").applyInPandas(
        _send_blocks(bits), "bucket long, chunk long, anchor boolean, keys binary")
    hits = stored(sent.groupBy("bucket").applyInPandas(_probe, reply))
    windows = rows.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInPandas(
        _send_windows(bits), "bucket long, chunk long, windows binary")
    repeats = stored(windows.groupBy("bucket").applyInPandas(_compare, reply))
    return rows.groupBy("chunk").cogroup(hits.union(repeats).groupBy("chunk")).applyInPandas(
        _cut(bits), "doc_id long, text string, n_words long, n_removed long")
