"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set where more than half of the document's word shingles have it
set in their hash. Fingerprints at most ``distance`` bits apart are linked. Cut into
``distance + 2`` blocks of bits, two such fingerprints agree in at least two blocks, so
only fingerprints that share a pair of blocks are compared. The comparison is bit-sliced:
bit k of 64 fingerprints lies in one machine word, so a few word operations update 64
distances at once, and blocks whose distances have all passed the limit are given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewatch.llm.common import free_name, merge_labels, stored, text_hash
from tidewatch.llm.components import components

# Fingerprints of one pair of blocks that are compared in one piece; larger groups are tiled.
TILE = 4096
# 64-lane units whose distances are counted together.
UNITS = 1 << 15
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, unsigned; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: len(words) - shingle + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part: part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    @F.pandas_udf(LongType())
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return signed


def near_pairs(values: np.ndarray, ends: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j < ends[i] of ``values`` (uint64) that differ in at most ``distance`` bits."""
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, 0), (0, -n % 64))), axis=1, bitorder="little"))
    planes = planes.view("<u8")
    rows = np.arange(n)
    first = (rows + 1) >> 6
    spans = np.where(ends > rows + 1, ((ends - 1) >> 6) - first + 1, 0)
    total = np.cumsum(spans)
    # Counters start so that they overflow when the distance passes the limit.
    width = distance.bit_length()
    bias = (1 << width) - 1 - distance
    for begin in range(0, int(total[-1]) if n else 0, UNITS):
        unit = np.arange(begin, min(begin + UNITS, int(total[-1])))
        i = np.searchsorted(total, unit, side="right")
        word = first[i] + unit - (total[i] - spans[i])
        low = np.maximum(i + 1 - 64 * word, 0).astype(np.uint64)
        high = np.minimum(ends[i] - 64 * word, 64).astype(np.uint64)
        over = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))
        count = [np.full(len(unit), ALL if bias >> k & 1 else 0, np.uint64) for k in range(width)]
        for plane in range(64):
            carry = planes[plane][word] ^ (np.uint64(0) - (values[i] >> np.uint64(plane) & np.uint64(1)))
            for k in range(width):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry
            if plane % 4 == 3:
                alive = over != ALL
                if not alive.all():
                    i, word, over = i[alive], word[alive], over[alive]
                    count = [c[alive] for c in count]
                if not len(i):
                    break
        if len(i):
            unit, lane = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                                  bitorder="little"))
            yield i[unit], 64 * word[unit] + lane


def _spanning_links(distance: int):
    """Per group of rows (sorted by group), links that keep near fingerprints connected: one a row at most."""
    def links(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch["f"].to_numpy(np.int64).view(np.uint64)
        keys = batch[["bucket", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(values)])
        root = np.arange(len(values))
        for a, b in near_pairs(values, np.repeat(starts + sizes, sizes), distance):
            merge_labels(root, a, b)
        linked = np.flatnonzero(root != np.arange(len(root)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch[["bucket", "i", "j"]] == batch[["bucket", "i", "j"]].iloc[-1]).all(axis=1).to_numpy()
            cut = int(np.argmax(last))  # the last group may go on in the next batch
            rest = batch.iloc[cut:].reset_index(drop=True)
            if cut:
                yield links(batch.iloc[:cut])
        if rest is not None:
            yield links(rest)

    return run


def link_fingerprints(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``f`` as all pairs within ``distance`` bits would."""
    if distance == 0:
        return values.select(F.col("f").alias("a"), F.col("f").alias("b")).limit(0)
    blocks = distance + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]

    def block(k: int):
        return F.shiftrightunsigned("f", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))

    keys = values.select("f", F.posexplode(F.array(*[
        F.shiftleft(block(p), edges[q + 1] - edges[q]).bitwiseOR(block(q)) for p, q in combinations(range(blocks), 2)
    ])).alias("pair", "key")).select("f", F.xxhash64("pair", "key").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A group over the tile size is cut into parts, and each pair of parts is a group of its own.
    parts = F.ceil(F.col("n") / TILE).cast("int")
    mine = F.pmod(F.xxhash64("f"), parts).cast("int")
    groups = (keys.join(sizes, "bucket")
              .select("f", "bucket", mine.alias("p"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("q"))
              .select("f", "bucket", F.least("p", "q").alias("i"), F.greatest("p", "q").alias("j")))
    return (groups.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInPandas(_spanning_links(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id, row, root) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the row's own included.
    Null and empty texts have fingerprint zero, which links like any other. ``row`` is the
    text's hash, which tells rows with the same doc_id apart. A null doc_id counts only
    where a whole group has no other. ``root`` is the group's smallest fingerprint, which tells
    groups apart whose ``component_id`` is null or the same.
    """
    prints = stored(docs.select("doc_id", text_hash().alias("row"), _fingerprints(shingle)("text").alias("f")))
    by_print = stored(prints.groupBy("f").agg(F.min("doc_id").alias("first")))
    roots = components(link_fingerprints(by_print.select("f"), distance))
    rooted = by_print.join(roots, by_print["f"] == roots["node"], "left").select(
        "f", "first", F.coalesce("root", "f").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("f", "component_id", "root")
    return prints.join(named, "f", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id", "row", "root")


def keep_one_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Of rows that share that doc_id one stays. All columns are kept as they are.
    """
    found = near_duplicates(docs, shingle, distance)
    row, n = free_name(docs, "row"), free_name(docs, "n")
    # One row a group: the smallest text hash among the rows with the smallest doc_id.
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root", "doc_id").agg(F.min("row").alias("row")))
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("row").alias("kept_row"))
    rows = docs.withColumn(row, text_hash())
    joined = rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows[row] == kept["kept_row"]), "left_semi")
    # Rows repeated in full meet here; they lie together already.
    return (joined.withColumn(n, F.row_number().over(Window.partitionBy("doc_id", row).orderBy(row)))
            .where(F.col(n) == 1).select(*[joined[name] for name in docs.columns]))
