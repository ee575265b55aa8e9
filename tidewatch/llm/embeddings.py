"""Near-duplicate embeddings: all pairs of vectors by cosine, screened with 8-bit integers.

Distinct vectors are dealt into blocks, and each pair of blocks is one tile of work. A tile
multiplies the quantised vectors first. How far a vector lies from its quantised form is
known exactly, which bounds the error of each product; only pairs that may reach the
threshold within that bound are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import merge_labels, stored
from tidewatch.llm.components import components

# Vectors of a block, and rows of a tile multiplied at once.
BLOCK, STRIP = 4096, 512
PAIRS = 1 << 17


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers up to 127, the factor of each, and its distance from the true vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    factor = 127 / np.abs(unit).max(axis=1)
    whole = np.rint(unit * factor[:, None])
    return whole.astype(np.int8), factor, np.linalg.norm(unit - whole / factor[:, None], axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yield index pairs with a cosine of at least ``threshold`` between the rows of two arrays."""
    (qa, fa, ea), (qb, fb, eb) = quantise(a), quantise(b)
    # 32-bit floats hold these integer products exactly up to 1,040 dimensions.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    right, norms = qb.astype(exact).T, (np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    scale = (1 / fb).astype(exact)
    # |x.y - x'.y'| <= |x - x'| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|.
    least = ((threshold - ea - (1 + ea) * eb.max() - 1e-5) * fa).astype(exact)
    for begin in range(0, len(a), STRIP):
        rows = slice(begin, begin + STRIP)
        i, j = np.nonzero((qa[rows].astype(exact) @ right) * scale >= least[rows, None])
        i += begin
        for part in range(0, len(i), PAIRS):
            x, y = i[part: part + PAIRS], j[part: part + PAIRS]
            near = np.einsum("ij,ij->i", a[x], b[y]) / (norms[0][x] * norms[1][y]) >= threshold
            yield x[near], y[near]


def _tile(threshold: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """For each linked vector, how many vectors of the tile it links to, and the tile's root of its group."""
        rows = rows.sort_values("id", ignore_index=True)
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        ids, copies = rows["id"].to_numpy(), rows["n"].to_numpy()
        mixed = rows["i"].iloc[0] != rows["j"].iloc[0]
        left = np.flatnonzero(rows["block"] == rows["i"])
        right = np.flatnonzero(rows["block"] == rows["j"])
        count, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for x, y in close_pairs(vectors[left], vectors[right], threshold) if len(left) and len(right) else ():
            a, b = left[x], right[y]
            a, b = a[a != b], b[a != b]
            np.add.at(count, a, copies[b])
            if mixed:
                np.add.at(count, b, copies[a])
            merge_labels(root, a, b)
        linked = count > 0
        return pd.DataFrame({"id": ids[linked], "links": count[linked], "root": ids[root[linked]]})

    return links


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of at least ``threshold``, ``component_id`` is
    the smallest vec_id that links reach, and one vector of each group is ``kept``. Vectors that
    are null, empty or zero or hold a null or non-finite number link with nothing, as do vectors
    of different lengths. Equal vectors are compared once. All pairs of distinct vectors are
    compared, so the work grows with their square.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = rows.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = stored(rows.where("embedding is not null").groupBy("embedding")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    # Two distinct vectors may share a repeated vec_id; then they are one node of the links.
    blocks = distinct.count() // BLOCK + 1
    tiles = (distinct.withColumn("block", F.pmod(F.xxhash64("embedding"), F.lit(blocks)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("size", F.size("embedding"))
             .select("id", "n", "embedding", "size", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    found = stored(tiles.groupBy("size", "i", "j").applyInPandas(_tile(threshold), "id long, links long, root long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select("id", "root"))
    named = (distinct.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "id").alias("root")))
    component = F.coalesce("root", "vec_id")
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
