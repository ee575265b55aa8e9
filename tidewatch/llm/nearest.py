"""Exact search for the vectors with the highest inner products, by pivot-table elimination.

The distance of every vector to a few dozen fixed pivots is stored in a table. By the triangle
inequality, two vectors are at least as far apart as their distances to any pivot differ, and
the largest such difference limits their inner product from above. Each query takes its
candidates in the order of that limit and stops once the next limit lies below its k-th best
score, so no better one can follow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stored
from tidewatch.operators.ranking import top_per_group

# Pivots, and the vectors that they are chosen from.
PIVOTS, SAMPLE = 32, 2000
# About how many candidates and queries meet in one task.
CANDIDATES, QUERIES = 1 << 14, 1 << 12
# Candidates that a query scores first; each further helping is twice as large.
FIRST = 128
# Numbers beyond this have squares that double precision can't hold.
LARGEST = 1e150


def spread_out(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each the farthest from those before it."""
    chosen, away = [0], np.linalg.norm(vectors - vectors[0], axis=1)
    while len(chosen) < n and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
    return vectors[chosen]


def pivot_table(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, whole, far): vectors in whole numbers and their distances to the pivots of their length."""
    def scaled(rows: pd.Series) -> np.ndarray:
        return np.floor(np.stack(rows).astype(np.float64) * scale)

    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["embedding"]
    pivots = vectors.sparkSession.sparkContext.broadcast(
        {size: spread_out(scaled(rows), PIVOTS) for size, rows in sample.groupby(sample.map(len))})

    @F.pandas_udf("whole array<double>, far array<double>")
    def measured(rows: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"whole": None, "far": None}, index=rows.index, dtype=object)
        for size, part in rows.groupby(rows.map(len)):
            numbers = scaled(part)
            near = pivots.value.get(size, np.zeros((1, size)))  # a length that the sample lacks: the origin
            out.loc[part.index, "whole"] = pd.Series(list(numbers), part.index)
            out.loc[part.index, "far"] = pd.Series(list(np.stack([np.linalg.norm(numbers - p, axis=1) for p in near], axis=1)), part.index)
        return out

    return vectors.select("vec_id", measured("embedding").alias("t")).select("vec_id", "t.*")


def best(ids: np.ndarray, vectors: np.ndarray, limits: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the ``k`` best candidates, best first, and how many were scored.

    ``limits`` holds a number for each candidate that its score doesn't exceed.
    """
    order = np.argsort(-limits)
    found, scores, done, step = ids[:0], np.zeros(0, np.int64), 0, FIRST
    while done < len(order) and (len(found) < k or limits[order[done]] >= scores[-1]):
        take = order[done: done + step]
        found = np.append(found, ids[take])
        scores = np.append(scores, np.clip(vectors[take] @ query, -2 ** 63, 2 ** 63 - 1))
        first = np.lexsort((found, -scores))[:k]
        found, scores, done, step = found[first], scores[first], done + len(take), 2 * step
    return found, scores, done


def _tile(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best candidates of the tile for each query in it."""
        asks = rows["asks"].to_numpy()
        vectors, far = np.stack(rows["whole"]), np.stack(rows["far"])
        squares = np.einsum("ij,ij->i", vectors, vectors)
        ids, out = rows["vec_id"].to_numpy(), []
        if squares.max() >= 2 ** 53:  # past that, doubles can't hold every sum
            vectors = np.array([[int(x) for x in vector] for vector in vectors], object)
        ids_c, vectors_c, far_c, squares_c = (x[~asks] for x in (ids, vectors, far, squares))
        for own, query, away, square in zip(ids[asks], vectors[asks], far[asks], squares[asks]):
            apart = np.abs(far_c - away).max(axis=1)
            limits = (square + squares_c) * (0.5 + 1e-9) - apart * apart / 2  # the excess covers rounding
            other = ids_c != own
            found, scores, _ = best(ids_c[other], vectors_c[other], limits[other], query, k)
            out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest scores for each query.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on vec_id, and all other rows
    are candidates for each row that meets it. Numbers are multiplied by ``scale`` and rounded
    down; the score is their inner product, at most as large as a long. Ties go to the smaller
    vec_id. Rows whose id or vector is null and vectors that are empty or hold a null, a
    non-finite number or one beyond 1e150 take no part. Vectors of different lengths aren't
    compared. Of rows with the same vec_id, the one with the smallest vector counts.

    Queries and candidates meet in tiles of bounded size, so the work grows with the product of
    their numbers; what elimination saves depends on how much the vectors cluster.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False))) & (F.size(numbers) > 0)
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(numbers).alias("embedding")))
    table = stored(pivot_table(rows, scale))
    n, asking = table.agg(F.count("*"), F.count_if(queries)).first()
    parts, blocks = n // CANDIDATES + 1, asking // QUERIES + 1

    def dealt(name: str, into: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(into)).cast("int").alias(name)

    def every(name: str, into: int):
        return F.explode(F.sequence(F.lit(0), F.lit(into - 1))).alias(name)

    candidates = table.select("*", F.lit(False).alias("asks"), dealt("part", parts), every("block", blocks))
    asked = table.where(queries).select("*", F.lit(True).alias("asks"), every("part", parts), dealt("block", blocks))
    tiles = candidates.unionByName(asked).groupBy(F.size("whole"), "part", "block")
    found = tiles.applyInPandas(_tile(k), "query_id long, vec_id long, score long")
    return top_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k).select(
        "query_id", "rank", "vec_id", "score")
