"""Benchmark passages in training documents, found by spaced seeds.

A seed is a hash of the words at fixed positions of a short span; the positions in between
are ignored, so a copied passage still matches where single words were replaced. Seeds of
the benchmark are joined with those of every position of every document. Each hit lines a
document up with an item, and the aligned words around it decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import free_name, stored, text_hash

# A passage counts if so many words in a row (or the whole item, if shorter) agree but for one in five.
OVERLAP = 13
AGREE = 0.8
# Items of fewer words must agree in all of them.
EXACT = 7
# Positions of a span that count, 1, and that are ignored, 0. Wherever the replaced words of a passage
# stand, one of the first two masks finds it; items shorter than OVERLAP need all four.
MASKS = ("111101", "1101101")
SHORT_MASKS = ("101111", "1110011")
# Seeds of the benchmark that are broadcast at once, about 50 bytes each.
BLOCK = 500_000
# Documents are cut into parts of so many words, or as many as the longest item has.
PART = 1000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; the text's first may be preceded by nothing else."""
    return F.split(F.regexp_replace(F.lower(text), r"^[^\p{L}\p{N}]+", ""), r"[^\p{L}\p{N}]+")


def _seed(tokens: str, at: Column, mask: str) -> Column:
    return F.xxhash64(F.lit(mask), *[F.get(tokens, at + k) for k, bit in enumerate(mask) if bit == "1"])


def masks_for(sizes: list[int]) -> list[str]:
    """The masks that find every passage of items with so many words."""
    exact = ["1" * size for size in sorted(set(sizes)) if 0 < size < EXACT]
    short = SHORT_MASKS if any(EXACT <= size < OVERLAP for size in sizes) else ()
    return [*(MASKS if any(size >= EXACT for size in sizes) else ()), *short, *exact]


def _item_seeds(items: DataFrame, masks: list[str]) -> DataFrame:
    """(key, item_at, seed, before): each item's seeds, and the seed of the same mask one word earlier."""
    size, at = F.size("item"), F.col("item_at")
    placed = items.select("key", "item", F.posexplode("item").alias("item_at", "word"))
    fits = [((size == len(mask)) if mask == "1" * len(mask) else (size >= EXACT)) & (at + len(mask) <= size) for mask in masks]
    seeds = F.array(*[F.when(fit, F.struct(_seed("item", at, mask).alias("seed"), F.when(at > 0, _seed("item", at - 1, mask)).alias("before")))
                      for fit, mask in zip(fits, masks)])
    return placed.select("key", "item_at", F.inline(F.array_compact(seeds))).distinct()


def _parts(docs: DataFrame, longest: int) -> DataFrame:
    """(doc_id, row, origin, near, first, last): the words of all documents in parts of bounded size.

    ``near`` holds the document's words from ``origin`` on: those of the part, from ``first`` to
    ``last`` in it, and ``longest`` more on either side, where there are so many.
    """
    size, tokens = max(PART, longest), F.col("tokens")
    rows = docs.select("doc_id", text_hash().alias("row"), words(F.col("text")).alias("tokens"))
    parts = F.transform(F.sequence(F.lit(0), F.size(tokens) - 1, F.lit(size)), lambda begin: F.struct(
        begin.alias("begin"), F.slice(tokens, F.greatest(begin - longest, F.lit(0)) + 1, size + 2 * longest).alias("near")))
    origin, first = F.greatest(F.col("begin") - longest, F.lit(0)), F.least("begin", F.lit(longest))
    return (rows.where(tokens.isNotNull()).select("doc_id", "row", F.inline(parts))
            .select("doc_id", "row", origin.alias("origin"), "near", first.alias("first"),
                    (F.least(first + size, F.size("near")) - 1).alias("last")))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, row, item_id, start, matched): each benchmark passage that a document holds.

    ``start`` is the document's word at which the item would begin, ``matched`` the number of
    the item's words found in place. ``row`` is the text's hash, which tells rows with the same
    doc_id apart. Items of fewer than seven words count where they occur word for word, so leave
    out of ``benchmark`` those that any text may hold. Null texts and items without words match nothing.
    """
    items = stored(benchmark.where(F.col("text").isNotNull())
                   .select("item_id", F.filter(words(F.col("text")), lambda w: w != "").alias("item")).distinct()
                   .withColumn("key", F.xxhash64("item_id", "item")))
    # Lengths from OVERLAP on are alike, so the set is small.
    sizes, longest = items.agg(F.collect_set(F.least(F.size("item"), F.lit(OVERLAP))), F.max(F.size("item"))).first()
    masks = masks_for(sizes) or list(MASKS)
    seeds = stored(_item_seeds(items, masks))
    blocks = seeds.count() // BLOCK + 1
    at = F.col("at")
    placed = (_parts(docs, longest or 1).select("*", F.explode(F.sequence("first", "last")).alias("at"))
              .select("*", F.posexplode(F.array(*[_seed("near", at, mask) for mask in masks])).alias("mask", "seed")))
    # Of hits that follow each other word by word, the first one stands for all.
    earlier = reduce(lambda other, k: F.when(F.col("mask") == k, _seed("near", at - 1, masks[k])).otherwise(other),
                     range(len(masks)), F.lit(None).cast("long"))
    new = F.col("before").isNull() | (at == 0) | (F.col("before") != earlier)
    found = []
    for block in range(blocks):  # each broadcast is bounded, however large the benchmark
        mine = F.pmod("key", F.lit(blocks)) == block
        hits = placed.join(F.broadcast(seeds.where(mine)), "seed").where(new)
        start = at - F.col("item_at")
        lined = (hits.join(F.broadcast(items.where(mine)), "key")
                 .select("doc_id", "row", "item_id", "item", (F.col("origin") + start).alias("start"), F.least(start, F.lit(0)).alias("cut"),
                         # The document's words in the item's place; what lies before the document is cut from both.
                         F.slice("near", F.greatest(start, F.lit(0)) + 1,
                                 F.size("item") + F.least(start, F.lit(0))).alias("there"))
                 # Equal passages of a document are compared once.
                 .groupBy("doc_id", "row", "item_id", "item", "cut", "there").agg(F.min("start").alias("start")))
        found.append(lined)
    lined = reduce(DataFrame.union, found)
    item = F.slice("item", 1 - F.col("cut"), F.size("there"))
    same = lined.select("doc_id", "row", "item_id", "start", F.size("item").alias("size"),
                        F.zip_with(item, "there", lambda a, b: (a == b).cast("int")).alias("same"))
    run = F.least(F.lit(OVERLAP), "size")
    least = F.when(F.col("size") < EXACT, F.col("size")).otherwise(F.ceil(run * AGREE))
    enough = F.exists(F.sequence(F.lit(1), F.size("same") - run + 1), lambda k: F.aggregate(
        F.slice("same", k, run), F.lit(0), lambda total, hit: total + hit) >= least)
    matched = F.aggregate("same", F.lit(0), lambda total, hit: total + hit)
    return (same.where((F.size("same") >= run)).where(enough)
            .groupBy("doc_id", "row", "item_id").agg(F.max(F.struct(matched.alias("matched"), -F.col("start"))).alias("best"))
            .select("doc_id", "row", "item_id", (-F.col("best.col2")).alias("start"), "best.matched"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    row = free_name(docs, "row")
    bad = contaminated(docs, benchmark).select(F.col("doc_id").alias("bad_id"), F.col("row").alias("bad_row")).distinct()
    rows = docs.withColumn(row, text_hash())
    return rows.join(bad, rows["doc_id"].eqNullSafe(bad["bad_id"]) & (rows[row] == bad["bad_row"]), "left_anti").drop(row)
