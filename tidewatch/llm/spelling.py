"""Spelling variants: words one letter apart, grouped under the spelling that is far more frequent.

Each word is cut into its overlapping pairs of letters, its grams, in one order for all words:
rare ones first. One edit touches at most two neighbouring grams, so of two disjoint grams
among a word's three rarest, its pivots, one stays whole in every word one letter away, and
there it is among the rarest too, or else the other word's pivots are found here. The pivots
are chosen as the rarest disjoint pair and looked up among all words' rarest grams. The edit
lies on one side of the gram that stays, so the other side agrees with it: both must begin
alike up to the gram, or end alike from it on. What is found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stored

# Latin letters, with and without accents.
WORD = "([A-Za-zÀ-ÿ]+)"
# Grams are counted by hash, so that the table of counts has a fixed size.
GRAM_KEYS = 1 << 16
# Up to so many letters, a known part of a word is short.
SHORT = 4
# A form is so many times as frequent as its variant, so a chain of forms is short.
RATIO = 10


def vocabulary(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the words of all texts that have enough letters and occur often enough.

    Words are unbroken runs of Latin letters; only A to Z are written small. Null texts have none.
    """
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(1))).alias("word"))
    return (words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def gram_key(gram: str) -> int:
    return crc32(gram.encode()) % GRAM_KEYS


def rarest(word: str, counts: dict[int, int]) -> tuple[list[int], list[int]]:
    """Where the word's two pivots begin, and where its three rarest grams do, with all places of equal grams."""
    grams = [word[i: i + 2] for i in range(len(word) - 1)]
    order = [(counts.get(gram_key(gram), 0), gram) for gram in grams]
    last = sorted(order)[2]
    prefix = [i for i, gram in enumerate(order) if gram <= last]
    pair, cheapest = (float("inf"), 0, 0), []  # cheapest: of the grams up to each
    for k, i in enumerate(prefix):
        before = k - 1 if k and prefix[k - 1] < i - 1 else k - 2  # the last gram that doesn't overlap
        if before >= 0:
            pair = min(pair, (cheapest[before][0] + order[i][0], cheapest[before][1], i))
        cheapest.append(min([(order[i][0], i), *cheapest[-1:]]))
    return list(pair[1:]), prefix


def signature(word: str) -> int:
    """A bit for each gram; one edit takes two grams away and adds two, at most."""
    return reduce(or_, (1 << gram_key(word[i: i + 2]) % 63 for i in range(len(word) - 1)))


def _keys(side: str, known: str, beside: str, apart: str) -> Column:
    """Hashes of what agrees if the edit lies beyond the ``known`` part of the word.

    A short part would find too many words. The rest has one edit, so of two halves of it, which
    together are no longer than the shorter word's rest, one agrees as well.
    """
    size = F.expr(f"char_length({known})")
    rest = f"cast((length - 1 - char_length({known})) / 2 as int)"
    both = [F.xxhash64("length", F.lit(side + name), F.expr(part.format(rest=rest))) for name, part in (("+", beside), ("-", apart))]
    return F.when(size > SHORT, F.array(F.xxhash64("length", F.lit(side), F.expr(known)))).otherwise(F.array(*both))


def _lookup(words: DataFrame, places: str, side: str, lengths: tuple[int, ...]) -> DataFrame:
    """A row for each of the word's ``places``, each side of the gram there and each difference in length; columns begin with ``side``."""
    length = F.explode(F.array(*[F.char_length("word") + more for more in lengths]))
    each = words.select("word", "n", "signature", F.explode(places).alias("at")).select("*", length.alias("length"))
    head = _keys("head", "left(word, at + 2)", "left(word, at + 2 + {rest})", "concat(left(word, at + 2), '.', right(word, {rest}))")
    tail = _keys("tail", "substring(word, at + 1)", "substring(word, at + 1 - {rest})", "concat(left(word, {rest}), '.', substring(word, at + 1))")
    return each.select(F.explode(F.concat(head, tail)).alias("key"), *[F.col(name).alias(f"{side}_{name}") for name in ("word", "n", "signature")])


def near_pairs(words: DataFrame) -> DataFrame:
    """(a_word, a_n, b_word, b_n): each pair of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart.

    Every pair comes once, with the smaller word first. ``words`` holds each word once, and none
    of fewer than four letters.
    """
    gram = F.explode(F.regexp_extract_all("word", F.lit("(?=(..))"), F.lit(1)))
    counted = words.select(gram.alias("gram")).groupBy((F.crc32("gram") % GRAM_KEYS).alias("key")).count()
    counts = words.sparkSession.sparkContext.broadcast({row["key"]: row["count"] for row in counted.collect()})

    @F.pandas_udf("pivots array<int>, prefix array<int>, signature long")
    def indexed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*rarest(word, counts.value), signature(word)) for word in batch], columns=["pivots", "prefix", "signature"])

    rows = stored(words.select("word", "n", indexed("word").alias("found")).select("word", "n", "found.*"))
    # Most candidates fail on their signatures, which takes far less time than to compare the words.
    close = ((F.bit_count(F.col("a_signature").bitwiseXOR(F.col("b_signature"))) <= 4)
             & (F.levenshtein("a_word", "b_word", 1) == 1))
    pairs = _lookup(rows, "pivots", "a", (-1, 0, 1)).join(_lookup(rows, "prefix", "b", (0,)), "key").where(close)
    one, other = (F.struct(F.col(f"{side}_word").alias("word"), F.col(f"{side}_n").alias("n")) for side in "ab")
    found = pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    return found.select(*[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in "ab" for name in ("word", "n")])


def variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n).

    ``n_near`` counts the words one letter away. ``form`` is the most frequent of them, the first
    in code-point order if several are, provided that it is at least RATIO times as frequent as
    the word; else it is null. ``root`` is where following the forms ends, the word itself if it
    has none. ``words`` is as in :func:`near_pairs`.
    """
    words = stored(words)
    pairs = stored(near_pairs(words))
    both = pairs.union(pairs.select("b_word", "b_n", "a_word", "a_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b_word").alias("form")))
    near = both.groupBy(F.col("a_word").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= RATIO * F.col("n"), F.struct(F.col("best.form"), (-F.col("best.less")).alias("n"))).alias("to")))
    roots = chains(found.where(F.col("to").isNotNull()).select("word", F.col("to.form").alias("form")))
    return found.join(roots, "word", "left").select(
        "word", F.col("to.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("to.n").alias("form_n"))


def chains(forms: DataFrame) -> DataFrame:
    """(word, root) of each row of ``forms`` (word, form): where following the forms ends.

    Each step goes to a word RATIO times as frequent, so no chain is long or comes back.
    """
    roots, moved = stored(forms.select("word", F.col("form").alias("root"))), 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots, moved = step.select("word", "root"), step.where("moved").limit(1).count()
    return roots
