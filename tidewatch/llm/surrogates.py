"""Personal data replaced by surrogates of the same kind.

A surrogate has the format of what it replaces: digits for digits, letters for letters of
the same script and case, the same signs between them; a name keeps its title and its last
letter, on which gender often rests. The replacement is a keyed permutation of all values of
one format, so a value gets the same surrogate wherever it occurs, two values never share
one, and none stays as it was. Without the key it can't be undone.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category, name

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stored

# Letters that stand in for each other, by script and role; capital letters follow them.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ")
PLACE = {letter: (alphabet, k) for alphabet in ALPHABETS for k, letter in enumerate(alphabet)}


@lru_cache(maxsize=100_000)
def place(letter: str) -> tuple[str, int] | None:
    """The letters that may stand for ``letter``, all small, and its position among them; None if there is no other.

    Where ALPHABETS has none, these are the letters of its kind and script among its neighbours in
    Unicode.
    """
    small = letter.lower()
    if small in PLACE or not letter.isalpha():
        return PLACE.get(small)
    if len(small) > 1 or len(small.upper()) > 1:  # such as the sharp s, which has no capital of one letter
        return None
    def kind(x: str) -> tuple[str, str]:
        return category(x), name(x, "").split(" ")[0]  # a letter's name begins with its script

    begin = ord(small) & ~127
    near = "".join(x for x in map(chr, range(begin, begin + 128)) if kind(x) == kind(small) and x not in PLACE
                   and x.lower() == x and len(x.upper()) == 1 and x.upper().lower() == x)
    return (near, near.index(small)) if small in near and len(near) > 1 else None


# What stands before a secret and stays: a key word with its sign and an opening quote, or nothing before an access key.
# Tokens often end a quoted address, so a quote ends them.
SECRET_KEY = r"(?i:password|(?P<bare>token)|api[ _-]?key)[\"']?[ \t]*[=:]+>?[ \t]*[\"']?(?=\S*[^\W_])|\b(?=AKIA[0-9A-Z]{16}\b)"
# Signs that belong to the letter before them, and scripts whose vowels are such signs.
LETTER = r"(?:[^\W\d_]|[\u0300-\u036f\u0591-\u05c7\u0610-\u065f\u0900-\u0963\u0971-\u0dff\u0e00-\u109f\u1780-\u17d3])"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"AKIA[0-9A-Z]{16}\b|(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|(?(bare)[^\s\"]+|\S+)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w+])\+?(?:\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    "ssn": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "name": r"(?:(?<=\bMr )|(?<=\bMr\. )|(?<=\bMrs )|(?<=\bMrs\. )|(?<=\bMs\. )|(?<=\bDr\. )|(?<=\bHerr )|(?<=\bFrau )|(?<=\bSeñor )"
            r"|(?<=\bSeñora )|(?<=\bMadame )|(?<=\bMonsieur ))[^\W\d_a-z]" + LETTER + r"+(?: [^\W\d_a-z]" + LETTER + "+)?",
}
ENTITY = re.compile("|".join((f"(?:{SECRET_KEY})" if kind == "secret" else "") + f"(?P<{kind}>{pattern})"
                             for kind, pattern in PATTERNS.items()))
# Whatever is replaced holds a digit or an at sign, or follows one of these.
TITLE = re.compile(r"\b(?:Mrs?|Ms|Dr|Herr|Frau|Señora?|Madame|Monsieur)\b")
HINT = re.compile(r"[\d@]|(?i:password|token|api[ _-]?key)|" + TITLE.pattern)


def _shuffle(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: a balanced network, walked until the result fits."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in reversed(range(6)) if back else range(6):
            code = hmac.digest(key, b"%d:%d:%d" % (step, size, left if back else right), "sha256")
            mixed = int.from_bytes(code * (half // 256 + 1)) & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def _replaced(value: int, size: int, key: bytes) -> int:
    """Another number below ``size``: one step along a secret cycle through all of them."""
    return _shuffle((_shuffle(value, size, key) + 1) % size, size, key, back=True) if size > 1 else value


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """What stands for ``value``; the same digits or letters in another layout get the same ones.

    Each part of a name has its own surrogate, so a surname stays the same with and without a first name.
    """
    if kind == "name" and " " in value:
        return " ".join(surrogate(kind, part, key) for part in value.split(" "))
    key = hashlib.sha256(key + kind.encode()).digest()
    if kind == "ip":
        number = _replaced(int.from_bytes(bytes(map(int, value.split(".")))), 1 << 32, key)
        return ".".join(map(str, number.to_bytes(4)))
    places = [k for k, letter in enumerate(value) if place(letter)]
    if kind == "name":  # the last letter stays
        places = [k for k in places if k + 1 < len(value)] or places
    elif kind == "phone":  # and what comes before the last ten digits, a country's code
        places = places[-10:]
    if not places:  # no letter has a stand-in
        return hmac.digest(key, value.encode(), "sha256").hex()
    number, size = 0, 1
    for k in places:
        alphabet, at = place(value[k])
        number, size = number * len(alphabet) + at, size * len(alphabet)
    number, out = _replaced(number, size, key), list(value)
    for k in reversed(places):
        alphabet, _ = place(value[k])
        number, at = divmod(number, len(alphabet))
        out[k] = alphabet[at].upper() if value[k].isupper() else alphabet[at]
    return "".join(out)


def _with_mentions(text: str) -> re.Pattern:
    """ENTITY, and the names that it finds in the text also where they stand without a title, whole or by the surname."""
    names = {match["name"] for match in ENTITY.finditer(text) if match["name"]}
    names |= {name.rsplit(" ", 1)[-1] for name in names}
    if not names:
        return ENTITY
    known = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return re.compile(rf"{ENTITY.pattern}|(?<!\w)(?P<mention>{known})(?!\w)")


def replace(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, value, surrogate) of each."""
    if not HINT.search(text):
        return text, []
    found: list[tuple[str, str, str]] = []

    def stand_in(match: re.Match) -> str:
        kind, value = match.lastgroup, match[match.lastgroup]
        kind = "name" if kind == "mention" else kind
        found.append((kind, value, surrogate(kind, value, key)))
        return match[0][:-len(value)] + found[-1][2]

    entity = _with_mentions(text) if TITLE.search(text) else ENTITY
    return entity.sub(stand_in, text), found


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, n_replaced) for every row of ``docs``; null texts stay null.

    Raises ValueError if two values of the corpus got the same surrogate, or one got itself;
    only a fingerprint of each value is kept for that check.
    """
    @F.pandas_udf("text string, pairs array<struct<value long, stand_in long>>")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def code(kind: str, value: str) -> int:
            return int.from_bytes(hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:8], signed=True)

        for texts in batches:
            rows = [(None, []) if text is None else replace(text, key) for text in texts]
            yield pd.DataFrame({"text": [text for text, _ in rows], "pairs": [
                [{"value": code(kind, value), "stand_in": code(kind, new)} for kind, value, new in found] for _, found in rows]})

    found = stored(docs.select("doc_id", replaced.asNondeterministic()("text").alias("found")).select("doc_id", "found.*"))
    pairs = found.select(F.explode("pairs").alias("pair")).select("pair.*")
    shared = pairs.groupBy("stand_in").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    if shared.where("least != most or least = stand_in").limit(1).count():
        raise ValueError("two values share a surrogate, or one kept its own; use another key")
    return found.select("doc_id", "text", F.size("pairs").alias("n_replaced"))
