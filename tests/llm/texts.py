"""Invented prose in two invented languages."""

import random

SYLLABLES = {"aa": ["ta", "ko", "ri", "me", "su", "no"], "bb": ["ströß", "ung", "ich", "ver", "zö", "pf"]}


def prose(seed, words=120, lang="aa"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))
