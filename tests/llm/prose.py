"""Generators for synthetic words and text."""

from __future__ import annotations

from random import Random

SYLLABLES = {
    "north": "sk tr ø ng fj ar en vik hol".split(),
    "south": "la mo ri ña ta ci do ve lu".split(),
    "east": "ши ко ра не ст во ли да мо".split(),
}


def words(rng: Random, num_words: int, language: str = "south") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int, language: str = "south") -> str:
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = prose(rng, 1, "north")
    return " ".join(tokens)
