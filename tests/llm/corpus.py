"""Synthetic text for the corpus operator tests."""

from __future__ import annotations

import random

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "di", "po", "gal", "fe")


def generate_words(seed: int, n: int, syllables=SYLLABLES) -> list[str]:
    """Generate ``n`` synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def generate_prose(seed: int, n: int = 80, syllables=SYLLABLES) -> str:
    """Generate ``n`` synthetic words grouped into eight-word sentences."""
    words = generate_words(seed, n, syllables)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n, 8)
    )


# Null and duplicate IDs, duplicate rows, and texts that are null, empty, wordless or very long.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (9004, "?! \0 \U0001f600"),
    (None, generate_prose(9005)),
    (None, None),
    (9006, generate_prose(9006)),
    (9006, generate_prose(9006)),
    (9006, generate_prose(9007)),
    (-9008, generate_prose(9008, 40_000)),
    (9009, "z" * 200_000),
]
