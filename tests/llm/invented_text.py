"""Invented text for the tests."""

from __future__ import annotations

import random


def sentence(draw: random.Random, n_words: int, letters: str = "abdeiklmnorstu") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n_words))
