"""Rows made up for the tests of the corpus jobs."""

from __future__ import annotations

import random


class Writer:
    """Makes up texts of words that no other text has."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)

    def words(self, n: int) -> list[str]:
        return ["".join(self.random.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(n)]

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def edited(self, text: str, changes: int) -> str:
        words = text.split()
        for i in self.random.sample(range(len(words)), changes):
            words[i] = self.words(1)[0]
        return " ".join(words)
