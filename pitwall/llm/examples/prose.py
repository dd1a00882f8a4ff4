"""Synthetic words and sentences, for examples where only the structure of the text matters."""

from __future__ import annotations

from random import Random

_SYLLABLES = "a e o ka lo mi ren tas vul bri don es ur né schu fä ño que ly tor".split()


class ProseGenerator(Random):
    """A seeded generator of synthetic text."""

    def chance(self, probability: float) -> bool:
        """Return True with the given probability."""
        return self.random() < probability

    def words(self, min_words: int, max_words: int) -> list[str]:
        """Generate between ``min_words`` and ``max_words`` lowercase words."""
        lengths = self.choices(
            (1, 2, 3, 4), (3, 3, 2, 1), k=self.randint(min_words, max_words)
        )
        return ["".join(self.choices(_SYLLABLES, k=length)) for length in lengths]

    def title(self, min_words: int = 1, max_words: int = 8) -> str:
        """Generate a capitalized phrase with no closing punctuation."""
        return " ".join(self.words(min_words, max_words)).capitalize()

    def sentence(self, min_words: int = 1, max_words: int = 22) -> str:
        """Generate one sentence."""
        *leading_words, last_word = self.words(min_words, max_words)
        words = [word + "," * self.chance(0.08) for word in leading_words] + [last_word]
        return " ".join(words).capitalize() + self.choice("........?!")

    def paragraph(self) -> str:
        """Generate a paragraph, ranging from one short sentence to several long ones."""
        if self.chance(0.15):
            return self.sentence(1, 4)
        return " ".join(self.sentence() for _ in range(self.randint(1, 6)))
