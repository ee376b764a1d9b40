"""Words of a text as numbers, and the stretches of words that occur more than once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def word_numbers(words: Iterable[bytes]) -> np.ndarray:
    """One number per word, the same for equal words."""
    known: dict[bytes, int] = {}
    return np.array([known.setdefault(w, len(known)) for w in words], np.int64)


def stretch_numbers(numbers: np.ndarray, length: int) -> np.ndarray:
    """A number for each stretch of ``length`` words, the same for equal stretches only.

    Stretches are joined from two shorter ones that may overlap, so a few sorts are enough for any length.
    """
    size = 1
    while size < length and len(numbers):
        step = min(size, length - size)
        pairs = numbers[:-step] * (numbers.max() + 1) + numbers[step:]
        numbers, size = np.unique(pairs, return_inverse=True)[1], size + step
    return numbers


def repeated_words(numbers: np.ndarray, length: int) -> int:
    """How many words stand in a stretch of ``length`` words that the text has more than once."""
    stretches = stretch_numbers(numbers, length)
    if not len(stretches):
        return 0
    starts = np.flatnonzero(np.bincount(stretches)[stretches] > 1)
    edges = np.zeros(len(numbers) + 1, np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))
