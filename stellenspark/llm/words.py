"""Words and their 64-bit codes: the representation that the text operators share.

Texts are handled one document at a time inside Arrow batches, so a task's memory is bounded
by its batch and its longest text, whatever the size of the table.
"""

import re

import numpy as np
import xxhash

WORD_OR_SIGNS = re.compile(r"\w+|[^\w\s]+")


class Codes(dict):
    """Codes of words, kept for the words met lately; holds at most `limit` words."""

    def __init__(self, limit: int = 1 << 18):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes | str) -> int:
        if len(self) >= self.limit:
            self.clear()
        raw = word.encode("utf-8", "surrogatepass") if isinstance(word, str) else word
        code = self[word] = xxhash.xxh64_intdigest(raw)
        return code

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def plain_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin code of every `width` neighbouring codes; empty if there are fewer."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base, out = np.uint64(0x9E3779B97F4A7C15), codes[:n].copy()
    for k in range(1, width):
        out *= base
        out += codes[k : k + n]
    return out * base
