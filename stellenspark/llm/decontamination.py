"""Benchmark passages in texts, found by greedy string tiling.

A text and a test item are candidates once they share a seed, a window of a few words. The
longest common run of words is then marked as a tile, again and again among the words still
unmarked, until no run as long as a seed is left. Tiles may lie in any order, so reordered
passages count in full. An item leaks into a text that covers enough of it.
"""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stellenspark.llm.words import Codes, window_codes

WORD = re.compile(r"\w+")
LEAKS = "array<struct<item_id: long, item_words: int, covered: int>>"


def matching_runs(item: np.ndarray, text: np.ndarray, at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item start, text start, length) of the longest runs of equal codes.

    Equal pairs are looked at about `at_once` at a time and only the ends of runs are kept, so a word
    repeated in both takes little memory.
    """
    order = np.argsort(item, kind="stable")
    low, high = (np.searchsorted(item[order], text, side) for side in ("left", "right"))
    places = np.flatnonzero(high > low)
    low, counts = low[places], (high - low)[places]
    parts = np.cumsum(counts) // at_once
    starts, ends = [], []
    for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(parts)) + 1):
        n = counts[part]
        b = np.repeat(places[part], n)
        a = order[np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(len(b))]
        first = (a == 0) | (b == 0) | (item[a - 1] != text[b - 1])
        last = (a == len(item) - 1) | (b == len(text) - 1)
        last[~last] = item[a[~last] + 1] != text[b[~last] + 1]
        starts.append((a[first], b[first]))
        ends.append((a[last], b[last]))
    (a, b), (end, other) = (map(np.concatenate, zip(*found)) for found in (starts, ends))
    order = np.lexsort((a, b - a))
    return a[order], b[order], end[np.lexsort((end, other - end))] - a[order] + 1


def without(runs: tuple[np.ndarray, ...], side: int, start: int, stop: int) -> tuple[np.ndarray, ...]:
    """What is left of `runs` outside [start, stop) of the item (side 0) or the text (side 1)."""
    a, b, n = runs
    before, after = (np.clip(edge - runs[side], 0, n) for edge in (start, stop))
    pieces = (np.r_[a, a + after], np.r_[b, b + after], np.r_[before, n - after])
    return tuple(x[pieces[2] > 0] for x in pieces)


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(item start, text start, length) of the tiles, longest first; ties go to the first in the item.

    Windows of `least` codes are compared by their Karp-Rabin codes, and windows that match at
    neighbouring places on both sides make up one run.
    """
    runs, tiles = matching_runs(window_codes(item, least), window_codes(text, least)), []
    while len(runs[0]):
        a, b, n = runs
        longest = np.flatnonzero(n == n.max())
        best = longest[np.lexsort((b[longest], a[longest]))[0]]
        x, y, length = int(a[best]), int(b[best]), int(n[best]) + least - 1
        tiles.append((x, y, length))
        runs = without(without(runs, 0, x - least + 1, x + length), 1, y - least + 1, y + length)
    return tiles


class Items:
    """Test items with an index from the code of each window to the items that hold it."""

    def __init__(self, ids: list[int], texts: list[str | None], least: int):
        codes, self.least = Codes(), least
        self.items = [(i, codes.of(WORD.findall((t or "").lower()))) for i, t in zip(ids, texts)]
        self.holders = defaultdict(set)
        for at, (_, item) in enumerate(self.items):
            for code in window_codes(item, least).tolist():
                self.holders[code].add(at)
        seeds = np.array(list(self.holders), np.uint64)
        self.shift = np.uint64(64 - min(26, max(12, len(seeds).bit_length() + 4)))
        self.filter = np.zeros(1 << (64 - int(self.shift)), bool)
        self.filter[seeds >> self.shift] = True

    def leaks(self, text: np.ndarray, coverage: float) -> list[dict]:
        windows = window_codes(text, self.least)
        found = set()
        for code in windows[self.filter[windows >> self.shift]].tolist():
            found |= self.holders.get(code, set())
        out = []
        for at in sorted(found):
            item_id, item = self.items[at]
            covered = sum(t[2] for t in greedy_tiles(item, text, self.least))
            if covered >= coverage * len(item):
                out.append({"item_id": item_id, "item_words": len(item), "covered": covered})
        return out


def find_leaks(
    docs: DataFrame, items: DataFrame, least: int = 5, coverage: float = 0.8, block_bytes: int = 16 << 20
) -> DataFrame:
    """(doc_id, item_id, item_words, covered) where a text covers `coverage` of an item's words.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. Words are runs
    of letters and digits, in lower case. Items with fewer than `least` words, null texts and empty
    texts never match; repeated rows give repeated results. Items are broadcast in blocks of about
    `block_bytes`, each with a pass over the texts of its own, so their number isn't bound.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().to_pydict()
        shared = docs.sparkSession.sparkContext.broadcast((rows["item_id"], rows["text"]))
        part = docs.select("doc_id", F.inline(leak_finder(shared, least, coverage)(F.col("text"))))
        found = part if found is None else found.unionAll(part)
    return found


def leak_finder(shared, least: int, coverage: float):
    state = []

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        if not state:
            state.extend((Items(*shared.value, least), Codes()))
        items, codes = state
        kind = pa.list_(pa.struct({"item_id": pa.int64(), "item_words": pa.int32(), "covered": pa.int32()}))
        return pa.array(
            [items.leaks(codes.of(WORD.findall((t or "").lower())), coverage) for t in texts.to_pylist()], kind
        )

    return leaks
