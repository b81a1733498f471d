"""Byte-pair encoding by speculation: propose tokens greedily, verify them, merge only failures.

Words are first cut by longest match. Such a cut is the true encoding exactly if every token is
the encoding of its own characters and no merge crosses the border of two neighbours before both
are complete. Borders of all new words of a batch are tested at once on arrays; only words that
fail are encoded by merging step by step.
"""

import gc
import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

NO_TOKEN = np.int64(1) << 40
SHORT = 64
# How many first letters tell how long a token can be.
START = 3
# How many words are merged together, and how many texts are encoded before they are passed on.
BLOCK, TEXTS = 4_000, 500


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Vocabulary:
    """A vocabulary file with word ends, whose merged tokens have ids in the order of the merges."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, self.end = spec["model"], spec["model"]["end_of_word_suffix"]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.spellings = {i: t.encode("utf-8", "surrogatepass") for i, t in names.items()}
        self.numerals = {i: str(i).encode() for i in names}
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        ids, size = model["vocab"], max(names) + 1
        self.final = {t[: -len(self.end)]: i for t, i in ids.items() if t.endswith(self.end) and t != self.end}
        self.inner = {t: i for t, i in ids.items() if not t.endswith(self.end) or t == self.end}
        # The longest token with each start, so that longest match tries few lengths.
        self.reach = {}
        for t in self.inner:
            self.reach[t[:START]] = max(len(t), self.reach.get(t[:START], 0))
        self.left, self.right = np.arange(size), np.arange(size)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([[ids[a], ids[b], ids[a + b]] for a, b in merges], np.int64)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.merged = {(a, b): c for a, b, c in pairs.tolist()}
        letters = [ord(c) for c in self.letters.values()]
        self.letter_ids = np.zeros((2, max(letters) + 1), np.int64)
        self.letter_ids[:, letters] = [[kind.get(chr(c), 0) for c in letters] for kind in (self.inner, self.final)]
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.results = keys[order], pairs[order, 2]
        whole = np.ones(size, bool)
        whole[pairs[:, 2]] = self.apart(pairs[:, 0], pairs[:, 1], pairs[:, 2])
        for a, b, c in pairs.tolist():
            whole[c] &= whole[a] and whole[b]
        self.whole = whole

    def merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or a very large number."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.results[at], NO_TOKEN)

    def apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between tokens a and b, before `limit` if given.

        Goes back in time: of the two tokens at the border, the one that was merged last is undone,
        and what then touches the border must not have had an earlier merge. Of equal merges the
        left one comes first.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), NO_TOKEN) if limit is None else limit.copy()
        out, left = np.ones(len(a), bool), np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            fine = self.merge(x, y) >= limit[left]
            out[left[~fine]] = False
            split_x, split_y = self.left[x] != x, self.left[y] != y
            undo_x = split_x & (~split_y | (x > y))
            a[left] = np.where(undo_x, self.right[x], x)
            b[left] = np.where(~undo_x, self.left[y], y)
            limit[left] = np.where(undo_x, x, y + 1)
            left = left[fine & (split_x | split_y)]
        return out

    def propose(self, word: str) -> list[int]:
        """Tokens of a word by longest match; the last one is a word end."""
        ids, at, size = [], 0, len(word)
        while (last := self.final.get(word[at:])) is None:
            stop = min(size - 1, at + self.reach.get(word[at : at + START], START - 1))
            while (token := self.inner.get(word[at:stop])) is None:
                stop -= 1
            ids.append(token)
            at = stop
        return [*ids, last]

    def merge_exactly(self, word: str) -> list[int]:
        """Tokens of a word by its merges, the earliest rule first and from the left."""
        ids = [self.inner[c] for c in word[:-1]] + [self.final[word[-1]]]
        while len(ids) > 1:
            best = min((self.merged.get(p, NO_TOKEN) for p in zip(ids, ids[1:])))
            if best == NO_TOKEN:
                break
            out, at = [], 0
            while at < len(ids):
                pair = at + 1 < len(ids) and self.merged.get((ids[at], ids[at + 1])) == best
                out.append(best if pair else ids[at])
                at += 2 if pair else 1
            ids = out
        return ids

    def merge_together(self, words: list[str]) -> list[list[int]]:
        """What `merge_exactly` gives for each of many words, by one merge in every word at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # The columns after a word's tokens hold a token without merges, one column at least.
        tokens = np.full((len(words), sizes.max() + 1), len(self.left))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        tokens[np.arange(tokens.shape[1]) < sizes[:, None]] = self.letter_ids[0, letters]
        tokens[np.arange(len(words)), sizes - 1] = self.letter_ids[1, letters[np.cumsum(sizes) - 1]]
        merges = self.merge(tokens, np.roll(tokens, -1, axis=1))
        found, left, column = [[]] * len(words), np.arange(len(words)), np.arange(tokens.shape[1])
        while len(left):
            at, row = merges.argmin(axis=1), np.arange(len(left))
            able = merges[row, at] != NO_TOKEN
            for i, ids in zip(left[~able], tokens[~able]):
                found[i] = ids[: sizes[i]].tolist()
            left, tokens, merges, at = left[able], tokens[able], merges[able], at[able]
            row, before = np.arange(len(left)), np.maximum(at - 1, 0)
            tokens[row, at] = merges[row, at]
            sizes[left] -= 1
            tokens = np.take_along_axis(tokens, np.minimum(column + (column > at[:, None]), column[-1]), 1)
            merges = np.take_along_axis(merges, np.minimum(column + (column > at[:, None]), column[-1]), 1)
            merges[row, at] = self.merge(tokens[row, at], tokens[row, at + 1])
            merges[row, before] = self.merge(tokens[row, before], tokens[row, before + 1])
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word (not empty)."""
        spelled = [w if w.isascii() and w.isprintable() else w.encode("utf-8").decode("latin-1").translate(self.letters) for w in words]
        proposed = [self.propose(w) for w in spelled]
        flat = np.fromiter(chain.from_iterable(proposed), np.int64)
        ends = np.cumsum(np.fromiter(map(len, proposed), np.int64, len(proposed)))
        inside = np.ones(len(flat), bool)
        inside[ends - 1] = False
        borders = np.flatnonzero(inside)
        pairs, back = np.unique(flat[borders] << 32 | flat[borders + 1], return_inverse=True)
        fine = self.whole[flat]
        fine[borders] &= self.apart(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        failed = np.flatnonzero(~np.logical_and.reduceat(fine, np.r_[0, ends[:-1]])) if len(flat) else []
        # Words of like length share a block, whose arrays are as wide as its longest word.
        short = sorted((i for i in failed if len(spelled[i]) <= SHORT), key=lambda i: len(spelled[i]))
        for at in range(0, len(short), BLOCK):
            some = short[at : at + BLOCK]
            for i, ids in zip(some, self.merge_together([spelled[i] for i in some])):
                proposed[i] = ids
        for i in failed:
            if len(spelled[i]) > SHORT:
                proposed[i] = self.merge_exactly(spelled[i])
        return proposed

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens: composed, lower case, white space dropped."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pattern.findall(text.lower())

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text between special tokens, and those tokens."""
        if self.split_special is None or "<|" not in text and not self.split_special.search(text):
            yield text, False
        else:
            yield from ((x, i % 2 == 1) for i, x in enumerate(self.split_special.split(text)))


class Recent:
    """Values of the keys met lately: those of the newest `limit` keys or more, and some before them."""

    def __init__(self, limit: int):
        self.limit, self.values, self.before = limit, {}, {}

    def add(self, keys: set, make: Callable[[list], Iterable]) -> None:
        """Have all `keys` in `values`; `make` gives the values of a list of new ones."""
        if len(self.values) > self.limit:
            self.values, self.before = {}, self.values
        keys = keys - self.values.keys()
        again = keys & self.before.keys()
        self.values.update((key, self.before[key]) for key in again)
        new = list(keys - again)
        self.values.update(zip(new, make(new)))


class Encoder:
    """Encodes texts piece by piece, keeping the tokens of pieces met lately.

    Pieces lie between white space, which no word crosses.
    """

    def __init__(self, vocabulary: Vocabulary, limit: int = 1 << 17):
        self.vocabulary = vocabulary
        self.pieces, self.words = Recent(limit), Recent(limit)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The tokens of each text. New words are encoded together, for some texts at a time."""
        waiting, size = [], 0
        for text in texts:
            pieces = []
            for part, special in self.vocabulary.parts(text):
                # Python splits at these signs too, but they are no white space to the vocabulary.
                whole = special or any(sign in part for sign in "\x1c\x1d\x1e\x1f")
                pieces += [(part, special)] if whole else part.split()
            waiting.append(pieces)
            size += len(text)
            if size > 4_000_000:
                yield from self.finish(waiting)
                waiting, size = [], 0
        yield from self.finish(waiting)

    def finish(self, texts: list[list[str | tuple[str, bool]]]) -> Iterator[list[int]]:
        self.pieces.add({piece for pieces in texts for piece in pieces}, self.make)
        for pieces in texts:
            yield [*chain.from_iterable(map(self.pieces.values.__getitem__, pieces))]

    def make(self, pieces: list[str | tuple[str, bool]]) -> Iterator[list[int]]:
        """The tokens of each piece; a piece may also be (text, whether it is a special token)."""
        cut = self.vocabulary.words
        words = [cut(p) if isinstance(p, str) else [] if p[1] else cut(p[0]) for p in pieces]
        self.words.add(set(chain.from_iterable(words)), self.vocabulary.encode_words)
        tokens = self.words.values
        for piece, found in zip(pieces, words):
            if len(found) == 1:  # Most pieces are one word, whose list they share.
                yield tokens[found[0]]
            elif isinstance(piece, tuple) and piece[1]:
                yield [self.vocabulary.special[piece[0]]]
            else:
                yield [t for w in found for t in tokens[w]]


def portions(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The texts of all batches, few at a time: as Python objects, tokens take far more room than in Arrow."""
    for batch in batches:
        yield from (batch.slice(at, TEXTS) for at in range(0, len(batch), TEXTS))


def on_texts(docs: DataFrame, vocabulary: str, result: str, kind: pa.DataType, form: Callable) -> Column:
    """A column of form(vocabulary, token ids) for each text.

    A null text counts as empty.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(result)
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Worker processes are used again, and Arrow may still hold what their earlier tasks needed.
        pa.default_memory_pool().release_unused()
        words = Vocabulary(content.value)
        encoder = Encoder(words)
        # Nothing here refers to itself, and looking for such garbage among the words kept takes half the time.
        gc.disable()
        try:
            for texts in portions(batches):
                found = encoder.encode([t or "" for t in texts.to_pylist()])
                yield pa.array((form(words, ids) for ids in found), kind)
        finally:
            gc.enable()

    return column(F.col("text"))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with `tokens`, the ids of each text under the vocabulary file's content.

    Strings of special tokens in a text become their ids. Null and empty texts have no tokens.
    Other columns stay; one named tokens is replaced.
    """
    ids = on_texts(docs, vocabulary, "array<int>", pa.list_(pa.int32()), lambda _, ids: ids)
    return docs.withColumn("tokens", ids)


def decode(vocabulary: Vocabulary, ids: list[int]) -> bytes:
    """The tokens' spellings in UTF-8 with a space between, as vocabularies without a decoder define it."""
    return b" ".join(map(vocabulary.spellings.__getitem__, ids))


def digest_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with `encoded`: the number of tokens, the SHA-256 of the ids, and that of the decoded text.

    A check sum of a tokenized corpus, made without storing it. Null and empty texts have no tokens.
    """

    def digest(words: Vocabulary, ids: list[int]) -> dict:
        numerals = b" ".join(map(words.numerals.__getitem__, ids))
        return {"n": len(ids), "ids": hashlib.sha256(numerals).hexdigest(), "text": hashlib.sha256(decode(words, ids)).hexdigest()}

    kind = pa.struct({"n": pa.int64(), "ids": pa.string(), "text": pa.string()})
    return docs.withColumn("encoded", on_texts(docs, vocabulary, "n long, ids string, text string", kind, digest))
