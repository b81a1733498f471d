"""Repeated passages between texts, found by overlapping windows of three lines.

A line ends at a line break or after a sentence, since passages are often pasted into running
text. Long lines are cut further, at places that only the words around them decide: a passage of
over 50 words so holds three whole lines nearly always, wherever it starts and whatever surrounds
it. Windows of three consecutive lines that occur more than once anywhere are repeats: the first
occurrence stays, and of the others every covered line is removed.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from stellenspark.llm.words import window_codes
from stellenspark.session import run_folder

#: A long line is cut before a word whose code is the lowest among so many words on either side.
REACH = 3
#: Where no word stands out, as in "ha ha ha", a line is cut after so many words.
LONGEST = 12
#: So many texts are cut at once.
ROWS = 256

BLANK = np.array([chr(i).isspace() and i < 128 for i in range(256)])
WIDE_BLANK = re.compile("|".join(c for c in map(chr, range(128, 0x3001)) if c.isspace()).encode())
SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
LETTERS = np.arange(256, dtype=np.uint64) ** 3 * np.uint64(0x9E3779B97F4A7C15)


class Lines:
    """The lines of some texts that aren't blank: where each starts and ends in `data`, and its text."""

    def __init__(self, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        self.data = b"\n".join([b"", *texts, b""])
        self.borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
        raw = np.frombuffer(self.data, np.uint8)
        blank = BLANK[raw]
        if not self.data.isascii():
            for found in WIDE_BLANK.finditer(self.data):
                blank[found.start() : found.end()] = True
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        first = np.zeros(len(starts) + 1, bool)
        first[np.searchsorted(starts, np.flatnonzero(raw == ord("\n")))] = True
        first[1:] |= SENTENCE_END[raw[ends - 1]]
        first = first[:-1]
        if len(starts):
            first |= cuts(np.add.reduceat(LETTERS[raw], edges)[::2], np.cumsum(first))
            begins = np.flatnonzero(first)
            first |= (np.arange(len(first)) - np.repeat(begins, np.diff(begins, append=len(first)))) % LONGEST == 0
        begins = np.flatnonzero(first)
        self.starts, self.ends = starts[begins], ends[np.append(begins[1:], len(starts))[: len(begins)] - 1]
        self.text = np.searchsorted(self.borders, self.starts, "right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first line of every `width` consecutive lines of a text, and the codes of these windows."""
        places = zip(self.starts.tolist(), self.ends.tolist())
        codes = np.fromiter((xxhash.xxh64_intdigest(self.data[a:b]) for a, b in places), np.uint64, len(self.starts))
        codes = window_codes(codes, width)
        at = np.flatnonzero(self.text[: len(codes)] == self.text[len(self.text) - len(codes) :])
        return at, codes[at]


def cuts(words: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Before which words a line is cut, from the codes of the words and the lines they are in."""
    # With the next word, as a frequent word alone would decide too often.
    codes = (words ^ (words >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    codes[:-1] += (codes[1:] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    out, n = np.zeros(len(codes), bool), len(codes) - 2 * REACH - 1
    if n > 0:
        middle = codes[REACH : REACH + n]
        lowest = line[:n] == line[2 * REACH + 1 :]
        for k in range(REACH):
            lowest &= (middle < codes[k : k + n]) & (middle <= codes[REACH + 1 + k : REACH + 1 + k + n])
        out[REACH : REACH + n] = lowest
    return out


def line_windows(texts: list[bytes | None], width: int) -> pa.Array:
    """Per text, the codes of every `width` consecutive lines; a text with fewer lines has none."""
    lines = Lines(texts)
    at, codes = lines.windows(width)
    ends = np.searchsorted(lines.text[at], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.view(np.int64)))


def without_repeats(texts: list[bytes | None], known: pa.Array, width: int) -> list[dict]:
    """Each text without windows that are `known` or repeat within it, and how many lines went.

    The text is None where it stays as it is.
    """
    lines = Lines(texts)
    at, codes = lines.windows(width)

    def keys(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return codes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    here = keys(lines.text[at], codes)
    earlier = keys(np.repeat(np.arange(len(texts)), [len(x) for x in known]), known.flatten().to_numpy().view(np.uint64))
    repeated = np.ones(len(at), bool)
    repeated[np.unique(here, return_index=True)[1]] = False
    repeated |= np.isin(here, earlier)
    covered = np.zeros(len(lines.starts), bool)
    for k in range(width):
        covered[at[repeated] + k] = True

    rows, firsts = [], np.searchsorted(lines.text, np.arange(len(texts) + 1))
    for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
        if not covered[a:b].any():
            rows.append({"text": None, "removed": 0})
            continue
        places = [lines.borders[i], *lines.starts[a:b], lines.borders[i + 1] - 1]
        kept = [True, *~covered[a:b]]
        left = b"".join(lines.data[x:y] for x, y, keep in zip(places, places[1:], kept) if keep)
        rows.append({"text": left.decode().rstrip(), "removed": int(covered[a:b].sum())})
    return rows


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """`docs` (doc_id, text) with repeated lines removed, and `removed_lines`, how many went.

    Occurrences are ordered by doc_id, then by place in the text. Texts without repeats stay as
    they are, character for character; null texts stay null. A copy of a whole text ends up empty.
    Rows without a doc_id neither lose lines nor count as occurrences; rows that repeat an id lose
    nothing to each other. Other columns stay; one named removed_lines is replaced.
    """

    @F.arrow_udf("array<long>")
    def windows(texts: pa.Array) -> pa.Array:
        parts = [line_windows(part, width) for part in few(texts)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int64())), *parts])

    cleaned_type = pa.struct({"text": pa.string(), "removed": pa.int32()})

    @F.arrow_udf("struct<text: string, removed: int>")
    def cleaned(texts: pa.Array, known: pa.Array) -> pa.Array:
        parts = (without_repeats(part, known.slice(i * ROWS, ROWS), width) for i, part in enumerate(few(texts)))
        return pa.array([row for part in parts for row in part], cleaned_type)

    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lines")
    docs.where("doc_id is not null").select("doc_id", windows("text").alias("codes")).write.parquet(f"{folder}/windows")
    stored = spark.read.parquet(f"{folder}/windows")
    found = stored.select("doc_id", F.explode("codes").alias("code"))
    repeats = found.groupBy("code").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    # As a table of its own, so that the join can split the occurrences of a very common window.
    repeats.select("code", "first").write.parquet(f"{folder}/repeats")
    later = found.join(spark.read.parquet(f"{folder}/repeats"), "code").where("doc_id != first").select("doc_id", "code")
    within = stored.where(F.size(F.array_distinct("codes")) < F.size("codes")).select("doc_id", F.lit(None).cast("long").alias("code"))
    later.union(within).groupBy("doc_id").agg(F.collect_set("code").alias("known")).write.parquet(f"{folder}/later")
    later = spark.read.parquet(f"{folder}/later").withColumnRenamed("doc_id", "later_id")
    # The columns of `docs` travel in one, so their names cannot clash with those used here.
    joined = docs.select(F.struct("*").alias("doc")).join(later, F.col("doc.doc_id") == F.col("later_id"), "left")
    done = F.when(F.col("known").isNotNull(), cleaned(*masked("doc.text", "known")))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "removed_lines")]
    return joined.withColumn("cleaned", done).select(
        *columns,
        F.coalesce("cleaned.text", "doc.text").alias("text"),
        F.coalesce("cleaned.removed", F.lit(0)).alias("removed_lines"),
    )


def few(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts in groups of `ROWS`, which bounds what is held at once."""
    return (texts.slice(at, ROWS).cast(pa.binary()).to_pylist() for at in range(0, len(texts), ROWS))


def masked(text: str, known: str) -> tuple[Column, Column]:
    """The text, empty where nothing is to be removed, and the codes, never null."""
    return F.when(F.col(known).isNotNull(), F.col(text)).otherwise(""), F.coalesce(known, F.array())
