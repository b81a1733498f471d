"""Near-duplicate texts by SimHash fingerprints, with pigeonring filtering.

A 64-bit fingerprint is cut into one segment more than the bits that two fingerprints may differ
in. Going round the segments, some start exists from which the differences added up so far never
exceed their proportional share of the allowance. That leaves no difference in the first segment
and at most one in the second, so fingerprints meet by the exact bits of both, one of the two
sides with a bit cleared. Only pairs whose whole chain stays within its budgets are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from stellenspark.llm.components import connected_components
from stellenspark.llm.words import plain_words
from stellenspark.session import run_folder

SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text's `width`-word shingles, repeats included, as a signed number.

    Words lie between ASCII white space, with A-Z in lower case. A text with fewer words is one
    shingle; one without words has fingerprint zero. A bit is set if more than half the XXH64
    codes of the shingles have it set.
    """
    words = plain_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - width + 1)
    parts = zip(starts[:n].tolist(), ends[-n:].tolist())
    codes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in parts], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        rows = codes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(width: int) -> Column:
    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, width) for t in texts.to_pylist()], pa.int64())

    return column(F.col("text"))


class Ring:
    """Segments of a fingerprint for up to `bits` differing bits."""

    def __init__(self, bits: int):
        self.bits, self.cuts = bits, [round(64 * i / (bits + 1)) for i in range(bits + 1)]

    def turned(self, codes: np.ndarray, start: int) -> np.ndarray:
        """The fingerprints with segment `start` rotated to the highest bits."""
        cut = self.cuts[start]
        return codes if cut == 0 else (codes << np.uint64(cut)) | (codes >> np.uint64(64 - cut))

    def length(self, start: int, segments: int) -> int:
        """Bits in so many consecutive segments from `start`."""
        ends = self.cuts[1:] + [64 + c for c in self.cuts] + [128]
        return ends[start + segments - 1] - self.cuts[start]

    def meetings(self, codes: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(positions, keys, own): each code under its first two segments, then with one bit cleared."""
        first, both = self.length(start, 1), self.length(start, min(2, self.bits + 1))
        keys = self.turned(codes, start) >> np.uint64(64 - both)
        yield np.arange(len(codes)), keys, True
        for bit in range(both - first):
            flag = np.uint64(1 << bit)
            has = np.flatnonzero(keys & flag)
            yield has, keys[has] ^ flag, False

    def near(self, code: np.uint64, others: np.ndarray, start: int) -> np.ndarray:
        """Whether each other code is linked to `code` by a chain of segments from `start`."""
        differ, out = self.turned(code ^ others, start), np.ones(len(others), bool)
        for segments in range(1, self.bits + 2):
            budget = segments * self.bits // (self.bits + 1)
            out &= np.bitwise_count(differ >> np.uint64(64 - self.length(start, segments))) <= budget
        return out


def forest(ring: Ring, start: int, codes: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among a few codes, one less than each group has members."""
    left = np.arange(len(codes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = ring.near(codes[at], codes[left], start)
            if near.any():
                yield from ((int(nodes[at]), int(nodes[i])) for i in left[near])
                reached.extend(left[near])
                left = left[~near]


def near_links(classes: DataFrame, bits: int) -> DataFrame:
    """(a, b): nodes of `classes` (code, node) that, linked up, join all codes within `bits` bits.

    Codes are distinct. Each meets others under a key of two segments; a group of codes with the
    same key yields a spanning forest of its links instead of all pairs.
    """
    ring = Ring(bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, nodes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for start in range(bits + 1):
                for at, keys, own in ring.meetings(codes.astype(np.int64).view(np.uint64), start):
                    columns = [np.full(len(at), start, np.int8), keys.view(np.int64), np.full(len(at), own)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (*columns, codes[at], nodes[at])], ["start", "key", "own", "code", "node"]
                    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = rows if rest is None else [np.concatenate(pair) for pair in zip(rest, rows)]
            borders = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            cut = borders[-1] if len(borders) else 0
            yield links([c[:cut] for c in rows], borders)
            rest = [c[cut:] for c in rows]
        if rest is not None:
            yield links(rest, np.array([len(rest[0])]))

    def links(rows: list[np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
        starts, keys, own, codes, nodes = rows
        begins = np.r_[0, ends[:-1]].astype(np.int64)
        found = []
        if len(codes):
            useful = (ends - begins > 1) & (np.add.reduceat(own.astype(np.int64), begins) > 0)
            for a, b in zip(begins[useful], ends[useful]):
                found.extend(forest(ring, int(starts[a]), codes[a:b].view(np.uint64), nodes[a:b]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    if bits == 0:
        return classes.select(F.col("node").alias("a"), F.col("node").alias("b")).where("false")
    met = classes.select("code", "node").mapInArrow(spread, "start byte, key long, own boolean, code long, node long")
    return met.repartition("start", "key").sortWithinPartitions("start", "key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for the rows of `docs` (doc_id, text).

    Fingerprints that differ in at most `bits` bits are linked, and component_id is the smallest
    doc_id that links lead to. Null texts and texts without words have fingerprint zero and are
    linked like any other. Rows without a doc_id are left out, rows that repeat an id stay. Other
    columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "simhash")
    docs.where("doc_id is not null").select("doc_id", fingerprints(width).alias("code")).write.parquet(folder)
    codes = spark.read.parquet(folder)
    classes = codes.groupBy("code").agg(F.min("doc_id").alias("node"))
    components = connected_components(near_links(classes, bits))
    classes = classes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return codes.join(classes, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )
