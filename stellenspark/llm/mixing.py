"""Mixing sources of text to target weights, block by block.

The words of every source are one long row, cut into blocks of fixed length. A source's target
says how many of its blocks the mix takes. They are dealt over the output shards by multinomial
draws, and a source's n-th block in the mix is the n-th of a pseudorandom permutation of its
blocks. When all have been taken once, the next permutation starts. No block is therefore taken
twice before every other one was taken once, and any shard can be made on its own.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stellenspark.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = "shard long, slot int, source_number int, block long"


def share_out(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """The sum of `sizes` shared by weight, where no share is above `most` times its size.

    What is above goes to the others by weight, until no share is above.
    """
    limits, shares, free = most * sizes, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        left = max(0.0, sizes.sum() - limits[~free].sum())
        shares[free] = left * weights[free] / weights[free].sum()
        above = free & (shares > limits)
        if not above.any():
            break
        shares[above], free = limits[above], free & ~above
    return shares


def shard_counts(totals: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source earlier shards take, and how many this one takes.

    The counts of a source over all shards are one multinomial draw of its total. The draw is made
    by halves: how many blocks fall into the first half of the shards, then into halves of that.
    """
    before, count, low, high = np.zeros_like(totals), totals, 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(count, (middle - low) / (high - low))
        if shard < middle:
            count, high = left, middle
        else:
            before, count, low = before + left, count - left, middle
    return before, count


def permuted(index: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """The places of `index` in a pseudorandom permutation of 0 to size - 1, chosen by `key`.

    A Feistel network permutes the numbers up to a power of four; a result that is too large is
    permuted again until it fits.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, out, left = np.uint64((1 << half) - 1), index.astype(np.uint64), np.arange(len(index))
    keys = np.random.default_rng(key).integers(0, 1 << 63, 4, np.uint64)
    while len(left):
        high, low = out[left] >> np.uint64(half), out[left] & mask
        for k in keys:
            mixed = (low + k) * np.uint64(0x9E3779B97F4A7C15)
            high, low = low, high ^ (((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) & mask)
        out[left] = high << np.uint64(half) | low
        left = left[out[left] >= size]
    return out.astype(np.int64)


def shard_slots(shard: int, shards: int, taken: np.ndarray, blocks: np.ndarray, seed: int) -> pa.RecordBatch:
    """Rows of `SLOTS` for one shard: which block of which source stands at each of its places."""
    before, counts = shard_counts(taken, shards, shard, seed)
    numbers, found = np.repeat(np.arange(len(taken)), counts), [np.empty(0, np.int64)]
    for s in np.flatnonzero(counts):
        drawn = np.arange(before[s], before[s] + counts[s])
        for turn in range(drawn[0] // blocks[s], drawn[-1] // blocks[s] + 1):
            index = drawn[drawn // blocks[s] == turn] % blocks[s]
            found.append(permuted(index, int(blocks[s]), [seed, int(s), int(turn)]))
    order = np.random.default_rng([seed, shard]).permutation(len(numbers))
    columns = [np.full(len(order), shard), np.arange(len(order), dtype=np.int32), numbers[order].astype(np.int32), np.concatenate(found)[order]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "slot", "source_number", "block"])


class Mix:
    """A mix of all words of `docs` (doc_id, text, source) in shards of blocks.

    Sources in code point order, null last, get `weights` in turn, repeating. Together they take as
    many words as `docs` has, and none more than `most` times its own. The same rows give the same
    mix, however they are stored. Words lie between ASCII white space. Null, empty and blank texts
    have no words and take no place. Rows that repeat others, ids included, are taken like any
    other; null ids are allowed and other columns ignored. An empty table gives an empty mix. One
    row per source reaches Spark's driver, as a mix is defined by a list of sources.

    `placed` has a row per document: doc_id, source, size, source_size, target (words to take from
    its source), source_number, place (its first word's place among its source's words), and code.
    `pieces` has the mix: shard, slot (the block's place in the shard), source_number, place and
    code of the document, first_word and words: the piece of it that stands there.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (1,), most: float = 3, block_words: int = 128, shard_blocks: int = 65_536, seed: int = 0):
        spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mix")
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text", "doc_id").alias("code"))
        rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).write.parquet(f"{folder}/sizes")
        # A part has the documents whose codes lie in one range, so parts in order are all codes in order.
        rows = spark.read.parquet(f"{folder}/sizes").withColumn("part", F.shiftright("code", 52))
        sizes = rows.groupBy("source", "part").agg(F.sum(F.col("size") * F.col("copies")).alias("part_size"))
        sizes.write.parquet(f"{folder}/parts")
        parts = spark.read.parquet(f"{folder}/parts")

        found = sorted(parts.groupBy("source").agg(F.sum("part_size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
        totals = np.array([r[1] for r in found], np.int64)
        targets = share_out(totals, np.resize(np.array(weights, float), len(found)), most)
        blocks = -(-totals // block_words)
        taken = np.rint(targets * blocks / np.maximum(totals, 1)).astype(np.int64)
        shards = max(1, -(-int(taken.sum()) // shard_blocks))
        names = [(r[0], i, r[1], float(t)) for i, (r, t) in enumerate(zip(found, targets))]
        schema = f"name {docs.schema['source'].dataType.simpleString()}, source_number int, source_size long, target double"
        sources = spark.createDataFrame(names, schema)

        earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select(F.col("source").alias("name"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start"))
        parts = parts.join(sources.withColumnRenamed("name", "source"), F.col("name").eqNullSafe(F.col("source"))).drop("name", "source")
        numbered = rows.join(sources.select(F.col("name"), F.col("source_number").alias("number")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        placed = numbered.join(parts, (F.col("number") == F.col("source_number")) & (F.col("part") == F.col("at")))
        upto = Window.partitionBy("source_number", "part").orderBy("code", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        ends = F.col("start") + F.sum(F.col("size") * F.col("copies")).over(upto)
        copy = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
        columns = ["doc_id", "source", "size", "source_size", "target", "source_number"]
        placed.withColumn("end", ends).select(*columns, "code", "end", copy).select(
            *columns, (F.col("end") - F.col("copy") * F.col("size")).alias("place"), "code"
        ).write.parquet(f"{folder}/placed")
        self.placed = spark.read.parquet(f"{folder}/placed")

        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.column(0).to_pylist():
                    yield shard_slots(shard, shards, taken, blocks, seed)

        end, length = F.col("place") + F.col("size"), F.lit(block_words).cast("long")
        cut = self.placed.where("size > 0").select(
            "source_number", "place", "code", end.alias("end"), F.explode(F.sequence(F.expr(f"place div {block_words}"), F.floor((end - 1) / length))).alias("block")
        )
        first, last = F.greatest(F.col("block") * length, "place"), F.least((F.col("block") + 1) * length, "end")
        cut = cut.select("source_number", "block", "place", "code", (first - F.col("place")).alias("first_word"), (last - first).alias("words"))
        # Spark sizes the slots by the few shards they are made from, and would send them all to every task.
        self.pieces = spark.range(shards).mapInArrow(slots, SLOTS).hint("merge").join(cut, ["source_number", "block"]).drop("block")

    def taken_words(self) -> DataFrame:
        """`placed` with `taken`, the number of its words that the mix has, repeats counted."""
        taken = self.pieces.groupBy("source_number", "place").agg(F.sum("words").alias("taken"))
        # Documents without words share their place with the one after them.
        taken = self.placed.where("size > 0").join(taken, ["source_number", "place"], "left").unionByName(self.placed.where("size = 0").withColumn("taken", F.lit(0)))
        return taken.withColumn("taken", F.coalesce("taken", F.lit(0)))

    def texts(self, docs: DataFrame) -> DataFrame:
        """(shard, slot, text) for every block of the mix, from the same `docs`.

        Pieces of documents keep their white space and stand in the order of the source's words.
        """
        piece = F.struct("shard", "slot", "place", "first_word", "words")
        uses = self.pieces.groupBy("code", "place").agg(F.collect_list(piece).alias("uses"))
        texts = docs.groupBy(F.xxhash64("text", "doc_id").alias("code")).agg(F.min("text").alias("text"))

        @F.pandas_udf("array<string>")
        def cut(texts: pd.Series, uses: pd.Series) -> pd.Series:
            found = []
            for text, pieces in zip(texts, uses):
                starts = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
                found.append([text[starts[p["first_word"]] : starts[p["first_word"] + p["words"]]] for p in pieces])
            return pd.Series(found)

        rows = uses.join(texts, "code").select(F.inline(F.arrays_zip("uses", cut("text", "uses").alias("text"))))
        ordered = F.array_sort(F.collect_list(F.struct("uses.place", "uses.first_word", "text")))
        return rows.groupBy("uses.shard", "uses.slot").agg(F.array_join(F.transform(ordered, lambda p: F.rtrim(p["text"])), " ").alias("text"))
