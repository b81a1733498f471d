"""Ranked lexical search over an inverted index kept in blocks of documents.

In a block, the lists of an item's rare terms are short: their scores are added up term by term
into one list of documents and sums. That list then takes part in the search document by document
like the long list of a common term: each has an upper bound for every range of documents, and
ranges whose bounds together stay below the k-th best score so far are skipped in all lists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from stellenspark.session import run_folder

# Letters, digits and all characters beyond ASCII belong to terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
INDEX = "block long, term string, places array<int>, counts array<int>, ids array<long>"
ASKED = ("block", "part", "item", "term", "weight")
FOUND = "item long, doc_id long, score long"
ITEM_BLOCK, RANGE = 2048, 512


class Numbers(dict):
    """Numbers terms in the order in which they are first met."""

    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


def to_index(batches: Iterator[pa.RecordBatch], block_terms: int) -> Iterator[pa.RecordBatch]:
    """Rows of `INDEX` from rows of (doc_id, text): blocks of documents with about `block_terms` terms.

    A block has a row per term, with the places in the block of the documents that hold it and how
    often they do, and one row without a term, with all documents' ids and sizes. Documents
    without terms are left out.
    """
    number = TaskContext.get().partitionId() << 32
    known, ids, parts, held = Numbers(), [], [], 0

    def block() -> pa.RecordBatch:
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        pairs = np.concatenate(parts) * len(ids) + np.repeat(np.arange(len(ids)), sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        places, starts = pairs % len(ids), np.searchsorted(pairs, np.arange(len(known) + 1) * len(ids))
        ends = pa.array(np.r_[starts, len(pairs) + len(ids)].astype(np.int32))
        lists = {"places": np.r_[places, np.arange(len(ids))], "counts": np.r_[counts, sizes]}
        row = {"block": pa.array(np.full(len(known) + 1, number)), "term": pa.array([*known, None], pa.binary()).cast(pa.string())}
        row |= {name: pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for name, values in lists.items()}
        return pa.RecordBatch.from_pydict(row | {"ids": pa.array([None] * len(known) + [ids], pa.list_(pa.int64()))})

    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
            if terms:
                ids.append(doc_id)
                parts.append(np.fromiter(map(known.__getitem__, terms), np.int64, len(terms)))
                held += len(terms)
            if held >= block_terms:
                yield block()
                number += 1
                known, ids, parts, held = Numbers(), [], [], 0
    if ids:
        yield block()


class Postings:
    """A list of documents in ascending order with their scores, and the highest score in each range."""

    def __init__(self, places: np.ndarray, scores: np.ndarray, ranges: int):
        self.places, self.scores = places, scores
        self.starts = np.searchsorted(places, np.arange(ranges + 1) * RANGE)
        self.bounds, filled = np.zeros(ranges, np.int64), np.flatnonzero(np.diff(self.starts))
        self.bounds[filled] = np.maximum.reduceat(scores, self.starts[filled]) if len(filled) else 0


def add_up(lists: list[tuple[Postings, int]], ranges: int) -> Postings:
    """One list with the sums of all scores, each times its list's weight."""
    places, where = np.unique(np.concatenate([p.places for p, _ in lists]), return_inverse=True)
    sums = np.zeros(len(places), np.int64)
    np.add.at(sums, where, np.concatenate([p.scores * weight for p, weight in lists]))
    return Postings(places, sums, ranges)


def best_of_block(lists: list[tuple[Postings, int]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best documents of a block above 0, equal scores by ascending id."""
    ranges = -(-len(ids) // RANGE)
    short = [(p, weight) for p, weight in lists if len(p.places) * 16 <= len(ids)]
    lists = [(p, weight) for p, weight in lists if len(p.places) * 16 > len(ids)]
    if short:
        lists.append((add_up(short, ranges), 1))
    bounds = sum((p.bounds * weight for p, weight in lists), np.zeros(ranges, np.int64))
    places, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for r in np.argsort(-bounds, kind="stable"):
        if bounds[r] < least:
            break
        sums = np.zeros(RANGE, np.int64)
        for p, weight in lists:
            here = slice(p.starts[r], p.starts[r + 1])
            sums[p.places[here] - r * RANGE] += p.scores[here] * weight
        able = np.flatnonzero(sums >= least)
        places, scores = np.r_[places, able + r * RANGE], np.r_[scores, sums[able]]
        if len(scores) > k:
            order = np.lexsort((ids[places], -scores))[:k]
            places, scores = places[order], scores[order]
        if len(scores) == k:
            least = scores.min()
    order = np.lexsort((ids[places], -scores))
    return ids[places[order]], scores[order]


def item_terms(items: DataFrame) -> DataFrame:
    """(item, item_id, term, times): the terms of each text, where `item` numbers the distinct rows."""
    rows = items.select("item_id", "text").distinct()
    folder = run_folder(items.sparkSession, "search-items")
    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({TERM})"), F.lit(1))
    rows.select(F.monotonically_increasing_id().alias("item"), "item_id", terms.alias("terms")).write.parquet(folder)
    rows = items.sparkSession.read.parquet(folder).select("item", "item_id", F.explode("terms").alias("term"))
    return rows.groupBy("item", "item_id", "term").agg(F.count("*").alias("times"))


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_terms: int = 2_000_000) -> DataFrame:
    """The k best documents for the text of each item: item_id, rank (from 1), doc_id and score.

    `docs` has doc_id and text, `items` has item_id and text; other columns are ignored. Texts are
    split into runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    document's score adds up, over the item's terms with repeats, the term's weight times a share
    that grows with its count in the document and falls with the document's length. Equal scores
    go to the smaller id. Only scores above 0 count, so null texts and texts without terms find
    and are found by nothing. Repeated documents are documents of their own. Repeated items count
    once, and items that share an id but not the text are ranked each for itself. An empty table
    gives no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search")
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    rows.mapInArrow(lambda batches: to_index(batches, block_terms), INDEX).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    totals = index.where("term is null").select(F.size("ids").alias("n"), F.expr("aggregate(counts, 0L, (a, x) -> a + x)").alias("l"))
    n_docs, n_terms = (int(x or 0) for x in totals.agg(F.sum("n"), F.sum("l")).first())

    asked = item_terms(items)
    asked.write.parquet(f"{folder}/items")
    asked = spark.read.parquet(f"{folder}/items")
    lists = index.where("term is not null").join(asked.select("term").distinct(), "term", "left_semi")
    holders = lists.groupBy("term").agg(F.sum(F.size("places")).alias("holders"))
    weight = F.floor(1000 * F.ln((2.0 * n_docs + 2) / (2 * F.col("holders") + 1))).cast("long")
    asked = asked.join(holders, "term").select("item", "term", (weight * F.col("times")).alias("weight"))

    def score_block(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return search_block(left, right, n_docs, n_terms, k)

    # Every block of the index meets every block of items.
    across = max(1, -(-items.count() // ITEM_BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("part")
    blocks = index.where("term is null")
    left = lists.unionByName(blocks).select("*", every)
    asked = asked.groupBy(F.pmod(F.xxhash64("item"), F.lit(across)).cast("int").alias("part")).agg(F.collect_list(F.struct(*asked.columns)).alias("asked"))
    right = blocks.select("block", every).join(asked, "part").select("block", "part", "asked.item", "asked.term", "asked.weight").toDF(*ASKED)
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(score_block, FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.read.parquet(f"{folder}/items").select("item", "item_id").distinct()
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_block(index: pa.Table, asked: pa.Table, n_docs: int, n_terms: int, k: int) -> pa.Table:
    """Rows of `FOUND`: the k best documents of one block for each item in the lists of `asked`."""
    whole = pc.is_null(index["term"])
    block, index = index.filter(whole), index.filter(pc.invert(whole))
    if not len(block) or not len(asked):
        return pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]).empty_table()
    ids, sizes = (pc.list_flatten(block[c]).to_numpy().astype(np.int64) for c in ("ids", "counts"))
    length = 75 + 25 * sizes * n_docs // n_terms
    ranges, lists = -(-len(ids) // RANGE), {}
    for term, places, counts in zip(index["term"].to_pylist(), index["places"], index["counts"]):
        places, counts = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
        lists[term] = Postings(places, 1_000_000_000 * counts // (1000 * counts + 12 * length[places]), ranges)
    wanted: dict[int, list] = {}
    for item, term, weight in zip(*(pc.list_flatten(asked[c]).to_pylist() for c in ("item", "term", "weight"))):
        if term in lists and weight:
            wanted.setdefault(item, []).append((lists[term], weight))
    found = [(item, *best_of_block(terms, ids, k)) for item, terms in wanted.items()]
    columns = {
        "item": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
        "doc_id": np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)]),
        "score": np.concatenate([np.empty(0, np.int64), *(f[2] for f in found)]),
    }
    return pa.table(columns)
