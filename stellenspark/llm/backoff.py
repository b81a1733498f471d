"""Log-probabilities of texts under a Katz backoff model of words in a row.

Counts are discounted after Good and Turing. What a context loses that way goes to the words never
seen after it, in proportion to their own probabilities, so the probabilities after every context
add up to one. A token seen after the words before it takes the probability of that sequence, any
other one backs off to a context shorter by a word, down to the word's own probability, and an
unknown word to the share kept for unknown words.

The corpus is stored in blocks of texts. A block sends each distinct sequence once with its
count, and gets back only totals of those that other blocks hold too. Items travel as lists, one
for each range of their codes. A range holds about as many items as a few blocks, and a very common
sequence adds one entry per block to it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from stellenspark.session import run_folder

END = np.uint64(0)
LARGEST_DISCOUNTED = 5
PORTIONS = 4
SPLIT = 500  # texts whose words are held at a time
TEXT_BITS = 22
MOST_TEXTS = 1 << TEXT_BITS  # in a block; a text's row is its block times this, plus its place there
BLOCKS = "block long, docs array<long>, learn array<boolean>, sizes array<int>, words binary, tokens binary"
COUNTS = "length int, span long, block long, start int, codes binary, counts binary, asked binary"
TOTALS = "length int, block long, start int, shared binary, totals binary, own binary, asked binary, facts array<long>"
SCORED = (
    "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, "
    "span long, contexts binary, lost binary, lower binary, gaps binary, rows binary, times binary"
)
ADDED = "block long, rows binary, added binary"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, schema: str, path: str) -> DataFrame:
    """`rows` added to the table at `path`, and that table; what was shuffled for them is freed at once.

    Every exchange here is about as large as the corpus, so keeping them all would fill the disks.
    """
    conf = rows.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.mode("append").option("compression", "zstd").parquet(path)
    finally:
        conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)
    return rows.sparkSession.read.schema(schema).parquet(path)


class Discounts:
    """The share of a count that stays, by Good-Turing up to `LARGEST_DISCOUNTED`.

    `seen[r]` is how many items have count r. Where these numbers are too few or too uneven for
    the formula, and for larger counts, half a count is taken off, so every context keeps some
    probability for words not seen after it.
    """

    def __init__(self, seen: list[int]):
        k = LARGEST_DISCOUNTED
        self.kept = np.array([0.0] + [(r - 0.5) / r for r in range(1, k + 1)])
        if all(seen[1 : k + 2]):
            cut = (k + 1) * seen[k + 1] / seen[1]
            turing = [((r + 1) * seen[r + 1] / (r * seen[r]) - cut) / (1 - cut) if cut != 1 else 0 for r in range(1, k + 1)]
            if all(0 < d < 1 for d in turing):
                self.kept[1:] = turing

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        """The discounted counts."""
        small = self.kept[np.minimum(counts, LARGEST_DISCOUNTED)] * counts
        return np.where(counts > LARGEST_DISCOUNTED, counts - 0.5, small)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a table that this run wrote and needs no more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def longer_codes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Codes of sequences, from those of all but the last word and of the last word.

    They have 56 bits, followed by a zero byte, which takes no room when codes are packed.
    """
    mixed = (contexts ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + words) & ~np.uint64(255)


def packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: that way zeros adjoin and compress."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.frombuffer(data.as_py(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def packed_codes(codes: np.ndarray) -> bytes:
    """Sorted codes as the steps between them, which are smaller."""
    return packed(np.diff(codes, prepend=np.uint64(0)))


def unpacked_codes(data: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def packed_flags(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpacked_flags(data: pa.BinaryScalar, size: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data.as_py(), np.uint8), count=size).astype(bool)


def pieces(pack: Callable, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Values packed in parts of their own, from each of `starts` to its end."""
    return pa.array([pack(values[a:b]) for a, b in zip(starts, ends)], pa.binary())


def joined(unpack: Callable, column: pa.ChunkedArray, *more) -> np.ndarray:
    """The values of all parts in a column."""
    return np.concatenate([unpack(*part) for part in zip(column, *more)])


def ranges(codes: np.ndarray, spans: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of `spans` equally wide ranges hold some of the sorted codes, and where these start and end."""
    span = (((codes >> np.uint64(32)) * np.uint64(spans)) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(span, prepend=-1))
    return span[starts], starts, np.append(starts, len(codes))[1:]


def flat(rows: pa.Table, name: str) -> np.ndarray:
    """The values of all lists in a column."""
    return pc.list_flatten(rows[name]).to_numpy()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, a place of each, and which one stands at every place.

    Unlike numpy's own function it names any place, not the first, which allows a faster sort.
    """
    order = np.argsort(values)
    ordered = values[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][: len(values)]
    found = np.empty(len(values), np.int64)
    found[order] = np.cumsum(new) - 1
    return ordered[new], order[new], found


class Sequences:
    """The distinct sequences of one length in a block.

    `of` has the sequence that ends at each token, -1 where the text has too few words before it.
    `context` and `shorter` are the sequences without their last and without their first word.
    `asked` has those in texts that the model doesn't learn from: only there, a token can be unseen.
    """

    def __init__(self, codes: np.ndarray, of: np.ndarray, learn: np.ndarray, context=None, shorter=None):
        self.codes, self.of, self.context, self.shorter = codes, of, context, shorter
        self.counts = np.bincount(of[learn & (of >= 0)], minlength=len(codes))
        self.asked = np.zeros(len(codes), bool)
        self.asked[of[~learn & (of >= 0)]] = True


class Block:
    """Some texts as places in a list of distinct words, with their distinct sequences up to `order` words.

    The end of a text is a token, and also what stands before its first word.
    """

    def __init__(self, row: pa.Table, order: int):
        self.docs, self.sizes = pc.list_flatten(row["docs"]), flat(row, "sizes").astype(np.int64)
        words, tokens = unpacked_codes(row["words"][0]), unpacked(row["tokens"][0], np.int32).astype(np.int64)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        learn = flat(row, "learn").astype(bool)[self.text]
        self.sequences = [Sequences(words, tokens, learn)]
        before = np.r_[np.searchsorted(words, END), tokens[:-1]]
        for _ in range(1, order):
            last = self.sequences[-1]
            at = np.flatnonzero(before >= 0)
            pairs, some, found = distinct(before[at] * len(words) + tokens[at])
            of, context = np.full(len(tokens), -1), pairs // len(words)
            of[at] = found
            codes = longer_codes(last.codes[context], words[pairs % len(words)])
            self.sequences.append(Sequences(codes, of, learn, context, last.of[at[some]]))
            before = np.r_[-1, of[:-1]]
            before[np.r_[0, np.cumsum(self.sizes)[:-1]]] = -1


def split_words(texts: pa.Array) -> tuple[pa.Array, list[int]]:
    """The words of all texts in a row, with A-Z in lower case, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    some = pc.greater(pc.binary_length(words), 0)  # white space around a text leaves empty words there
    return words.filter(some), np.bincount(text.filter(some).to_numpy(), minlength=len(texts)).tolist()


def to_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of `BLOCKS` from rows of (doc_id, text, learn), one per about `size` tokens."""
    number = TaskContext.get().partitionId() << 20
    docs, learn, sizes, parts, held = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        found = pa.concat_arrays(parts).dictionary_encode()
        spelled = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(xxh64_intdigest, spelled), np.uint64, len(spelled))
        words, places = np.unique(np.append(codes, END), return_inverse=True)
        tokens, inside = np.full(held, places[-1], np.int32), np.ones(held, bool)
        inside[np.cumsum(sizes) - 1] = False
        tokens[inside] = places[found.indices.to_numpy()]
        row = {
            "block": pa.array([number], pa.int64()),
            "docs": pa.array([docs], pa.list_(pa.int64())),
            "learn": pa.array([learn], pa.list_(pa.bool_())),
            "sizes": pa.array([sizes], pa.list_(pa.int32())),
            "words": pa.array([packed_codes(words)], pa.binary()),
            "tokens": pa.array([packed(tokens)], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(row)

    for some in (batch.slice(at, SPLIT) for batch in batches for at in range(0, batch.num_rows, SPLIT)):
        doc_ids, texts, used = some.columns
        words, counts = split_words(texts)
        start = end = 0
        for doc_id, learned, count in zip(doc_ids.to_pylist(), used.to_pylist(), counts):
            docs.append(doc_id)
            learn.append(bool(learned))
            sizes.append(count + 1)
            end += count
            held += count + 1
            if held >= size:
                parts.append(words[start:end])
                yield block()
                number += 1
                start = end
                docs, learn, sizes, parts, held = [], [], [], [], 0
        parts.append(words[start:])
    if docs:
        yield block()


def block_counts(batches: Iterator[pa.RecordBatch], spans: int, length: int) -> Iterator[pa.RecordBatch]:
    """Rows of `COUNTS`: a block's distinct sequences of `length` words with their counts in texts to learn from.

    The codes are cut into `spans` ranges of equal width, each with a row for what falls into it.
    """
    for row in (pa.Table.from_batches([b.slice(i, 1)]) for b in batches for i in range(b.num_rows)):
        found = Block(row, length).sequences[-1]
        places = np.argsort(found.codes)
        codes, counts = found.codes[places], found.counts[places].astype(np.int32)
        span, starts, ends = ranges(codes, spans)
        yield pa.RecordBatch.from_pydict(
            {
                "length": pa.array(np.full(len(span), length, np.int32)),
                "span": pa.array(span),
                "block": pa.array(np.full(len(span), row["block"][0].as_py())),
                "start": pa.array(starts.astype(np.int32)),
                "codes": pieces(packed_codes, codes, starts, ends),
                "counts": pieces(packed, counts, starts, ends),
                "asked": pieces(packed_flags, found.asked[places], starts, ends),
            }
        )


def add_up(rows: pa.Table) -> pa.Table:
    """Rows of `TOTALS` from all rows of `COUNTS` of one range.

    Each block gets the totals of those of its items that other blocks hold too. `shared` has a bit
    for each of its items, which says whether it is one of them. The first block with an item owns it.
    One more row has `facts`: how many items have count 0, 1, ... up to `LARGEST_DISCOUNTED` + 1 and
    more than that, and the sum of all counts.
    """
    rows = rows.sort_by("block")
    codes, counts = joined(unpacked_codes, rows["codes"]), joined(unpacked, rows["counts"], repeat(np.int32))
    sizes = pc.binary_length(rows["counts"]).to_numpy() // counts.itemsize
    order = np.argsort(codes, kind="stable")
    firsts = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
    sums, holders = np.add.reduceat(counts[order], firsts, dtype=np.int64), np.diff(firsts, append=len(codes))
    asked = joined(unpacked_flags, rows["asked"], sizes)
    asked[order] = np.repeat(np.logical_or.reduceat(asked[order], firsts), holders)
    totals, shared, own = np.empty(len(codes), np.int64), np.empty(len(codes), bool), np.zeros(len(codes), bool)
    totals[order], shared[order], own[order[firsts]] = np.repeat(sums, holders), np.repeat(holders > 1, holders), True
    ends = np.cumsum(sizes)
    upto = np.cumsum(shared)[ends - 1]
    lists = np.r_[0, upto[:-1]], upto
    back = {name: rows[name] for name in ("length", "block", "start")} | {
        "shared": pieces(packed_flags, shared, ends - sizes, ends),
        "totals": pieces(packed, totals[shared], *lists),
        "own": pieces(packed_flags, own[shared], *lists),
        "asked": pieces(packed_flags, asked[shared], *lists),
    }
    most = LARGEST_DISCOUNTED + 2
    facts = np.append(np.bincount(np.minimum(sums, most), minlength=most + 1), sums.sum())
    facts = pa.table({"length": rows["length"][:1], "facts": pa.array([facts], pa.list_(pa.int64()))})
    return pa.concat_tables([pa.table(back), facts], promote_options="default")


def log_probabilities(docs: DataFrame, block_tokens: int = 500_000, order: int = 2, range_tokens: int = 2_000_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    `docs` has doc_id, text and learn, which says whether the model learns from the text (null:
    no); other columns are ignored. Words lie between ASCII white space, with A-Z in lower case,
    and each text ends with an end token. `score` is the log10 probability of a text under
    sequences of up to `order` words, at least 2,
    `base_score` that under single words with half a count added to each and to one unknown
    word; `n_known` counts the tokens learned. Null and empty texts are an end token. Rows
    without an id and repeated rows are scored like any other. If there is nothing to learn
    from, every token is unknown and has probability one.
    """
    folder = run_folder(docs.sparkSession, "backoff")
    texts = docs.select(F.col("doc_id").cast("long"), "text", "learn")
    blocks = stored(texts.mapInArrow(lambda batches: to_blocks(batches, block_tokens), BLOCKS), BLOCKS, f"{folder}/blocks")

    spans = max(1, blocks.count() * block_tokens // range_tokens)
    for length in range(1, order + 1):
        counts = blocks.mapInArrow(partial(block_counts, spans=spans, length=length), COUNTS)
        totals = stored(counts.groupBy("span").applyInArrow(add_up, TOTALS), TOTALS, f"{folder}/totals")
    shared = totals.where("block is not null").drop("facts")
    sums = [F.sum(F.col("facts")[i]) for i in range(LARGEST_DISCOUNTED + 4)]
    facts = {row[0]: np.array(row[1:]) for row in totals.where("facts is not null").groupBy("length").agg(*sums).collect()}
    facts = [facts.get(length, np.zeros(len(sums), np.int64)) for length in range(1, order + 1)]
    discounts, word_facts = [Discounts(f.tolist()) for f in facts], facts[0]
    n_words, n_tokens = int(word_facts[1:-1].sum()), int(word_facts[-1])
    few = np.arange(1, LARGEST_DISCOUNTED + 1)
    few_words = word_facts[few]
    lost = (few_words * (few - discounts[0](few))).sum() + 0.5 * (n_words - few_words.sum())
    unknown = float(lost / n_tokens) if n_tokens else 1.0

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return score_block(left, right, discounts, n_words, n_tokens, unknown, spans)

    for portion in range(PORTIONS):  # so that only a part of the blocks is shuffled at a time
        left, right = (rows.where(F.pmod(F.xxhash64("block"), F.lit(PORTIONS)) == portion).groupBy("block") for rows in (blocks, shared))
        scored = stored(left.cogroup(right).applyInArrow(score, SCORED), SCORED, f"{folder}/scored")
    for used in ("blocks", "totals"):
        remove(docs.sparkSession, f"{folder}/{used}")
    return add_backoff(scored).select(
        "doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def totals(found: Sequences, shared: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts over all blocks, whether this block answers for the item, and whether other blocks need what it knows."""
    counts, own, order = found.counts.copy(), np.ones(len(found.codes), bool), np.argsort(found.codes)
    elsewhere = np.zeros(len(own), bool)
    if shared.num_rows:
        places = [start.as_py() + np.flatnonzero(unpacked_flags(part)) for start, part in zip(shared["start"], shared["shared"])]
        at, sizes = order[np.concatenate(places)], [len(p) for p in places]
        counts[at] = joined(unpacked, shared["totals"], repeat(np.int64))
        own[at] = joined(unpacked_flags, shared["own"], sizes)
        elsewhere[at] = joined(unpacked_flags, shared["asked"], sizes)
    return counts, own, elsewhere


def score_block(
    left: pa.Table, right: pa.Table, discounts: list[Discounts], n_words: int, n_tokens: int, unknown: float, spans: int
) -> pa.Table:
    """Rows of `SCORED`: texts with all but some backoff weights, and contexts with what these need.

    For a context, that is the probability that sequences after it lost, the probabilities in the
    shorter context of what was seen after it, and how often each text backs off after it. Contexts
    travel like counts, in a row for each range of codes. The weight of a context that no other
    block holds is added here.
    """
    block, length = Block(left, len(discounts)), right["length"].to_numpy()
    words, n_texts = block.sequences[0], len(block.sizes)
    known, _, elsewhere = totals(words, right.filter(pa.array(length == 1)))
    base = np.log10((known + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
    chance = np.where(known > 0, discounts[0](known) / max(1, n_tokens), unknown)
    logs = np.log10(chance)[words.of]

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.text, values, n_texts)

    first = left["block"][0].as_py() * MOST_TEXTS
    texts = {
        "doc_id": block.docs,
        "row": first + np.arange(n_texts),
        "n_tokens": block.sizes,
        "n_known": per_text(known[words.of] > 0).astype(np.int64),
        "base_score": per_text(base[words.of]),
    }
    contexts, added = [], np.zeros(n_texts)
    for n, (shorter, found) in enumerate(zip(block.sequences, block.sequences[1:]), 2):
        counts, own, held = totals(found, right.filter(pa.array(length == n)))
        seen, context, kept = counts > 0, np.maximum(known[found.context], 1), discounts[n - 1](counts)
        mine, size = own & seen, len(shorter.codes)
        lost = np.bincount(found.context[mine], ((counts - kept) / context)[mine], size).astype(float)
        lower = np.bincount(found.context[mine], chance[found.shorter[mine]], size).astype(float)
        chance = np.where(seen, kept / context, chance[found.shorter])
        ends_here = np.flatnonzero(found.of >= 0)
        logs[ends_here] = np.log10(chance)[found.of[ends_here]]
        missed = ends_here[~seen[found.of[ends_here]]]
        gaps, times = np.unique(found.context[found.of[missed]] * n_texts + block.text[missed], return_counts=True)
        after, text = gaps // n_texts, gaps % n_texts
        weights = np.where(lost > 0, np.log10(np.maximum(lost, 1e-300) / np.maximum(1 - lower, 1e-12)), 0)
        here = ~elsewhere[after]
        added += np.bincount(text[here], (weights[after] * times)[here], n_texts)
        after, text, times = after[~here], text[~here], times[~here]
        sizes = np.bincount(after, minlength=size)
        sent = np.flatnonzero(elsewhere & ((lost > 0) | (sizes > 0)))
        sent = sent[np.argsort(shorter.codes[sent])]
        place = np.empty(size, np.int64)
        place[sent] = np.arange(len(sent))
        by_code = np.argsort(place[after], kind="stable")
        span, *cut = ranges(shorter.codes[sent], spans)
        upto = np.r_[0, np.cumsum(sizes[sent])]
        gap_cut = upto[cut[0]], upto[cut[1]]
        columns = {
            "span": span,
            "contexts": pieces(packed_codes, shorter.codes[sent], *cut),
            "lost": pieces(packed, lost[sent].astype(np.float32), *cut),
            "lower": pieces(packed, lower[sent].astype(np.float32), *cut),
            "gaps": pieces(packed, sizes[sent].astype(np.int32), *cut),
            "rows": pieces(packed, first + text[by_code], *gap_cut),
            "times": pieces(packed, times[by_code].astype(np.int32), *gap_cut),
        }
        contexts.append(pa.table(columns))
        known, elsewhere = counts, held
    return pa.concat_tables([pa.table(texts | {"score": per_text(logs) + added}), *contexts], promote_options="default")


def weigh_gaps(rows: pa.Table) -> pa.Table:
    """Rows of `ADDED`: what the backoff weights of all contexts in a range of codes add to each block's texts."""
    context = distinct(joined(unpacked_codes, rows["contexts"]))[2]
    lost = np.bincount(context, joined(unpacked, rows["lost"], repeat(np.float32)))
    lower = np.bincount(context, joined(unpacked, rows["lower"], repeat(np.float32)))
    weights = np.where(lost > 0, np.log10(np.maximum(lost, 1e-300) / np.maximum(1 - lower, 1e-12)), 0)
    after = np.repeat(context, joined(unpacked, rows["gaps"], repeat(np.int32)))
    texts, _, text = distinct(joined(unpacked, rows["rows"], repeat(np.int64)))
    times = joined(unpacked, rows["times"], repeat(np.int32))
    added = np.bincount(text, weights[after] * times, len(texts)).astype(float)
    block = texts // MOST_TEXTS
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    cut = starts, np.append(starts, len(texts))[1:]
    return pa.table({"block": block[starts], "rows": pieces(packed, texts, *cut), "added": pieces(packed, added, *cut)})


def add_weights(texts: pa.Table, added: pa.Table) -> pa.Table:
    """A block's texts with all that was added to them in `score`."""
    scores = texts["score"].to_numpy()
    if added.num_rows:
        places = joined(unpacked, added["rows"], repeat(np.int64)) % MOST_TEXTS
        sums = np.bincount(places, joined(unpacked, added["added"], repeat(np.float64)), MOST_TEXTS)
        scores = scores + sums[texts["row"].to_numpy() % MOST_TEXTS]
    return texts.select(["doc_id", "n_tokens", "n_known", "base_score"]).append_column("score", pa.array(scores))


def add_backoff(scored: DataFrame) -> DataFrame:
    """The texts among rows of `SCORED`, with the backoff weights of their contexts in `score`."""
    contexts = scored.where("span is not null").select("span", "contexts", "lost", "lower", "gaps", "rows", "times")
    added = contexts.groupBy("span").applyInArrow(weigh_gaps, ADDED)
    texts = scored.where("span is null").select(
        F.shiftright("row", TEXT_BITS).alias("block"), "row", "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    return texts.groupBy("block").cogroup(added.groupBy("block")).applyInArrow(
        add_weights, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
