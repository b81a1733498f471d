"""Mixing by its own laws, ranked search and vector codes against brute force, on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stellenspark.llm import jobs
from stellenspark.llm.lexical import search
from stellenspark.llm.mixing import Mix, permuted, shard_counts, share_out
from stellenspark.llm.vectorcodes import compress

RANDOM = np.random.default_rng(8)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shares_above_the_limit_go_to_the_others():
    sizes, weights = np.array([100, 900, 50, 0]), np.array([5.0, 2, 1, 5])
    shares = share_out(sizes, weights, 3)
    assert shares.tolist() == pytest.approx([300, 600, 150, 0])


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutations_hold_every_index_once(size):
    first, second = (permuted(np.arange(size), size, [1, 2, turn]) for turn in (0, 1))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or (first != second).any()


def test_shards_take_each_total_exactly():
    totals = np.array([1000, 3, 0, 77_777])
    drawn = [shard_counts(totals, 13, shard, 4) for shard in range(13)]
    assert (sum(count for _, count in drawn) == totals).all()
    for (before, count), (after, _) in zip(drawn, drawn[1:]):
        assert (before + count == after).all()


@pytest.fixture(scope="module")
def sources(spark):
    """Documents of six sources of very different sizes, with repeated rows, ids and odd texts."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(int(n))), f"s{i % 5}" if i % 5 != 4 else None) for i, n in enumerate(RANDOM.integers(0, 90, 400))]
    rows += [(1000 + i, "hot words here " * 40, "s0") for i in range(200)] + [rows[3]] * 50
    rows += [(2000, None, "s1"), (2001, " \n ", "s2"), (2002, "long " * 50_000, "s3"), (None, "no id", "s1"), (2003, None, "empty")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string"), rows


def test_places_of_the_mix_are_not_sent_to_every_task(sources):
    """They grow with the words, so they have to be shuffled."""
    plan = Mix(sources[0], block_words=16).pieces._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mix_comes_near_its_targets_and_repeats(spark, sources):
    docs, rows = sources
    mix = Mix(docs, weights=(5, 2, 1), block_words=16, shard_blocks=500)
    found = mix.taken_words().toPandas()
    assert sorted(found["size"]) == sorted(len((t or "").split()) for _, t, _ in rows)
    assert (found.taken <= 3 * found["size"]).all()
    for source, part in found.groupby("source", dropna=False):
        assert part["size"].sum() == part.source_size.iloc[0]
        assert part.taken.sum() == pytest.approx(part.target.iloc[0], abs=40)
    assert found.drop_duplicates("source").target.sum() == pytest.approx(found["size"].sum())
    again = Mix(docs.repartition(7, "text"), weights=(5, 2, 1), block_words=16, shard_blocks=500).taken_words().toPandas()
    order = ["doc_id", "size", "taken"]
    pd.testing.assert_frame_equal(*(t.sort_values(order)[order].reset_index(drop=True) for t in (found, again)))


def test_mixed_texts_hold_the_words_taken(spark, sources):
    docs, _ = sources
    mix = Mix(docs, weights=(1,), block_words=32)
    blocks, pieces = mix.texts(docs).toPandas(), mix.pieces.toPandas()
    assert len(blocks) == len(pieces[["shard", "slot"]].drop_duplicates())
    assert blocks.text.str.split().map(len).sum() == pieces.words.sum()
    assert blocks.text.str.split().map(len).max() == 32


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert Mix(docs).taken_words().count() == Mix(docs).pieces.count() == 0


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    """The contract's scores for every pair."""
    counts = [(i, Counter(TERM.findall(lower(t or "")))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, held = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc_id, count in counts:
            m, score = 75 + 25 * sum(count.values()) * len(counts) // total, 0
            for term in TERM.findall(lower(text or "")):
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
                    score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block_terms", [300, 1_000_000])
def test_search_matches_scoring_every_document(spark, block_terms):
    words = [*"abcdefgh", "Éa", "é", "x1", "the", "the", "the", *(f"r{i}" for i in range(300))]
    docs = [(i, " -".join(RANDOM.choice(words, int(n)))) for i, n in enumerate(RANDOM.integers(1, 60, 900))]
    docs += [(2000 + i, "the r1 same") for i in range(60)] + [(3000, None), (3001, "., -"), (3002, "THE The r5 " * 9000)]
    items = [(1, "The r1, r2 é É x1 r5 r5"), (2, "the"), (3, None), (4, "nowhere"), (5, " ".join(words)), (6, "a-b_c r7")]
    found = search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame([*items, items[0]], "item_id int, text string"),
        block_terms=block_terms,
    )
    assert {tuple(r) for r in found.collect()} == plain_search(docs, items, 20)


def test_search_without_rows(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a")]))
    assert search(none, some).count() == search(some, none).count() == 0


def plain_codes(vectors: list[list[int]], positions: int, entries: int, rounds: int) -> tuple[list, list, np.ndarray]:
    parts = np.array(vectors).reshape(len(vectors), positions, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()

    def assign() -> tuple[np.ndarray, np.ndarray]:
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(positions):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = parts[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    codes, errors = assign()
    return codes.tolist(), errors.sum(axis=1).tolist(), books


@pytest.mark.parametrize("n, entries", [(500, 16), (5, 16)])
def test_codes_match_plain_training(spark, n, entries):
    vectors = [[int(x) for x in v] for v in RANDOM.integers(-20, 20, (n, 12))]
    vectors[3], odd = vectors[2], [(None, vectors[0], "x"), (900, None, "x"), (901, [None] * 12, "x"), (902, [1] * 8, "x")]
    rows = spark.createDataFrame([*((i, v, "kept") for i, v in enumerate(vectors)), *odd], "vec_id long, components array<int>, row string")
    found, books = compress(rows.repartition(4), 4, entries, 2)
    codes, errors, expected = plain_codes(vectors, 4, entries, 2)
    assert {r.vec_id: (r.codes, r.error, r.row) for r in found.collect()} == {i: (c, e, "kept") for i, (c, e) in enumerate(zip(codes, errors))}
    assert (books == expected).all()


def test_codes_of_no_vectors(spark):
    found, books = compress(spark.createDataFrame([], "vec_id long, components array<int>"))
    assert found.count() == 0 and books.size == 0


def test_embedding_job_lists_codes_and_errors(spark, odd_dir):
    table = pd.read_parquet(os.path.join(odd_dir, "embeddings.parquet"))
    table = table[table.embedding.map(lambda v: v is not None and np.isfinite(np.asarray(v, float)).all())].sort_values("vec_id")
    vectors = np.floor(np.stack(table.embedding).astype(float) * 256).astype(int)
    codes, errors, books = plain_codes(vectors, 16, 64, 2)
    labels = table.assign(error=errors).groupby("label", dropna=False).error.transform("sum")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    expected = {(i, "".join(f"{x:02x}" for x in c), e, s, digest) for i, c, e, s in zip(table.vec_id, codes, errors, labels)}
    assert {tuple(r) for r in jobs.compressed_embeddings(spark, odd_dir).collect()} == expected


def test_search_job_matches_scoring_every_document(spark, odd_dir):
    docs, items = (pd.read_parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = plain_search([*zip(docs.doc_id, docs.text)], [*zip(items.item_id, items.text)], 20)
    assert {tuple(r) for r in jobs.documents_for_benchmarks(spark, odd_dir).collect()} == expected


def test_mixing_job_comes_near_its_targets(spark, odd_dir):
    docs = pd.read_parquet(os.path.join(odd_dir, "documents.parquet"), columns=["doc_id", "source"])
    found = jobs.mixed_documents(spark, odd_dir).toPandas().merge(docs, on="doc_id")
    assert len(found) == len(docs) and (found.taken <= 3 * found["size"]).all()
    for _, part in found.groupby("source", dropna=False):
        assert part.taken.sum() == pytest.approx(part.target.iloc[0], rel=0.03)
