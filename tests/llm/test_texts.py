"""Text operators against plain versions of themselves, on small made-up rows with odd ones among them."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_leaked_benchmarks, drop_near_duplicates
from stellenspark.llm.backoff import Discounts, log_probabilities
from stellenspark.llm.decontamination import find_leaks, greedy_tiles
from stellenspark.llm.lines import remove_repeated_lines
from stellenspark.llm.quality import score_quality
from stellenspark.llm.secrets import scan_versions
from stellenspark.llm.simhash import fingerprint, near_duplicates
from stellenspark.llm.toxicity import score_toxicity
from stellenspark.session import run_folder

RANDOM = np.random.default_rng(5)
WORDS = [f"w{i}" for i in range(60)]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Null, empty, blank, repeated and very long texts among plain ones."""
    plain = [sentence(int(n)) for n in RANDOM.integers(1, 90, 60)]
    return [None, "", " \n\t ", *plain, *plain[:5], plain[7] + " more", "Ä \U0001f600 x", sentence(30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a column named like one of the results."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), ""]


@pytest.mark.parametrize("block_tokens", [50, 2_000_000])
def test_log_probabilities_match_plain_counts(docs, texts, block_tokens):
    rows = log_probabilities(docs.selectExpr("*", "doc_id % 5 != 1 as learn"), block_tokens).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base)


def test_probabilities_after_every_word_add_up_to_one(spark):
    """The score of "v w" over that of "v" is P(w after v), times P(end after w) over P(end after v).

    These factors leave eigenvalues as they are, and the largest one of a matrix is 1 where each
    row of probabilities adds up to 1.
    """
    learned, words = ["a b a c a b", "b a a", "c c b a", "a b"], ["a", "b", "c", "unknown"]
    asked = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    rows = [(-1 - i, t, True) for i, t in enumerate(learned)] + [(i, t, False) for i, t in enumerate(asked)]
    found = log_probabilities(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), 4).collect()
    chance = {asked[r.doc_id]: 10**r.score for r in found if r.doc_id >= 0}
    after = [[chance[""], *(chance[f"{v} {w}".strip()] / chance[v] for w in words)] for v in ["", *words]]
    assert max(abs(np.linalg.eigvals(np.array(after)))) == pytest.approx(1)


@pytest.mark.parametrize("block_tokens", [4, 2_000_000])
def test_triples_back_off_to_pairs_and_words(spark, block_tokens):
    """Against plain recursion over all counts."""
    learned, asked = ["a b a c a b", "b a a", "c c b a", "a b", "", "a b a"], ["", "a b a", "a b c", "b c c a", "x a b x", "c"]
    counts = Counter()
    for text in learned:
        row = ["", *text.split(), ""]
        counts.update(tuple(row[i - n : i + 1]) for n in range(3) for i in range(1, len(row)) if i >= n)
    total = sum(c for g, c in counts.items() if len(g) == 1)
    kept = {n: Discounts([0, *(sum(c == k and len(g) == n for g, c in counts.items()) for k in range(1, 7))]) for n in (1, 2, 3)}

    def left(g: tuple) -> float:
        return float(kept[len(g)](np.array([counts[g]]))[0])

    def chance(context: tuple, word: str) -> float:
        if not context:
            lost = sum(c - left(g) for g, c in counts.items() if len(g) == 1)
            return (left((word,)) if (word,) in counts else lost) / total
        after = [g for g in counts if len(g) == len(context) + 1 and g[:-1] == context]
        n = sum(counts[g] for g in after)
        if (*context, word) in after:
            return left((*context, word)) / n
        if not after:
            return chance(context[1:], word)
        lost = sum(counts[g] - left(g) for g in after) / n
        return lost / (1 - sum(chance(context[1:], g[-1]) for g in after)) * chance(context[1:], word)

    rows = [(-1 - i, t, True) for i, t in enumerate(learned)] + [(i, t, False) for i, t in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    for r in log_probabilities(docs, block_tokens, order=3).where("doc_id >= 0").collect():
        row = ["", *asked[r.doc_id].split(), ""]
        assert r.score == pytest.approx(sum(math.log10(chance(tuple(row[max(0, i - 2) : i]), row[i])) for i in range(1, len(row))))


def test_near_duplicates_match_all_pairs(docs, texts):
    codes = [fingerprint(t, 3) & (1 << 64) - 1 for t in texts]
    group = list(range(len(codes)))
    for _ in codes:
        group = [min(group[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 3) for c in codes]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{c:016x}", g) for i, (c, g) in enumerate(zip(codes, group))}


def test_near_copies_go_without_ids_and_under_repeated_ones(spark):
    a, b, c, d = (sentence(40) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (3, c), (9, a)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, b), (3, c), (7, d), (9, a)], key=str)


def test_leaked_benchmarks_go_without_ids(spark):
    item, folder = sentence(20), run_folder(spark, "benchmark-test")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"x {item}"), (None, "clean"), (4, item), (4, "clean too"), (5, None)], "doc_id long, text string")
    assert {r.text for r in drop_leaked_benchmarks(spark, docs, folder).collect()} == {"clean", "clean too", None}


def test_repeated_lines_go_and_first_ones_stay(spark):
    passage = "One line here.\nAnother line there.\nA third line."
    rows = [(3, f"Mine.\n{passage}\nEnd."), (1, f"First.\n{passage}"), (2, None), (4, ""), (5, "One line here.\nOnly this."), (None, passage)]
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {
        3: ("Mine.\nEnd.", 3), 1: (rows[1][1], 0), 2: (None, 0), 4: ("", 0), 5: (rows[4][1], 0), None: (passage, 0)
    }


def test_long_passages_go_from_running_text(spark):
    """Passages of 60 words without a sentence end, in other surroundings, lose most of their words."""
    passages = [" ".join(f"p{i}x{n}" for n in RANDOM.integers(0, 10_000, 60)) for i in range(40)]
    rows = [(i, p) for i, p in enumerate(passages)] + [(100 + i, f"{sentence(9)} {p} {sentence(9)}") for i, p in enumerate(passages)]
    rows += [(200, passages[0]), (201, f"{'ha ' * 80}end"), (202, f"{'ha ' * 80}end"), (203, "Short.\u00a0One\u3000line"), (203, "of two rows")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: r.text for r in found}
    assert all(left[i] == p for i, p in enumerate(passages))
    assert np.mean([len(left[100 + i].split()) < 60 for i in range(40)]) > 0.9
    assert left[200] == left[202] == "" and sorted(r.text for r in found if r.doc_id == 203) == sorted(t for i, t in rows if i == 203)


def test_reordered_passages_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil some tea"
    half = item.split()[:8], item.split()[8:]
    texts = [f"x {' '.join(half[1])} y z {' '.join(half[0])} end", " ".join(half[0]), None, "", item.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.covered) for r in find_leaks(docs, items).collect()} == {(0, 7, 15), (4, 7, 15)}


def plain_tiles(item, text, least):
    """Greedy tiles by trying every pair of starts among unmarked words."""
    free, open_, tiles = [True] * len(item), [True] * len(text), []
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and free[i + n] and open_[j + n] and item[i + n] == text[j + n]:
                    n += 1
                best = (n, i, j) if n > best[0] else best
        n, i, j = best
        if n < least:
            return tiles
        tiles.append((i, j, n))
        free[i : i + n], open_[j : j + n] = [False] * n, [False] * n


@pytest.mark.parametrize("kinds", [1, 2, 3, 8])
def test_tiles_match_trying_every_start(kinds):
    for _ in range(25):
        item, text = (RANDOM.integers(0, kinds, RANDOM.integers(0, 30)) for _ in range(2))
        found = greedy_tiles(item.astype(np.uint64), text.astype(np.uint64), 3)
        assert found == plain_tiles(item.tolist(), text.tolist(), 3)


def test_tiles_of_one_word_repeated_many_times():
    item, text = np.ones(1000, np.uint64), np.ones(60_000, np.uint64)
    assert greedy_tiles(item, text, 5) == [(0, 0, 1000)]


def test_each_blob_is_scanned_once(spark):
    # The credentials are made up for this test.
    text = "ü password = 'hunter22' and AKIA" + "ABCD" * 4
    rows = [("a", text), ("b", text), ("c", None), ("d", "secret: x")]
    versions, ledger = spark.createDataFrame(rows, "path string, text string"), run_folder(spark, "ledger-test")
    first = scan_versions(versions, ledger).collect()
    again = scan_versions(versions, ledger).collect()
    assert sorted(first) == sorted(again) and spark.read.parquet(ledger).count() == 3
    assert {r.path: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in first} == {
        "a": [("assign", "password = 'hunter22"), ("access", "AKIA" + "ABCD" * 4)],
        "b": [("assign", "password = 'hunter22"), ("access", "AKIA" + "ABCD" * 4)],
        "c": [],
        "d": [],
    }


@pytest.mark.parametrize("score,label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_classifiers_tell_held_out_texts_apart(spark, score, label):
    rows = [(i, sentence(20) + (" marked" if i % 2 else " plain"), i % 2) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", f"truth as {label}")
    scored = score(docs, labels).where("doc_id >= 300").collect()
    right = [(r[-1] >= 0.5) == bool(r.truth) for r in scored if r.doc_id < 400]
    assert np.mean(right) > 0.95 and all(0 <= r[-1] <= 1 for r in scored)
    assert {r[-1] for r in score(docs, labels.limit(0)).collect()} != set()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, learn boolean")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (log_probabilities(docs), near_duplicates(docs), remove_repeated_lines(docs), find_leaks(docs, items)):
        assert result.count() == 0


def test_columns_named_like_helpers_stay(spark):
    names = ["known", "later_id", "cleaned", "doc", "row", "leaked", "code"]
    text = "One line here. Another line there. A third line now."
    docs = spark.createDataFrame([(i, text, *names) for i in range(3)], ["doc_id", "text", *names])
    found = remove_repeated_lines(docs).collect()
    assert [len(r.text) for r in sorted(found, key=lambda r: r.doc_id)] == [len(text), 0, 0]
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 1
    for row in [*found, *kept]:
        assert [row[n] for n in names] == names
