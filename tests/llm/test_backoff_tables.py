"""The backoff model over a whole table, and the packed lists its blocks exchange."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stellenspark.llm import backoff
from stellenspark.llm.jobs import document_log_probabilities


def test_document_scores_match_plain_counts(spark, odd_dir):
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower)), ""] for _, text in docs]
    held_out = [doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs]
    learned = [doc_id is not None and not held for (doc_id, _), held in zip(docs, held_out)]
    counts = Counter(t for words, used in zip(tokens, learned) if used for t in words)
    total = sum(counts.values())
    below = total + 0.5 * (len(counts) + 1)

    def key(row):
        return str(row[0]), row[2], row[3], round(row[5], 3)

    expected = sorted(
        (
            (doc_id, held, len(words), sum(t in counts for t in words), total, sum(math.log10((counts[t] + 0.5) / below) for t in words))
            for (doc_id, _), held, words in zip(docs, held_out, tokens)
        ),
        key=key,
    )
    names = "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
    rows = document_log_probabilities(spark, odd_dir).collect()
    found = sorted((tuple(r[n] for n in names) for r in rows), key=key)
    assert [f[:5] for f in found] == [e[:5] for e in expected]
    assert [f[5] for f in found] == pytest.approx([e[5] for e in expected])
    assert all(math.isfinite(r.score) and r.score <= 0 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("size", [0, 1, 9, 1000])
def test_packed_values_come_back(size):
    random = np.random.default_rng(size)
    codes = np.sort(random.integers(0, 1 << 64, size, np.uint64))
    numbers, flags = random.integers(-9, 1 << 40, size), random.random(size) < 0.3
    ends = np.array([size // 3, size])
    starts = np.array([0, size // 3])
    for pack, unpack, values, more in (
        (backoff.packed_codes, backoff.unpacked_codes, codes, ()),
        (backoff.packed, backoff.unpacked, numbers, ([np.int64] * 2,)),
        (backoff.packed_flags, backoff.unpacked_flags, flags, (ends - starts,)),
    ):
        assert backoff.joined(unpack, backoff.pieces(pack, values, starts, ends), *more).tolist() == values.tolist()
    _, starts, ends = backoff.ranges(codes, 7)
    assert (ends - starts).sum() == size and all(ends > starts)
    values, some, found = backoff.distinct(numbers % 5)
    assert values[found].tolist() == (numbers % 5).tolist() == (numbers % 5)[some][found].tolist()


def test_words_of_many_texts_are_cut_at_once():
    """Only ASCII white space separates words, and texts may begin or end with it."""
    texts = [" \tÄB c\x0b\x0cC\r\n", None, "", "  ", "x\x1cY\x85z\u2003 \x00", "x"]
    words, counts = backoff.split_words(pa.array(["cut off", *texts])[1:])
    assert words.to_pylist() == ["Äb", "c", "c", "x\x1cy\x85z\u2003", "\x00", "x"]
    assert counts == [3, 0, 0, 0, 2, 1]
