"""Archives by round trip, top-k search by brute force, tokens against the tokenizers library."""

import base64
import gzip
import hashlib
import io
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stellenspark.llm import jobs
from stellenspark.llm.bpe import TEXTS, Vocabulary, encode_texts, portions
from stellenspark.llm.topk import top_inner_products
from stellenspark.llm.warc import members, read_archives, write_archives
from stellenspark.session import run_folder


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_archives_read_back_from_any_split(spark, split_bytes):
    pages = {1: "same", 2: "same", 3: None, 4: "", 5: "ü" * 5000, 6: "\x1f\x8b\x08 WARC/1.1\r\n\r\n"}
    rows = spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in pages.items()], "record_id long, uri string, payload string")
    folder = run_folder(spark, "warc-test")
    write_archives(rows, f"{folder}/archives").write.parquet(f"{folder}/complete")
    found = {int(r.record_id.split(":")[-1]): r for r in read_archives(spark.read.parquet(f"{folder}/complete"), split_bytes).collect()}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {1, 3}
    for i, text in pages.items():
        held = found[int((found[i].refers_to or found[i].record_id).split(":")[-1])]
        assert bytes(held.payload).decode() == (text or "") and found[i].payload_bytes == len((text or "").encode())


def test_members_are_found_among_broken_ones():
    """Corrupted, foreign and cut members, made up for this test, hide no record after them."""
    records = [b"WARC/1.1\r\n\r\n" + os.urandom(n) for n in (10, 3_000_000, 500)]
    whole = [gzip.compress(r) for r in records]
    broken = whole[1][:200_000] + bytes(50) + whole[1][200_050:]
    parts = [whole[0], broken, gzip.compress(b"other"), gzip.compress(b""), whole[1], whole[1][:1000], whole[2]]
    data = b"".join(parts)
    starts = np.cumsum([0] + [len(p) for p in parts])
    found = list(members(io.BytesIO(data), 0, len(data), 1 << 12))
    assert found == [(starts[i], r) for i, r in zip((0, 4, 6), records)]
    assert list(members(io.BytesIO(data), 1, int(starts[6]), 1 << 12)) == found[1:2]


def test_page_job_reads_back_what_it_wrote(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "html").collect()
    payloads = {r.page_id: (r.html or "").encode() for r in pages}
    largest = {}
    for page, payload in payloads.items():
        largest[payload] = max(page, largest.get(payload, page))
    expected = {
        (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(
            ("response", None) if largest[data] == page else ("revisit", largest[data])
        ))
        for page, data in payloads.items()
    }
    found = jobs.archive_pages(spark, odd_dir).collect()
    assert len(found) == len(pages) and {tuple(r) for r in found} == expected


def test_top_inner_products_match_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-4, 5, (300, 6))  # small numbers, so scores tie often
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [None] * 6)], "vec_id long, components array<long>")
    expected = set()
    for q in range(0, 300, 50):
        others = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(others, 1)}
    assert {tuple(map(int, r)) for r in top_inner_products(rows.where("vec_id % 50 = 0"), rows).collect()} == expected
    assert top_inner_products(rows.limit(0), rows.limit(0)).count() == 0


def test_repeated_ids_take_no_place_of_other_vectors(spark):
    vectors = [(i, [i % 97, 1]) for i in range(1, 400)]
    copies = [(0, [1000 + n, 1]) for n in range(30)]
    rows = spark.createDataFrame([*vectors, *vectors[:200], *copies], "vec_id long, components array<long>")
    queries = spark.createDataFrame([copies[0], copies[0], copies[1]], rows.schema)
    expected = []
    for _, q in copies[:2]:
        best = sorted((-(q[0] * v[0] + q[1] * v[1]), i) for i, v in vectors)[:5]
        expected += [(0, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(map(int, r)) for r in top_inner_products(queries, rows).collect()) == sorted(expected)


def test_tokens_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "  ", "a\x1cb \x1f c\x85d\u2003e", "don't <|endoftext|> x<|startoftext|>", "x" * 64 + " " + "ab" * 33, "Hello WORLD's naïve 東京 ΣΑΣ 123!!", "<|endoftext|>x", "antidisestablishment " * 50, "x" * 3000, "é \U0001f600"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("tokens", F.lit("old"))
    with open(path, encoding="utf-8") as file:
        found = {r.doc_id: r.tokens for r in encode_texts(docs, file.read()).collect()}
    library = Tokenizer.from_file(path)
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_token_check_sums_match_the_tokenizers_library(spark, odd_dir):
    """Over whole documents: count, ids and decoded text of each."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    library.no_truncation()
    docs, expected = pd.read_parquet(os.path.join(odd_dir, "documents.parquet"), columns=["doc_id", "text"]), set()
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        expected.add((doc_id, len(ids), *sums))
    assert {tuple(r) for r in jobs.tokenized_documents(spark, odd_dir).collect()} == expected


def test_large_batches_are_encoded_in_portions(spark):
    batches = [pa.array(map(str, range(n)), pa.string()) for n in (2 * TEXTS + 1, 0, 3)]
    parts = list(portions(batches))
    assert [len(p) for p in parts] == [TEXTS, TEXTS, 1, 3]
    assert pa.concat_arrays(parts).equals(pa.concat_arrays(batches))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = encode_texts(spark.range(2 * TEXTS + 1, numPartitions=1).selectExpr("id", "repeat('a ', int(id % 5)) AS text"), file.read())
    assert tokens.where("size(tokens) != id % 5").count() == 0 and tokens.count() == 2 * TEXTS + 1


def test_longest_match_tries_few_lengths():
    """Only lengths that tokens with the same first letters have, not all up to the longest token's."""

    class Counted(dict):
        tried = 0

        def get(self, token):
            self.tried += 1
            return super().get(token)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    vocabulary.inner = Counted(vocabulary.inner)
    tokens = vocabulary.propose("qxzj" * 50)
    assert 0 < vocabulary.inner.tried < 3 * len(tokens)
