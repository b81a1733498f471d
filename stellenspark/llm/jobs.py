"""Jobs over a folder of tables that apply each text operator to its whole table.

Every job takes (spark, folder) and returns a DataFrame with one row per document, page or hit.
Where a job writes tables of its own, they go to a new folder under spark.checkpoint.dir.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stellenspark.llm.backoff import log_probabilities
from stellenspark.llm.bpe import digest_texts
from stellenspark.llm.decontamination import find_leaks
from stellenspark.llm.lexical import search
from stellenspark.llm.lines import remove_repeated_lines
from stellenspark.llm.mixing import Mix
from stellenspark.llm.quality import score_quality
from stellenspark.llm.secrets import RULES, scan_versions
from stellenspark.llm.simhash import near_duplicates
from stellenspark.llm.topk import top_inner_products
from stellenspark.llm.toxicity import score_toxicity
from stellenspark.llm.vectorcodes import compress
from stellenspark.llm.warc import read_archives, write_archives
from stellenspark.session import run_folder

VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int = 5) -> Column:
    """A document's part of the corpus, from a check sum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def vocabulary(folder: str | None = None) -> str:
    """The content of the word-end vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one; a fifth of the labels is held out for measuring."""
    labels = table(spark, folder, "labels").where(fold() != 0)
    scored = score_quality(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return classified(scored, "quality_score", 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out for measuring."""
    labels = table(spark, folder, "labels").where(fold() != 0)
    scored = score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return classified(scored, "toxic_score", 0.5)


def classified(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    rows = scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), F.col(score).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def stepped_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings with `components`, their values in steps of 1/256; without null or infinite ones."""
    vectors = table(spark, folder, "embeddings")
    vector = next(f.name for f in vectors.schema if f.dataType.typeName() == "array")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite).withColumn("components", F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    vectors = stepped_embeddings(spark, folder).select("vec_id", "components")
    found = top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", F.col("score").cast("long").alias("score"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and list the records as read back."""
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    written = run_folder(spark, "warc")
    write_archives(pages.withColumnRenamed("url", "uri"), f"{written}/archives").write.parquet(f"{written}/complete")
    records = read_archives(spark.read.schema("file string, size long").parquet(f"{written}/complete"))

    def page(name: str) -> Column:
        return F.substring_index(name, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose words a document covers, in any order, with how many it covers."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, access keys and long hexadecimal strings in every document."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, run_folder(spark, "ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without passages of three lines that an earlier place in the corpus has."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and check sums of its token ids and of the decoded text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return digest_texts(docs, vocabulary()).select(
        "doc_id",
        F.col("encoded.n").alias("n_tokens"),
        F.col("encoded.ids").alias("ids_sha256"),
        F.col("encoded.text").alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of word triples that leaves a fifth of them out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold() != 1).alias("learn"))
    scores = log_probabilities(docs, order=3)
    return scores.withColumn("held_out", F.coalesce(fold() == 1, F.lit(False)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2 and 1 in turn."""
    mix = Mix(table(spark, folder, "documents"), weights=(5, 2, 1), most=3)
    return mix.taken_words().select("doc_id", "size", "source_size", "target", "taken")


def documents_for_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents whose terms match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its squared error and that of all with its label."""
    vectors = stepped_embeddings(spark, folder).select("vec_id", "label", "components")
    compressed, books = compress(vectors, positions=16, entries=64, rounds=2)
    written = run_folder(spark, "embedding-codes")
    compressed.drop("components").write.parquet(written)
    compressed = spark.read.parquet(written)
    labels = compressed.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    listed = ",".join(map(str, books.reshape(-1).tolist()))
    return compressed.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"),
    )
