"""From raw documents to tokenized training text.

Toxic documents go, passages that repeat across documents are cut down to their first place, one
document of each group of near copies stays, documents that hold benchmark passages go, and what
is left is tokenized. Every stage works on all that the one before it kept, read from a table.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from stellenspark.llm.bpe import encode_texts
from stellenspark.llm.decontamination import find_leaks
from stellenspark.llm.jobs import table, vocabulary
from stellenspark.llm.lines import remove_repeated_lines
from stellenspark.llm.simhash import near_duplicates
from stellenspark.llm.toxicity import score_toxicity
from stellenspark.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, gives less than 0.5."""
    scored = score_toxicity(docs, table(spark, sf_dir, "labels"))
    return scored.where("toxic_score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    cleaned = remove_repeated_lines(docs)
    kept = cleaned.where("removed_lines = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Every row is a document of its own: of rows that repeat an id and a text one stays, and rows
    without an id stay unless they are near copies of another one.
    """
    folder = run_folder(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("smallest")
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(smallest).select("smallest.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage, told apart by their texts as ids can be missing."""
    code = F.xxhash64("text")
    leaks = find_leaks(docs.select(code.alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    rows = docs.select(code.alias("code"), F.struct("*").alias("doc"))
    return rows.join(leaks.select(F.col("doc_id").alias("code")).distinct(), "code", "left_anti").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return encode_texts(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a table that the next one reads."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
