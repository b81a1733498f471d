"""Jobs maintaining the watchlist of job titles to collect, and publishing it.

The list lives in three forms: the `title_watchlist` table (ord, title), a versioned
store holding it as one UTF-8 JSON array, and a versioned document store where the
current list is published under one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.operators import watchlist as wl
from stellenspark.session import run_folder
from stellenspark.sources.postings import raw_postings, read_table, table_path
from stellenspark.sources.stores import (
    load_title_table,
    load_titles,
    read_documents,
    save_titles,
    upsert_document,
    write_documents,
)

PUBLISHED_KEY = "current_job_titles"

# A title is blank when it holds no character outside Unicode white space.
_NON_BLANK_SQL = (
    r"regexp_matches(title, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')"
)


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_watchlist").select("ord", "title")


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_edits")


def titles_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored watchlist in order as (pos, title); empty when missing or unreadable."""
    return load_title_table(spark, table_path(data_dir, "title_watchlist"))


TITLES_LOAD_SQL = """
SELECT (row_number() OVER (ORDER BY ord) - 1)::INT AS pos, title FROM title_watchlist"""


def titles_save_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the watchlist as one JSON array file in a new store, then read it back."""
    root = run_folder(spark, "titles")
    save_titles(_watchlist(spark, data_dir), root)
    return load_titles(spark, root)


TITLES_SAVE_ROUNDTRIP_SQL = TITLES_LOAD_SQL


def titles_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the watchlist, replace it with the empty list, and read back what is stored."""
    root = run_folder(spark, "titles")
    save_titles(_watchlist(spark, data_dir), root)
    empty = spark.createDataFrame([], T.StructType([T.StructField("ord", T.LongType()), T.StructField("title", T.StringType())]))
    save_titles(empty, root)
    return load_titles(spark, root)


TITLES_CLEAR_SQL = "SELECT NULL::INT AS pos, NULL::VARCHAR AS title WHERE false"


def titles_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist with submitted titles appended (not blank, not yet listed, first submission)."""
    cands = read_table(spark, data_dir, "title_candidates").select(
        "title", F.col("candidate_id").alias("seq")
    )
    return wl.add_titles(_watchlist(spark, data_dir), cands)


def _appended_sql(candidates: str) -> str:
    return f"""
WITH c AS ({candidates}),
new AS (SELECT title, min(seq) AS seq FROM c WHERE title IS NOT NULL AND {_NON_BLANK_SQL}
        AND title NOT IN (SELECT title FROM title_watchlist) GROUP BY title)
SELECT (row_number() OVER (ORDER BY part, k) - 1)::INT AS pos, title, origin FROM (
  SELECT 0 AS part, ord AS k, title, 'existing' AS origin FROM title_watchlist
  UNION ALL SELECT 1, seq, title, 'added' FROM new)"""


TITLES_ADD_SQL = _appended_sql("SELECT title, candidate_id AS seq FROM title_candidates")


def titles_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist without the first occurrence of each title removed in the edit log."""
    drops = _edits(spark, data_dir).where(F.col("action") == "remove").select("title")
    return wl.remove_titles(_watchlist(spark, data_dir), drops)


TITLES_REMOVE_SQL = """
WITH t AS (SELECT title, min(ord) AS ord FROM title_watchlist
           WHERE title IN (SELECT title FROM title_edits WHERE action = 'remove' AND title IS NOT NULL)
           GROUP BY title),
k AS (SELECT w.ord, w.title FROM title_watchlist w
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.title = w.title AND t.ord = w.ord))
SELECT (row_number() OVER (ORDER BY ord) - 1)::INT AS pos, ord, title FROM k"""


def titles_remove_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist without the entries at the positions removed in the edit log."""
    drops = _edits(spark, data_dir).where(F.col("action") == "remove_at").select("position")
    return wl.remove_at(_watchlist(spark, data_dir), drops)


TITLES_REMOVE_AT_SQL = """
WITH p AS (SELECT ord, title, row_number() OVER (ORDER BY ord) - 1 AS pos FROM title_watchlist),
k AS (SELECT ord, title FROM p WHERE pos NOT IN
      (SELECT position FROM title_edits WHERE action = 'remove_at' AND position IS NOT NULL))
SELECT (row_number() OVER (ORDER BY ord) - 1)::INT AS pos, ord, title FROM k"""


def titles_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """All published documents after upserting the current watchlist under its key."""
    docs = read_table(spark, data_dir, "watchlist_documents")
    updated = upsert_document(docs, _watchlist(spark, data_dir), PUBLISHED_KEY)
    root = run_folder(spark, "documents")
    write_documents(updated, root)
    return read_documents(spark, root)


def watchlist_admin_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the list (empty if missing), add submissions, save it as JSON and publish it."""
    loaded = titles_load(spark, data_dir).select(F.col("pos").alias("ord"), "title")
    cands = read_table(spark, data_dir, "title_candidates").select(
        "title", F.col("candidate_id").alias("seq")
    )
    extended = wl.add_titles(loaded, cands).select(F.col("pos").alias("ord"), "title")
    store = run_folder(spark, "titles")
    save_titles(extended, store)
    saved = load_titles(spark, store).select(F.col("pos").alias("ord"), "title")
    docs = read_table(spark, data_dir, "watchlist_documents")
    root = run_folder(spark, "documents")
    write_documents(upsert_document(docs, saved, PUBLISHED_KEY), root)
    return read_documents(spark, root)


def watchlist_replay_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of the watchlist, and the final list, rebuilt from its edit log."""
    return wl.replay_edits(_watchlist(spark, data_dir), _edits(spark, data_dir))


def watchlist_from_seen_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist extended by every job title seen in the postings, in order of first appearance."""
    cands = (
        raw_postings(spark, data_dir)
        .groupBy(F.col("job_title").alias("title"))
        .agg(F.min("row_seq").alias("seq"))
    )
    return wl.add_titles(_watchlist(spark, data_dir), cands)


WATCHLIST_FROM_SEEN_TITLES_SQL = _appended_sql(
    "SELECT job_title AS title, row_seq AS seq FROM job_postings_raw"
)
