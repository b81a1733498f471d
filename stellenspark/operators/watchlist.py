"""The ordered list of job titles to collect, maintained with set operations.

A list is a DataFrame of (ord, title): ascending `ord` is list order and titles may
repeat. Titles are stored as typed: compared exactly (case and surrounding white space
count) and never trimmed; white space only decides whether a title is blank.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.functions.text import is_blank
from stellenspark.operators.ordering import positions, running_count

def with_positions(titles: DataFrame) -> DataFrame:
    """(pos, ord, title): 0-based list positions in `ord` order."""
    return positions(titles.select("ord", "title"), ["ord"]).select("pos", "ord", "title")


def add_titles(titles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append candidates that are not blank and not yet listed, in candidate order.

    `candidates` has (title, seq): a title submitted several times is appended once, at
    its smallest seq. Returns the whole list as (pos, title, origin) with origin 'existing'
    or 'added'. Running it again with the same candidates adds nothing.
    """
    listed = titles.select("title").distinct()
    firsts = (
        candidates.where(~is_blank("title"))
        .groupBy("title")
        .agg(F.min("seq").alias("seq"))
        .join(listed, "title", "left_anti")
    )
    existing = titles.select(F.lit(0).alias("__part"), F.col("ord").cast("long").alias("__key"), "title", F.lit("existing").alias("origin"))
    added = firsts.select(F.lit(1).alias("__part"), F.col("seq").cast("long").alias("__key"), "title", F.lit("added").alias("origin"))
    both = existing.unionByName(added)
    return positions(both, ["__part", "__key"]).select("pos", "title", "origin")


def remove_titles(titles: DataFrame, drops: DataFrame) -> DataFrame:
    """Remove the first occurrence (smallest ord) of each title in `drops`; returns (pos, ord, title)."""
    targets = (
        titles.join(drops.select("title").distinct(), "title", "left_semi")
        .groupBy("title")
        .agg(F.min("ord").alias("ord"))
    )
    kept = titles.join(targets, ["title", "ord"], "left_anti")
    return with_positions(kept)


def remove_at(titles: DataFrame, drop_positions: DataFrame) -> DataFrame:
    """Remove the entries at the given 0-based positions; returns (pos, ord, title)."""
    placed = with_positions(titles)
    drops = drop_positions.where(F.col("position").isNotNull()).select(
        F.col("position").cast("int").alias("pos")
    ).distinct()
    kept = placed.join(drops, "pos", "left_anti").select("ord", "title")
    return with_positions(kept)


# --- Replaying the edit log ------------------------------------------------------------
#
# Edits apply one after another, but a 'clear' empties the list, so everything after it
# is independent of everything before. The log is cut into segments at each clear; the
# segments replay in parallel, each in its own group.

REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.LongType()),
        T.StructField("snapshot_edit_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
    ]
)


def replay_edits(titles: DataFrame, edits: DataFrame) -> DataFrame:
    """Every published version of the list and the final list, from the start list and its log.

    Output (snapshot_edit_id, pos, title): one row per entry of each version recorded by a
    'publish' edit, and of the list after all edits with snapshot_edit_id null.
    """
    # Separator controls that Python counts as white space but Unicode's White_Space does not.
    not_unicode_space = "\x1c\x1d\x1e\x1f"

    def blank(text) -> bool:
        """Null or only Unicode white space, as the Spark-side blank test decides."""
        if text is None or (isinstance(text, float) and pd.isna(text)):
            return True
        return all(ch.isspace() and ch not in not_unicode_space for ch in text)

    # Defined here so that it travels to the Python workers by value with what it uses.
    def replay_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        """Replay one segment: its start list (kind_rank 0, in order) then its edits in order."""
        pdf = pdf.sort_values(["kind_rank", "k1", "k2"], kind="stable")
        current: list[str] = []
        out = []
        segment = int(pdf["segment"].iloc[0])
        for row in pdf.itertuples(index=False):
            if row.kind_rank == 0:
                current.append(row.title)
                continue
            action = row.action
            if action == "add":
                if not blank(row.title) and row.title not in current:
                    current.append(row.title)
            elif action == "remove":
                if row.title in current:
                    current.remove(row.title)
            elif action == "remove_at":
                if row.position is not None and not pd.isna(row.position):
                    p = int(row.position)
                    if 0 <= p < len(current):
                        del current[p]
            elif action == "clear":
                current = []
            elif action == "publish":
                out.extend((segment, int(row.edit_id), i, t) for i, t in enumerate(current))
        out.extend((segment, None, i, t) for i, t in enumerate(current))
        return pd.DataFrame(out, columns=["segment", "snapshot_edit_id", "pos", "title"])

    order = ["edited_at", "edit_id"]
    segmented = running_count(edits, order, F.col("action") == "clear", "segment")
    edit_rows = segmented.select(
        "segment",
        F.lit(1).alias("kind_rank"),
        F.unix_micros("edited_at").alias("k1"),
        F.col("edit_id").cast("long").alias("k2"),
        F.col("edit_id").cast("long").alias("edit_id"),
        "action",
        "title",
        F.col("position").cast("long").alias("position"),
    )
    start_rows = titles.select(
        F.lit(0).cast("long").alias("segment"),
        F.lit(0).alias("kind_rank"),
        F.col("ord").cast("long").alias("k1"),
        F.lit(0).cast("long").alias("k2"),
        F.lit(None).cast("long").alias("edit_id"),
        F.lit(None).cast("string").alias("action"),
        "title",
        F.lit(None).cast("long").alias("position"),
    )
    rows = start_rows.unionByName(edit_rows)
    replayed = rows.groupBy("segment").applyInPandas(replay_segment, REPLAY_SCHEMA)
    # The final list is the end state of the last segment only.
    last = rows.agg(F.max("segment").alias("segment"))
    finals = replayed.where(F.col("snapshot_edit_id").isNull()).join(last, "segment", "left_semi")
    snapshots = replayed.where(F.col("snapshot_edit_id").isNotNull())
    return snapshots.unionByName(finals).select("snapshot_edit_id", "pos", "title")
