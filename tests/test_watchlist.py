"""Watchlist maintenance: hand-made lists, edit-log replay against a plain Python replay,
and publishing into the document store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from conftest import data_root
from stellenspark.operators import watchlist as wl
from stellenspark.plans import watchlist as jobs
from stellenspark.sources.stores import load_titles, read_documents, save_titles, write_documents


def _list(spark, titles):
    return spark.createDataFrame([(i * 10, t) for i, t in enumerate(titles)], "ord long, title string")


def test_add_skips_blank_listed_and_repeated(spark):
    current = _list(spark, ["Tester", "Architekt", "Tester"])
    # Made-up submissions: exact repeats, case and white-space variants, blanks.
    cands = spark.createDataFrame(
        [(t, i) for i, t in enumerate(["Tester", " Tester", "tester", "", "\t", "  ", None, "Koch", "Koch"])],
        "title string, seq long",
    )
    got = [(r.pos, r.title, r.origin) for r in wl.add_titles(current, cands).orderBy("pos").collect()]
    assert got == [
        (0, "Tester", "existing"),
        (1, "Architekt", "existing"),
        (2, "Tester", "existing"),
        (3, " Tester", "added"),
        (4, "tester", "added"),
        (5, "Koch", "added"),
    ]
    again = wl.add_titles(wl.add_titles(current, cands).select(F.col("pos").alias("ord"), "title"), cands)
    assert again.count() == 6


def test_remove_first_occurrence_and_positions(spark):
    current = _list(spark, ["Tester", "Architekt", "Tester"])
    drops = spark.createDataFrame([("Tester",), ("Koch",)], "title string")
    assert [r.title for r in wl.remove_titles(current, drops).orderBy("pos").collect()] == ["Architekt", "Tester"]
    at = spark.createDataFrame([(1,), (7,), (None,)], "position int")
    assert [r.title for r in wl.remove_at(current, at).orderBy("pos").collect()] == ["Tester", "Tester"]


def test_store_round_trip_keeps_text_and_replaces(spark, tmp_path):
    root = str(tmp_path / "store")
    titles = ["  Köchin (m/w/d)\t", "Straßenbauer", "Straßenbauer", "Ärztin"]
    save_titles(_list(spark, titles), root)
    assert [r.title for r in load_titles(spark, root).orderBy("pos").collect()] == titles
    save_titles(_list(spark, ["Maurer"]), root)
    assert [r.title for r in load_titles(spark, root).collect()] == ["Maurer"]
    files = [f for d, _, fs in os.walk(root) for f in fs if f.endswith(".txt")]
    assert len(files) == 2
    text = open(next(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".txt") and "Maurer" in open(os.path.join(d, f), encoding="utf-8").read()), encoding="utf-8").read()
    assert text.strip() == '["Maurer"]'


def test_missing_or_malformed_store_loads_empty(spark, tmp_path):
    assert load_titles(spark, str(tmp_path / "absent")).count() == 0
    bad = tmp_path / "bad" / "version=1"
    bad.mkdir(parents=True)
    # Made-up corrupted file content for the test.
    (bad / "part-0.txt").write_text('["unterminated', encoding="utf-8")
    assert load_titles(spark, str(tmp_path / "bad")).count() == 0


def _python_replay(start, edits):
    current = list(start)
    out = []
    for e in edits:
        action, title, position, edit_id = e
        if action == "add":
            if title is not None and title.strip(" \t\n\r\x0b\x0c                　 \x85") != "" and title not in current:
                current.append(title)
        elif action == "remove":
            if title in current:
                current.remove(title)
        elif action == "remove_at":
            if position is not None and 0 <= position < len(current):
                del current[position]
        elif action == "clear":
            current = []
        elif action == "publish":
            out += [(edit_id, i, t) for i, t in enumerate(current)]
    out += [(None, i, t) for i, t in enumerate(current)]
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_matches_sequential_replay(spark, name):
    path = os.path.join(data_root(), name)
    con = duck(path)
    start = [r[0] for r in con.execute("SELECT title FROM title_watchlist ORDER BY ord").fetchall()]
    edits = con.execute(
        "SELECT action, title, position, edit_id FROM title_edits ORDER BY edited_at, edit_id"
    ).fetchall()
    want = sorted(_python_replay(start, edits), key=repr)
    got = sorted(
        ((r.snapshot_edit_id, r.pos, r.title) for r in jobs.watchlist_replay_edits(spark, path).collect()),
        key=repr,
    )
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_publish_upserts_one_key_and_keeps_others(spark, name):
    path = os.path.join(data_root(), name)
    con = duck(path)
    before = {r[0]: (r[1], r[2], r[3]) for r in con.execute("SELECT _id, job_titles, count, updated_at FROM watchlist_documents").fetchall()}
    titles = [r[0] for r in con.execute("SELECT title FROM title_watchlist ORDER BY ord").fetchall()]
    docs = {r["_id"]: r for r in jobs.titles_publish(spark, path).collect()}
    assert docs[jobs.PUBLISHED_KEY].job_titles == titles
    assert docs[jobs.PUBLISHED_KEY]["count"] == len(titles)
    for key, (arr, cnt, _) in before.items():
        if key != jobs.PUBLISHED_KEY:
            assert (list(arr) if arr is not None else None) == docs[key].job_titles
            assert cnt == docs[key]["count"]
    assert set(docs) == set(before) | {jobs.PUBLISHED_KEY}


def test_admin_update_publishes_extended_list(spark, tiny_dir):
    con = duck(tiny_dir)
    want = [r[1] for r in sorted(con.execute(jobs.TITLES_ADD_SQL).fetchall())]
    docs = {r["_id"]: r for r in jobs.watchlist_admin_update(spark, tiny_dir).collect()}
    assert docs[jobs.PUBLISHED_KEY].job_titles == want
    assert docs[jobs.PUBLISHED_KEY]["count"] == len(want)


def test_stored_table_missing_or_unreadable_loads_empty(spark, tmp_path):
    from stellenspark.sources.stores import load_title_table

    assert load_title_table(spark, str(tmp_path / "absent")).count() == 0
    bad = tmp_path / "bad"
    bad.mkdir()
    # Made-up corrupted file content for the test.
    (bad / "part-0.parquet").write_bytes(b"this is not parquet")
    assert load_title_table(spark, str(bad)).count() == 0


def test_unfinished_document_version_is_not_read(spark, tiny_dir, tmp_path):
    docs, root = jobs.read_table(spark, tiny_dir, "watchlist_documents"), str(tmp_path / "documents")
    version = write_documents(docs, root)
    # What a write leaves behind that stopped before its version was recorded.
    docs.limit(1).write.parquet(f"{root}/versions/{version + 1}")
    assert read_documents(spark, root).count() == docs.count() > 1
