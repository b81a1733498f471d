"""Jobs write under the session's checkpoint folder, in a new folder per run."""

from __future__ import annotations

from stellenspark.session import checkpoint_root, run_folder


def test_run_folders_live_under_the_checkpoint_folder_and_are_new(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = run_folder(spark, "titles"), run_folder(spark, "titles")
    assert a != b and a.startswith(root.rstrip("/") + "/stellenspark/titles-")
