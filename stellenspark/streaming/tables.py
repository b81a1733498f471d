"""Result tables that streaming jobs update once per micro-batch, exactly once.

Every write puts the table's new contents into a folder of its own and then records that
folder, with the batch id, in the table's commit log. Readers take the newest recorded batch.
A batch replayed after a failure starts from the same previous batch and writes a further
folder, so replays never double count, and no reader sees a half-written folder.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(root: str) -> str:
    return f"{root}/_commits"


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The table as of its newest committed batch (below `before`), or None if none exists."""
    try:
        log = spark.read.parquet(_commits(root))
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.agg(F.max(F.struct("batch_id", "written"))).first()[0]
    return None if newest is None else spark.read.parquet(_folder(root, *newest))


def write_version(table: DataFrame, root: str, batch_id: int) -> None:
    """Write the table's contents for `batch_id`, then record the batch as committed."""
    spark, written = table.sparkSession, time.time_ns()
    table.write.parquet(_folder(root, batch_id, written))
    commit = spark.createDataFrame([(batch_id, written)], "batch_id long, written long")
    commit.coalesce(1).write.mode("append").parquet(_commits(root))


def _folder(root: str, batch_id: int, written: int) -> str:
    return f"{root}/batch-{batch_id}-{written}"
