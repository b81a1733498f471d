"""Vectors compressed to codes: each part of a vector becomes the number of the nearest codebook entry.

The codebooks are trained on all vectors after Lloyd. The parts of vectors live with the entry they
belong to: a partition owns the members of a (position, entry, salt), and an entry is updated from
the sums of its owners. When entries have moved, members are assigned where they are. Those that
stay with their entry are not shuffled; only those that change it go to its owners.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from stellenspark.session import run_folder

MEMBERS = "row long, position int, entry int, error long, part array<long>, moved boolean"
MEMBERS_OF_OWNER = 1_000_000


def nearest(parts: np.ndarray, positions: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part in the codebook of its position, and the squared distance.

    Of equally near entries the first one counts. `books` has (position, entry, component).
    """
    entries, errors = np.empty(len(parts), np.int32), np.empty(len(parts), np.int64)
    step = max(1, 2_000_000 // books[0].size)
    for at in range(0, len(parts), step):
        here = slice(at, at + step)
        apart = ((parts[here, None, :] - books[positions[here]]) ** 2).sum(axis=2)
        entries[here] = apart.argmin(axis=1)
        errors[here] = apart.min(axis=1)
    return entries, errors


def members(row: np.ndarray, position: np.ndarray, old: np.ndarray, parts: np.ndarray, books: np.ndarray) -> pa.RecordBatch:
    """Rows of `MEMBERS` under the codebooks, with whether their entry is another than `old`."""
    entry, error = nearest(parts, position, books)
    ends = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
    lists = pa.ListArray.from_arrays(ends, pa.array(parts.reshape(-1)))
    columns = [pa.array(row), pa.array(position), pa.array(entry), pa.array(error), lists, pa.array(entry != old)]
    return pa.RecordBatch.from_arrays(columns, names=["row", "position", "entry", "error", "part", "moved"])


def compress(vectors: DataFrame, positions: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """`vectors` with `codes` and `error`, and the codebooks as (position, entry, component).

    `vectors` has vec_id and components, an array of integers, which is cut into `positions` equal
    parts. The parts of the `entries` vectors with the smallest ids are the first codebooks; if
    there are fewer vectors, so are the entries. Each round assigns every part to its nearest entry
    and sets each entry to the mean of its parts, rounded down; entries without parts stay. `codes`
    are the entries nearest in the end, `error` the sum of the squared distances to them. Rows
    whose id or components are null or hold a null, or whose length differs from that of the first
    vector, are left out; a length that `positions` doesn't divide is an error. Repeated rows count
    as often as they occur. Other columns stay, but for those named codes and error, which are
    replaced. An empty table gives no rows and empty codebooks.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "codes")
    whole = vectors.where(F.col("vec_id").isNotNull() & F.expr("forall(components, x -> x is not null) and size(components) > 0"))
    start = [r[1] for r in whole.select("vec_id", "components").orderBy("vec_id", "components").limit(entries).collect()]
    size = len(start[0]) if start else positions
    if size % positions:
        raise ValueError(f"vectors of {size} components cannot be cut into {positions} equal parts")
    start = [v for v in start if len(v) == size]
    books = np.array(start, np.int64).reshape(len(start), positions, size // positions).transpose(1, 0, 2).copy()
    kept = [F.col(c) for c in vectors.columns if c not in ("codes", "error")]
    numbered = whole.where(F.size("components") == size).select(F.struct(*kept).alias("vector"), F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(f"{folder}/vectors")
    numbered = spark.read.schema(numbered.schema).parquet(f"{folder}/vectors")
    if not start:
        return numbered.select("vector.*", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), books
    salts = -(-numbered.count() // MEMBERS_OF_OWNER)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.list_flatten(batch.column(1)).to_numpy().reshape(-1, size // positions)
            row, position = np.repeat(batch.column(0).to_numpy(), positions), np.tile(np.arange(positions, dtype=np.int32), len(batch))
            yield members(row, position, np.full(len(parts), -1), parts, books)

    def again(books: np.ndarray):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, position, entry = (batch.column(i).to_numpy() for i in range(3))
                parts = pc.list_flatten(batch.column(4)).to_numpy().reshape(len(row), -1)
                yield members(row, position, entry, parts, books)

        return assign

    components = F.col("vector.components").cast("array<long>").alias("components")
    assigned = numbered.select("row", components).mapInArrow(first, MEMBERS)
    arrivals, stayed = assigned, assigned.limit(0)
    for step in range(rounds):
        owners = arrivals.repartition("position", "entry", F.pmod("row", F.lit(salts)))
        owners.write.parquet(f"{folder}/{step}-arrivals")
        resident = stayed.unionByName(spark.read.schema(MEMBERS).parquet(f"{folder}/{step}-arrivals"))
        sums = [F.sum(F.col("part")[i]) for i in range(size // positions)]
        books = books.copy()
        for position, entry, count, *total in resident.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
            books[position, entry] = [x // count for x in total]
        resident.mapInArrow(again(books), MEMBERS).write.partitionBy("moved").parquet(f"{folder}/{step}-assigned")
        assigned = spark.read.schema(MEMBERS).parquet(f"{folder}/{step}-assigned")
        arrivals, stayed = assigned.where("moved"), assigned.where("not moved")
    code = F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda p: p["entry"])
    found = assigned.groupBy("row").agg(code.alias("codes"), F.sum("error").alias("error"))
    return numbered.join(found, "row").select("vector.*", "codes", "error"), books
