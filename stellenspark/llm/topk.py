"""Exact top-k inner products, with bounds from sorted lists.

Every dimension of a block of vectors is a list sorted by value. The first entries of all lists,
with the last of these values in place of all later ones, bound each vector's score from above;
the full scores of the k leaders bound the k-th best score from below. Only vectors that can still
reach that lower bound are scored. The bounds of a whole block are matrix products, which cost far
less than reading the lists entry by entry; where they rule out too little, all vectors are scored.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

QUERY_BLOCK, VECTOR_BLOCK = 2048, 8192


class SortedLists:
    """One list per dimension of the matrix `vectors`, in ascending order of value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.sort(vectors, axis=0)

    def best(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, the rows that can be among the k highest scores, ties included, and their scores.

        The bounds use more of the lists each time, until few rows can still reach a query's lower bound.
        """
        n, found = len(self.vectors), [None] * len(queries)
        reading = np.arange(len(queries))
        for depth in range(n // 4, n, max(1, n // 8)):
            if depth < k or not len(reading):
                continue
            for i, upper in zip(reading, self.upper_bounds(queries[reading], depth)):
                leaders = np.argpartition(upper, n - k)[n - k :]
                left = np.flatnonzero(upper >= (self.vectors[leaders] @ queries[i]).min())
                if len(left) <= n // 8:
                    found[i] = left, self.vectors[left] @ queries[i]
            reading = np.array([i for i in reading if found[i] is None], np.int64)
        for i in reading:
            found[i] = np.arange(n), self.vectors @ queries[i]
        return found

    def upper_bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """The most each row can score for each query, from the first `depth` entries of every list.

        Queries read a list from its high or its low end, by the sign of their component. An
        entry not read counts as the last one read, so each half is the vectors cut off there.
        """
        high = np.maximum(self.vectors, self.lists[-depth])
        low = np.minimum(self.vectors, self.lists[depth - 1])
        return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k highest integer inner products of each query with the vectors of other ids.

    Both tables have `vec_id` and `components`, an array of integers of one length. Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller vec_id, and a query
    with fewer than k other vectors gets them all. Rows whose components are null or hold a null
    take no part. Rows that repeat an id and its components count once. Rows that give an id other
    components are queries or vectors of their own: each such query has its own ranks, and none
    finds a vector of its own id. Other columns are ignored. Queries and vectors meet in blocks of fixed size, so
    no task holds more than one block of each.
    """
    queries, vectors = (
        t.select("vec_id", "components", F.xxhash64("components").alias("code")).where(
            F.col("vec_id").isNotNull() & F.expr("forall(components, x -> x is not null)")
        )
        for t in (queries, vectors)
    )
    across, down = (max(1, -(-t.count() // size)) for t, size in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK)))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = queries.withColumn("q", block(across)).withColumn("v", every(down))
    right = vectors.withColumn("v", block(down)).withColumn("q", every(across))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        # All rows of an id are in the same block.
        asked, held = (rows.drop_duplicates(["vec_id", "code"]) for rows in (asked, held))
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            ids, lists = held.vec_id.to_numpy(), SortedLists(np.stack(held.components.to_list()).astype(np.float64))
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                own = np.searchsorted(ids, part.vec_id, "right") - np.searchsorted(ids, part.vec_id)
                best = lists.best(np.stack(part.components.to_list()).astype(np.float64), k + int(own.max()))
                for query_id, code, (rows, scores) in zip(part.vec_id, part.code, best):
                    rows, scores = rows[ids[rows] != query_id], scores[ids[rows] != query_id]
                    top = np.lexsort((ids[rows], -scores))[:k]
                    columns = {"query_id": query_id, "code": code, "vec_id": ids[rows[top]], "score": scores[top]}
                    found.append(pd.DataFrame(columns))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "code": [], "vec_id": [], "score": []})

    found = (
        left.groupBy("q", "v")
        .cogroup(right.groupBy("q", "v"))
        .applyInPandas(search, "query_id long, code long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "code").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
