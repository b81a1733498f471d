"""Connected components of a graph held in tables."""

from pyspark.sql import DataFrame, functions as F

from stellenspark.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is its smallest node.

    Each round hangs the larger neighbours of every node, then its smaller ones, under the smallest
    of them, until every link leads straight to the smallest node. Only minima are computed per
    node, so a node with very many links needs no task of its own. Rounds are written to tables,
    which keeps the plan short and survives lost executors. Links to null are left out.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    links = links.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    state, step = None, 0
    while True:
        links.distinct().write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                links.select("low", "low").distinct()
            )
        state, step = now, step + 1
        both = links.unionAll(links.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.where("other > node").join(smallest, "node").select(F.col("root").alias("low"), F.col("other").alias("high"))
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(roots, "high").where("low != root").select("root", "low")
        links = smaller.unionAll(roots.select("root", "high")).toDF("low", "high")
