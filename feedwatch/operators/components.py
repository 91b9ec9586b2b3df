"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node it can reach), for every node with an edge.

    ``edges`` has two columns of one type, numbers or text; their order, repeats
    and loops don't matter. In each round every node points its neighbours to the
    smallest one it knows (alternating large and small stars), which takes about
    as many rounds as the logarithm of the longest chain. Each round is written
    to the shared work folder, so a lost executor repeats one round at most;
    nothing but a count and a checksum reaches the driver.
    """
    a, b = edges.columns
    kind = edges.schema[a].dataType
    low_high = [F.least(a, b).alias("low"), F.greatest(a, b).alias("high")]
    now, before = _written(edges.where(F.col(a) != F.col(b)).select(*low_high).distinct(), kind), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.hash("low", "high").cast("long"))).first()
        if state == before or not state[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = now.select(F.col("low").alias("u"), F.col("high").alias("v")).unionByName(
            now.select(F.col("high").alias("u"), F.col("low").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _written(both.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high")).distinct(), kind)
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        moved = large.join(least, "high").where("low > m").select(F.col("m").alias("low"), F.col("low").alias("high"))
        now = _written(moved.unionByName(least.select(F.col("m").alias("low"), "high")).distinct(), kind)


def _written(edges: DataFrame, kind: T.DataType) -> DataFrame:
    path = new_work_dir(edges.sparkSession, "component-edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(T.StructType([T.StructField("low", kind), T.StructField("high", kind)])).parquet(path)
