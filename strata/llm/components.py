"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import run_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For every ``u``, its neighbours ``v`` linked to the smallest of them and
    ``u``; the smallest comes from an aggregate, so a hub adds one row a task."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(smallest, "u")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every
    node that occurs in ``links`` (columns ``u`` and ``v``, any order).

    Links are rewired to ever smaller nodes, in turn from larger neighbours and
    from smaller ones, until each component is a star around its smallest node.
    """
    spark = links.sparkSession
    edges, before = links.select("u", "v").filter("u != v"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _to_smallest(large.filter("u > v"))
        small = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(near.select("u", F.col("m").alias("v")))
        path = run_dir(spark, "components")
        small.filter("u != v").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
