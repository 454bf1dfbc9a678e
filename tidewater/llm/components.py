"""Stored intermediate tables and connected components of a graph kept as a table of links."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.

    It does so once the JVM has collected the plans that refer to them, which a lightly used
    JVM may not do for half an hour. This also keeps the driver's heap from growing with the number
    of jobs.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that no later failure repeats its work."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    release(table.sparkSession)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links (``a``, ``b``); the root is the component's least node.

    Each pass hangs the larger neighbours of every node below its least neighbour, and then
    the smaller ones, until each component is a star around its least node. The number of
    passes grows with the logarithm of the component's size, and links never outnumber
    those given. An empty table gives an empty result.
    """
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = state
