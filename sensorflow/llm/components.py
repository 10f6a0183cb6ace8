"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node, or the node itself, to the smallest node next to it.

    ``links`` has (a, b) with a > b.  The smallest neighbour is an aggregate, so no neighbourhood is
    gathered in one place.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).select(F.col("a").alias("u"), "m")
    large = both.join(smallest, F.col("a") == F.col("u")).filter(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
    small = large.join(lowest, F.col("a") == F.col("u"))
    return (small.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
            .unionByName(lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links (a, b) between long ids.

    Nodes that are their own component, without links or as its smallest, are left out.  Every round is
    written to the shared folder and reread, so the plan stays short and lost executors cost no repeat.
    """
    spark, before = links.sparkSession, None
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        path = new_run_dir(spark, "links")
        ordered.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.countDistinct("a")).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, ordered = state, _toward_smallest(links)
