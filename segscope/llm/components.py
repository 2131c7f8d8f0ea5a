"""Connected components of a large undirected graph, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.session import materialize


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that isn't its component's smallest.

    ``edges`` has comparable columns ``a`` and ``b``. Rounds of large-star and
    small-star steps hang every node onto the smallest node it can reach. Each
    step is a grouped minimum and a join, so a hub's edges never meet in one
    task's memory. Every round is written to the shared folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state[0] == 0 or state == before:
            return links
        before = state
        both = links.union(links.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(least, "node").where("root <> m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        links = materialize(small.union(least).distinct(), "links")
