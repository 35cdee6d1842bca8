"""Connected components of a link table, without collecting links or members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b), both of one orderable type, to (node, root); root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its smallest neighbour
    first to its larger and then to its smaller neighbours (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The number of rounds grows with the
    logarithm of the graph's size, and each round stores its links, so a lost executor
    costs one round at most. Rows with a null or with a = b link nothing.
    """
    links = materialize(_oriented(links), "component_links")
    state = None
    while True:
        links = materialize(_to_smaller(_to_larger(links)), "component_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    passed = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
