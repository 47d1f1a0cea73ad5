"""Connected components of a link table, by alternating stars.

Every round is a few aggregates and joins over the links, so no node's
neighbours are ever gathered in one place, and the number of rounds grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.plans.workspace import Workspace


def _stars(pairs: DataFrame) -> DataFrame:
    """Link every ``v`` of the pairs (u, v) to the least neighbour of its ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    return pairs.join(least, "u").select("u", "v", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b: BIGINT) with the least node they reach.

    Returns (node, component), one row per node that has a link to another
    one.  Links with a null end and links of a node to itself say nothing and
    are ignored; repeated links are harmless.
    """
    work = Workspace(links.sparkSession)
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    links = work.write(links, "component_links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _stars(large)
        links = small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")) \
            .unionByName(small.select("u", F.col("least").alias("v"))).distinct()
        links = work.write(links, "component_links")
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
