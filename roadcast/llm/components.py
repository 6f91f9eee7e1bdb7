"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of linked nodes.

    ``links`` has two columns of node ids; nulls and links of a node to itself
    are ignored.  Alternates two steps until only stars are left: every larger
    neighbour of a node, then every smaller one, is linked to the smallest node
    that the node sees.  Each step keeps the number of links or lowers it, so a
    node with millions of neighbours never has them gathered in one place.
    """
    work_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = (links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    while True:
        # every link moves to the smallest node that its lower end sees
        smallest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("target"))
        edges = edges.join(smallest, "low", "left").select("high", F.coalesce("target", "low").alias("low"))
        # every node and its smaller neighbours move to the smallest of these
        joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("target")), "high")
        edges = (joined.select("high", F.col("target").alias("low"))
                 .union(joined.where("low != target").select(F.col("low").alias("high"), F.col("target").alias("low")))
                 .distinct().checkpoint())
        inner = edges.select(F.col("low").alias("high")).join(edges, "high", "left_semi")
        torn = edges.groupBy("high").count().where("count > 1").select("high")
        if inner.union(torn).isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", F.col("low").alias("component")).distinct())
