"""Connected components of a graph given as a table of links.

The links stay distributed. Every round links each node to the smallest node
that it knows of and its neighbours to that node too, so paths halve and a
component becomes a star around its smallest node after a number of rounds
that grows with the logarithm of its longest path. Rounds end as soon as only
stars are left. Each is checkpointed in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from punctuality.session import cut_lineage


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each link (a, b), a > b, by links to the smallest neighbour.

    With ``both_ways`` a node also counts its larger neighbours, and these are
    linked to its smallest one; otherwise its smaller neighbours are. Links may
    then repeat, but there are never more than links and nodes before.
    """
    around = links.select("a", "b")
    if both_ways:
        around = around.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = around.join(least, "a")
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a != b")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is the larger end of one link or the smaller end of
    any number, but not both. Links are distinct, with a > b."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("larger"), F.lit(0).alias("smaller")) \
        .union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("larger").alias("larger"), F.max("smaller").alias("smaller")) \
        .where("larger + smaller > 1").isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node of the component. Direction, repeated
    links and links of a node to itself do not matter; links with a null end
    are ignored. Nodes without links are absent.
    """
    pairs = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"),
                          F.col(b).alias("y"))
             .where("x != y").select("a", "b").distinct())
    pairs = cut_lineage(pairs)
    while not _are_stars(pairs):
        pairs = cut_lineage(_towards_smallest(_towards_smallest(pairs, True), False).distinct())
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
