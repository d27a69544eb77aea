"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import saved


def _hung(neighbours: DataFrame) -> DataFrame:
    """Each (node, neighbour) with the smallest of the node and its neighbours.

    The minima are written out first. The join then reads two plain tables,
    which lets Spark split a node with very many links.
    """
    least = neighbours.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("least"))
    return neighbours.join(saved(least, "component-minima"), "node")


def _links(ends: DataFrame) -> DataFrame:
    return ends.toDF("a", "b").where("a != b").distinct()


def _relink(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, and then its smaller ones, on the smallest of them."""
    both = links.toDF("node", "neighbour").union(links.select("b", "a"))
    larger = saved(_links(_hung(both).where("neighbour > node").select("least", "neighbour")), "component-links")
    smaller = _hung(larger.select(F.col("b").alias("node"), F.col("a").alias("neighbour")))
    return _links(smaller.select("least", "neighbour").union(smaller.select("least", "node")))


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other that hangs on none."""
    ends = links.select(F.col("b").alias("node"), F.lit(1).alias("hung")).union(links.select("a", F.lit(None)).distinct())
    roles = ends.groupBy("node").agg(F.count("hung").alias("hung"), F.count("*").alias("roles"))
    return roles.where("hung > 1 or (hung = 1 and roles > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component), the component being its smallest node.

    ``links`` has two columns of one ordered type. Links are rehung until each
    node hangs directly on the smallest node of its component, which takes a
    number of passes that grows with the logarithm of the longest chain. Every
    pass is written to the shared folder. NULL ends link nothing.
    """
    left, right = links.columns
    edges = saved(
        links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(),
        "component-links",
    )
    while not _settled(edges):
        edges = saved(_relink(edges), "component-links")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct()
    )


def smallest_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``rows``: the smallest id among all rows of the same component.

    ``rows`` has an ``id`` and a ``node``; ``labels`` gives the component of
    every linked node. Rows without a node keep their own id.
    """
    grouped = rows.join(labels, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    smallest = saved(
        grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id")), "component-ids"
    )
    found = grouped.join(smallest, "group", "left").drop("group")
    return found.withColumn("component_id", F.coalesce("component_id", "id"))
