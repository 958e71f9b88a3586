"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of at least one link; the component is its
    smallest node. Links with a null end are ignored.

    Each round hangs every node's larger neighbours on its smallest one, then every
    node and its smaller neighbours on the smallest of those. Distances shrink by a
    constant factor a round, so long chains take few rounds. A node with very many
    links is reduced by partial minimums, and its links are spread by the join.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _pairs(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to")).where(F.col(left).isNotNull() & F.col(right).isNotNull()))
    edges = edges.checkpoint()
    seen = _digest(edges)
    while seen[0]:
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = both.join(lowest, "node").where("to > node")
        stars = _pairs(larger.select(F.col("to").alias("node"), F.least("low", "node").alias("to")))
        lowest = stars.groupBy("node").agg(F.min("to").alias("low"))
        below = stars.join(lowest, "node")
        edges = _pairs(below.select(F.col("to").alias("node"), F.col("low").alias("to")).union(lowest)).checkpoint()
        if (now := _digest(edges)) == seen:
            break
        seen = now
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.where("node <> to").distinct()


def _digest(edges: DataFrame) -> tuple:
    """A number of links and a sum of their hashes: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
