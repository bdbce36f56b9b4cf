"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adoptlens.llm.staging import discard, staged_at


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has two ``long`` columns, the ends of undirected links; loops,
    repeated links and either direction are fine, and links with a NULL end are
    ignored.  Returns ``node, component`` for every node that has a link to
    another one, nothing for an empty table.

    Alternates the large-star and small-star contractions of Kiveris et al.
    (2014).  Every step is a grouped minimum (partly aggregated before its
    shuffle) and a join, so a node with very many links is never gathered in
    one task.  Each round is written to the shared work folder and the one
    before it removed.
    """
    left, right = (F.col(name) for name in edges.columns)
    links = edges.where(left != right).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
    current, path = staged_at(links.distinct(), "components")
    state = _checksum(current)
    while True:
        following, next_path = staged_at(_small_star(_large_star(current)), "components")
        discard(current, path)
        current, path, before = following, next_path, state
        state = _checksum(current)
        if state == before:
            return current


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")),
                    F.sum(F.xxhash64("component", "node") % 1_000_003)).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest one."""
    both = links.unionByName(links.select(F.col("component").alias("node"),
                                          F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
    return (both.where("component > node").join(lowest, "node")
            .select(F.col("component").alias("node"),
                    F.least("node", "lowest").alias("component")))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = (links.join(lowest, "node").where("component > lowest")
             .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
    return lowest.withColumnRenamed("lowest", "component").unionByName(moved).distinct()
