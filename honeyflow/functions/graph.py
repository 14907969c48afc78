"""Connected components of graphs given as link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Per node ``a`` its smallest neighbour ``m``, or itself if that is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _checksum(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def _contract(links: DataFrame) -> DataFrame:
    """One round: ``links`` (``a`` above ``b``) with every node hung on a smaller one that it can reach.

    The smallest neighbours are shuffled, never broadcast: a round's broadcast
    would be built in the driver, whose memory does not grow with the graph.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    up = both.join(_nearest(both).hint("merge"), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    up = up.distinct()
    low = _nearest(up)
    down = up.join(low.hint("merge"), "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return down.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node ``id`` to the smallest node ``label`` that it can reach.

    ``links`` holds undirected links in two columns ``a`` and ``b`` of one
    orderable type; self-links, repeats and nulls are ignored. Nodes without a
    link to another node are not in the result.

    Every round hangs each node's neighbours on its smallest neighbour, first
    upwards, then downwards, until the links form stars around the smallest
    node of each component. That takes a number of rounds that grows with the
    logarithm of the longest chain. Rounds are joins and aggregates on node
    ids, so a hub with many links is split like any skewed join key. Each round
    is checkpointed to the shared folder, and the loop ends only when a round
    changes nothing.
    """
    a, b = links.columns[:2]
    links = links.toDF("a", "b") if (a, b) != ("a", "b") else links
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _checksum(links)
    while before[0]:
        links = _contract(links).checkpoint()
        after = _checksum(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        roots.select("id", F.col("id").alias("label")))
