"""Compare the members of groups of any size in bounded pieces of work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_groups(members: DataFrame, key: str, node: str, tile: int, least: int = 2) -> DataFrame:
    """Deal out the members of every ``key`` with ``least`` or more so that any two of them meet once.

    Groups of up to ``tile`` members stay whole. Larger ones are cut into tiles
    by a hash of ``node``, and each pair of tiles becomes a piece of its own, so
    no task sees more than about two tiles of one group. Adds ``piece`` (which
    replaces ``key``), ``side`` (the tile of the member) and ``mixed`` (whether
    the piece holds two tiles, of which only members of different sides are to
    be compared). Rows are partitioned and sorted by ``piece``.
    """
    shared = members.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
    rest = [c for c in members.columns if c != key]
    sized = members.join(shared, key).withColumn("_tiles", F.ceil(F.col("_n") / tile).cast("int"))
    spread = sized.select(*rest, key, F.pmod(F.xxhash64(node), F.col("_tiles")).cast("int").alias("side"),
                          F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_other"))
    piece = F.xxhash64(key, F.least("side", "_other"), F.greatest("side", "_other"))
    return (spread.select(*rest, piece.alias("piece"), "side", (F.col("side") != F.col("_other")).alias("_two"))
            .withColumnRenamed("_two", "mixed").repartition("piece").sortWithinPartitions("piece"))
