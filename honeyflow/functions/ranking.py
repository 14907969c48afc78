"""Exact ranks, seeded samples and per-group top-n that scale past one task.

A plain ``row_number()`` over a whole table, or over a few huge groups, sorts
everything in one task. These helpers rank inside many partitions and add
offsets computed on small per-partition summaries instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def occurrence_key(df: DataFrame, cols: list[str], seed: int, key_col: str = "_key") -> DataFrame:
    """Give each row a seeded pseudo-random 64-bit key.

    Identical rows are separate candidates: they are grouped and numbered
    1..n, and the number enters the hash. The key therefore depends only on
    the seed and the row values, never on partitioning or file order.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    exploded = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_occ"))
    return exploded.withColumn(key_col, F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_occ"))).drop("_occ")


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
                    salt_buckets: int = 32, salt: Column | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, exactly.

    First the top ``n`` of each (group, salt) slice, then the top ``n`` of the
    union of those per group, so a huge group is never sorted in one task.
    ``salt`` defaults to a hash of the order columns.
    """
    salt = salt if salt is not None else F.pmod(F.xxhash64(*order_cols), F.lit(salt_buckets))
    sliced = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    candidates = sliced.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= n)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (candidates.withColumn("_rn", F.row_number().over(final)).where(F.col("_rn") <= n)
            .drop("_rn", "_salt"))


def dense_row_ids(df: DataFrame, order_cols: list[Column], id_col: str = "id") -> DataFrame:
    """Number all rows 1..N in ``order_cols`` order without a single-task sort.

    Rows are range-partitioned and sorted, each row gets its position inside
    its partition, and a small table of per-partition counts gives each
    partition's offset. The sorted data is checkpointed so both uses see the
    same partitions. Rows tied on every order column get consecutive ids.
    """
    positioned = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    positioned = positioned.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    counts = positioned.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return (positioned.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.col("_offset") + position + 1).cast("bigint"))
            .drop("_mid", "_pid", "_offset"))


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                       rank_col: str = "_rank") -> DataFrame:
    """Rank 1..n inside each group, for few and large groups (e.g. two classes)."""
    ided = dense_row_ids(df, [F.col(c) for c in group_cols] + order_cols, "_gid")
    starts = ided.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group_cols]).agg(F.min("_gid").alias("_start"))
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    return (ided.join(F.broadcast(starts), cond)
            .select(*ided.columns, (F.col("_gid") - F.col("_start") + 1).alias(rank_col))
            .drop("_gid"))
