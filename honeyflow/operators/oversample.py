"""Minority oversampling (SMOTE) for training rows.

Each synthetic row lies on the segment between a minority row and one of its
nearest minority neighbours: ``x + u * (neighbour - x)`` with ``u`` uniform in
[0, 1). Neighbours are the true ones among all distinct feature vectors, by
standardized and log-scaled features, so a frequent vector is searched for once
and never pairs with itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.neighbours import nearest
from honeyflow.operators.models import NUMERIC_FEATURES

# Features that are counts or 0/1 flags: synthetic values are rounded back to integers.
INTEGER_FEATURES = ("packets", "bytes", "flag_syn", "flag_ack", "flag_fin", "flag_rst", "flag_psh", "flag_urg")


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < float("inf"), x)  # NaN counts as above infinity


def _scaled(minor: DataFrame, features: list[str]) -> Column:
    """The point by which rows are compared; a missing or infinite value counts as the mean."""
    logs = {c: F.log1p(F.abs(_finite(F.col(c).cast("double")))) for c in features}
    stats = minor.agg(*[F.mean(x).alias(f"m_{c}") for c, x in logs.items()], *[F.stddev_pop(x).alias(f"s_{c}") for c, x in logs.items()]).first()
    return F.array(*[F.coalesce((x - (stats[f"m_{c}"] or 0.0)) / (stats[f"s_{c}"] or 1.0), F.lit(0.0)) for c, x in logs.items()])


def smote(train: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES, target_col: str = "target",
          ratio: float = 1.0, seed: int = 42, neighbours: int = 5) -> DataFrame:
    """Training rows plus synthetic minority rows, with a ``synthetic`` flag.

    The minority class is the target value with the fewest rows. About
    ``ratio * majority - minority`` synthetic rows are added (each minority
    row yields the whole part of the needed multiple, plus one more with the
    fractional probability). Columns other than the features are copied from
    the row being interpolated, and so is a feature that is missing or infinite
    on either end. Only call this on training rows: test rows must stay real.
    """
    counts = {r[0]: r[1] for r in train.groupBy(target_col).count().collect() if r[0] is not None}
    rows = train.withColumn("synthetic", F.lit(False))
    if len(counts) < 2:
        return rows
    minority = min(counts, key=counts.get)
    n_min, n_max = counts[minority], max(counts.values())
    need = max(0, int(round(ratio * n_max)) - n_min)
    if need == 0:
        return rows
    whole, frac = math.floor(need / n_min), need / n_min - math.floor(need / n_min)
    feats = list(features)
    minor = train.where(F.col(target_col) == F.lit(minority))
    minor = minor.withColumn("_own", F.array(*[F.col(c).cast("double") for c in feats])).withColumn("_id", F.xxhash64("_own"))
    vectors = minor.withColumn("_point", _scaled(minor, feats)).groupBy(F.col("_id").alias("id")).agg(
        F.first("_own").alias("_other"), F.first("_point").alias("point")).checkpoint()
    near = nearest(vectors, vectors.withColumn("copies", F.lit(1)), neighbours + 1)
    partners = near.select(F.col("id").alias("_id"), F.slice(F.filter(F.transform("neighbours", lambda x: x.ref), lambda ref: ref != F.col("id")), 1, neighbours).alias("_partners"))

    copies = (F.lit(whole) + F.when(F.rand(seed) < F.lit(frac), 1).otherwise(0)).cast("int")
    drawn = (minor.withColumn("_nr", F.explode(F.array_repeat(F.lit(0), copies))).withColumns({"_u": F.rand(seed + 1), "_draw": F.rand(seed + 2)})
             .join(partners, "_id", "left").withColumn("_partner", F.get("_partners", F.floor(F.col("_draw") * F.size("_partners")).cast("int")))
             .join(vectors.select(F.col("id").alias("_partner"), "_other"), "_partner", "left"))

    def between(i: int, name: str) -> Column:
        own, other = F.col("_own")[i], F.get("_other", F.lit(i))
        value = F.coalesce(_finite(own) + F.col("_u") * (_finite(other) - _finite(own)), own)
        return (F.round(value) if name in INTEGER_FEATURES else value).cast(train.schema[name].dataType).alias(name)
    synthetic = drawn.select(*[between(feats.index(c), c) if c in feats else F.col(c) for c in train.columns], F.lit(True).alias("synthetic"))
    return rows.unionByName(synthetic)
