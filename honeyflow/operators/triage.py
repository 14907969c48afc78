"""Compare unverified flows with proven ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.features import FLAG_LETTERS
from honeyflow.functions.joins import bounded_broadcast
from honeyflow.functions.neighbours import nearest
from honeyflow.operators.labeling import BENIGN_VERIFIED, UNVERIFIED, VERIFIED

VOLUMES = ("duration_s", "packets", "bytes")


def shape() -> Column:
    """What two flows are compared by: the logarithms of their volumes, and their flags."""
    volumes = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in VOLUMES]
    return F.array(*volumes, *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name, _ in FLAG_LETTERS])


def _mean_distance(k: int) -> Column:
    """Mean distance of the ``k`` nearest rows, where copies are rows of their own."""
    rows = F.slice(F.flatten(F.transform("neighbours", lambda x: F.array_repeat(x.distance, F.least(x.copies, F.lit(k)).cast("int")))), 1, k)
    return F.aggregate(rows, F.lit(0.0), lambda total, x: total + x) / F.size(rows)


def triage_unverified(corpus: DataFrame, k: int = 5) -> DataFrame:
    """Every unverified row of ``corpus`` with its mean distance to the ``k`` nearest verified attacks and benign flows.

    ``looks_like`` names the closer kind, or is ``unclear`` if they are equally
    far or one is missing. Flows of equal shape are compared once, as scans
    consist of few shapes.
    """
    shaped = corpus.withColumn("point", shape()).withColumn("id", F.xxhash64("point"))
    rows = shaped.where(F.col("label") == UNVERIFIED)
    found = rows.groupBy("id").agg(F.first("point").alias("point")).checkpoint()
    queries = found
    for label, name in ((VERIFIED, "attack_distance"), (BENIGN_VERIFIED, "benign_distance")):
        proven = shaped.where(F.col("label") == label).groupBy("id").agg(F.first("point").alias("point"), F.count(F.lit(1)).alias("copies"))
        found = found.join(nearest(queries, proven, k).select("id", _mean_distance(k).alias(name)), "id", "left")
    attack, benign = F.col("attack_distance"), F.col("benign_distance")
    looks_like = F.when(attack < benign, "attack").when(benign < attack, "benign").otherwise("unclear")
    return rows.join(bounded_broadcast(found.drop("point").checkpoint()), "id").select(*corpus.columns, "attack_distance", "benign_distance", looks_like.alias("looks_like"))
