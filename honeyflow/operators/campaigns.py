"""Group attackers with similar port sets into campaigns (Jaccard links, connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeyflow.functions.graph import connected_components
from honeyflow.functions.joins import bounded_broadcast


def _token_ranks(sets: DataFrame) -> DataFrame:
    """Global token order for prefix filtering: rarest port first (ties by port).

    One row per distinct port, so at most 65,536 rows.
    """
    freq = sets.select(F.explode("ports").alias("port")).groupBy("port").agg(F.count(F.lit(1)).alias("_f"))
    return freq.select("port", F.row_number().over(Window.orderBy("_f", "port")).alias("_r"))


def similar_pairs(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of set ids whose port sets have Jaccard similarity >= ``min_jaccard``.

    Candidates come from prefix filtering: with ports in a global rarest-first
    order, two sets with similarity >= t share a port among the first
    ``|A| - ceil(t |A|) + 1`` ports of each. Only prefix ports are joined, and
    only pairs whose sizes allow the threshold; every candidate is then
    verified exactly. Frequent ports rarely sit in a prefix, and a shared port
    near the end of both sets cannot start a match (positional filter), so the
    join does not keep all pairs of a popular port.
    """
    ranks = bounded_broadcast(_token_ranks(sets), 70_000)
    size = F.size("ports")
    prefix_len = size - F.ceil(size * F.lit(min_jaccard) - F.lit(1e-9)) + 1
    tokens = sets.select("id", size.alias("n"), prefix_len.alias("p"), F.posexplode("ports").alias("_i", "port"))
    ranked = tokens.join(ranks, "port")
    in_prefix = Window.partitionBy("id").orderBy("_r")
    prefix = ranked.withColumn("_pos", F.row_number().over(in_prefix)).where(F.col("_pos") <= F.col("p"))
    a = prefix.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("_pos").alias("pa"), "port")
    b = prefix.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("_pos").alias("pb"), "port")
    # Positional filter: if this port is the pair's first shared one, at most
    # 1 + min(ports left after it in each set) can be shared, and a Jaccard of t
    # needs t / (1 + t) * (|A| + |B|) shared ports. The first shared port always
    # passes for a true match, so no similar pair is lost.
    needed = F.lit(min_jaccard / (1 + min_jaccard)) * (F.col("na") + F.col("nb")).cast("double")
    room = F.lit(1) + F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb"))
    cand = a.join(b, "port").where(
        (F.col("a") < F.col("b"))
        & (F.col("nb") >= F.col("na") * F.lit(min_jaccard))
        & (F.col("na") >= F.col("nb") * F.lit(min_jaccard))
        & (room.cast("double") >= needed - F.lit(1e-9))
    ).select("a", "b").distinct()
    left = sets.select(F.col("id").alias("a"), F.col("ports").alias("pa"))
    right = sets.select(F.col("id").alias("b"), F.col("ports").alias("pb"))
    inter = F.size(F.array_intersect("pa", "pb"))
    union = F.size(F.array_union("pa", "pb"))
    return (cand.join(left, "a").join(right, "b")
            .where(inter.cast("double") >= F.lit(min_jaccard) * union.cast("double"))
            .select("a", "b"))


def campaign_clusters(attackers: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """Each attacker ``(src_ip, ports)`` with its campaign (smallest member address) and size.

    Attackers with identical port sets are merged first (they are trivially
    linked), so only distinct sets take part in the similarity join.
    """
    groups = attackers.groupBy("ports").agg(F.min("src_ip").alias("id"))
    members = attackers.join(groups, "ports").select("src_ip", "id")
    edges = similar_pairs(groups.select("id", "ports"), min_jaccard)
    linked = connected_components(edges)
    labeled = members.join(linked, "id", "left").withColumn("label", F.coalesce("label", "id"))
    sizes = labeled.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labeled.join(sizes, "label").select("src_ip", F.col("label").alias("campaign"), "size")
