"""Port-to-attack classification (ATT&CK class of a destination port)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.joins import bounded_broadcast

# The class of a port the taxonomy does not list: a generic scan.
GENERIC_SCAN = {
    "attack_category": "reconnaissance",
    "mitre_technique": "T1046",
    "mitre_tactic": "discovery",
}

# The class of benign flows.
BENIGN_CLASS = {
    "attack_type": "normal",
    "attack_category": "benign",
    "mitre_technique": None,
    "mitre_tactic": None,
}

CLASS_COLUMNS = ("attack_type", "attack_category", "mitre_technique", "mitre_tactic")


def generic_scan_name(port: Column) -> Column:
    return F.concat(F.lit("Port-"), port.cast("string"), F.lit("-Scan"))


def classify_attack(df: DataFrame, taxonomy: DataFrame, port_col: str = "dst_port",
                    columns: tuple[str, ...] = CLASS_COLUMNS) -> DataFrame:
    """Add the attack class of ``port_col``: the taxonomy entry, else ``Port-N-Scan``.

    The taxonomy (one row per port) is broadcast after a size check, so the
    lookup is a map-side hash join with no shuffle of ``df``.
    """
    tax = taxonomy.select(
        F.col("dst_port").alias("_tax_port"),
        *[F.col(c).alias(f"_tax_{c}") for c in columns],
    )
    joined = df.join(bounded_broadcast(tax), F.col(port_col) == F.col("_tax_port"), "left")
    fills = {"attack_type": generic_scan_name(F.col(port_col)), **{k: F.lit(v) for k, v in GENERIC_SCAN.items()}}
    out = joined
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(f"_tax_{c}"), fills[c]))
    return out.drop("_tax_port", *[f"_tax_{c}" for c in columns])
