"""Check a labeled corpus against the rules by which it was labeled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.features import feature_columns
from honeyflow.functions.joins import bounded_broadcast
from honeyflow.operators.labeling import (ASSOCIATED, BENIGN_ASSUMED, BENIGN_LABELS, BENIGN_VERIFIED, LABELS, UNVERIFIED, VERIFIED,
                                          tier_file)
from honeyflow.schemas import FEATURE_FIELDS

# The confidences that the labeling gives each label.
CONFIDENCES = {
    VERIFIED: ("honeypot-verified",),
    ASSOCIATED: ("attacker-associated",),
    UNVERIFIED: ("threat-intel-flagged", "behavioral-anomaly"),
    BENIGN_VERIFIED: ("destination-verified",),
    BENIGN_ASSUMED: ("no-threat-indicators",),
}
RULES = ("label", "file", "evidence", "source", "flags", "category", "rate")
TOLERANCE = 1e-6  # of a rate, relative to the right value


def _off(stored: Column, right: Column) -> Column:
    wrong = F.isnan(stored) | (F.abs(stored) == float("inf")) | (F.abs(stored - right) > F.abs(right) * TOLERANCE)
    return F.coalesce(wrong, stored.isNotNull() | right.isNotNull())


def broken_rules(corpus: DataFrame) -> DataFrame:
    """Every row of ``corpus`` with ``broken``: the names of the labeling rules that it violates, in the order of ``RULES``.

    ``label``: the label is none of the five. Only for the others, ``file``: the
    row is in another file than its date, window and label ask for;
    ``evidence``: its confidence doesn't belong to its label; ``source``: it is
    benign, though its source is a verified attacker in that window. ``flags``,
    ``category`` and ``rate``: features that differ from those computed anew.

    The only join is with the verified attackers of each window.
    """
    right = dict(zip([name for name, _ in FEATURE_FIELDS], feature_columns(), strict=True))

    def differs(*names: str) -> Column:
        return reduce(Column.__or__, [~F.col(name).eqNullSafe(right[name]) for name in names])

    label = F.col("label")
    five = F.coalesce(label.isin(*LABELS), F.lit(False))
    file = F.concat("date", F.lit("/"), "flow_file", F.lit("_"), tier_file(label), F.lit(".csv"))
    fits = reduce(Column.__or__, [(label == name) & F.col("confidence").isin(*allowed) for name, allowed in CONFIDENCES.items()])
    attackers = corpus.where(label == VERIFIED).select("flow_file", "src_ip").distinct().withColumn("_attacker", F.lit(True))
    tests = {
        "label": ~five,
        "file": five & ~F.col("source_file").eqNullSafe(file),
        "evidence": five & ~F.coalesce(fits, F.lit(False)),
        "source": label.isin(*BENIGN_LABELS) & F.col("_attacker"),
        "flags": differs(*[name for name, _ in FEATURE_FIELDS if name.startswith("flag_")]),
        "category": differs("src_port_category", "dst_port_category", "flow_duration_class"),
        "rate": reduce(Column.__or__, [_off(F.col(name), right[name]) for name in ("bytes_per_sec", "packets_per_sec", "bytes_per_packet")]),
    }
    broken = F.array_compact(F.array(*[F.when(tests[name], F.lit(name)) for name in RULES]))
    return corpus.join(bounded_broadcast(attackers), ["flow_file", "src_ip"], "left").select(*corpus.columns, broken.alias("broken"))


def count_violations(audited: DataFrame) -> DataFrame:
    """Per file and rule with a violation: ``violations`` and all ``file_rows``."""
    counts = audited.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("file_rows"), *[F.count_if(F.array_contains("broken", name)).alias(name) for name in RULES])
    return (counts.unpivot(["source_file", "file_rows"], list(RULES), "rule", "violations").where("violations > 0")
            .select("source_file", "rule", "violations", "file_rows"))
