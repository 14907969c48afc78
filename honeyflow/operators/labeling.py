"""The five-tier labeling of flows, and the older three-label scheme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.features import feature_columns
from honeyflow.functions.ranking import occurrence_key, top_n_per_group
from honeyflow.operators.behavior import flag_array, single_packet_tcp, syn_only
from honeyflow.operators.correlate import attacked_ports, attacker_pairs, non_attacker_flows, port_match_tiers, port_was_hit
from honeyflow.operators.enrich import intel_by_ip, intel_flag, match_safe_destinations
from honeyflow.operators.taxonomy import BENIGN_CLASS, CLASS_COLUMNS, classify_attack
from honeyflow.rules import DEFAULT_RULES, Rules
from honeyflow.schemas import FLOW_COLUMNS, LABELED_COLUMNS

VERIFIED, ASSOCIATED, UNVERIFIED = "Attack_Verified", "Attack_Associated", "Unverified"
BENIGN_VERIFIED, BENIGN_ASSUMED = "Benign_Verified", "Benign_Assumed"
LABELS = (VERIFIED, ASSOCIATED, UNVERIFIED, BENIGN_VERIFIED, BENIGN_ASSUMED)
ATTACK_LABELS = (VERIFIED, ASSOCIATED)
BENIGN_LABELS = (BENIGN_VERIFIED, BENIGN_ASSUMED)



def source_profile(flows: DataFrame, matched_hits: DataFrame, intel: DataFrame, rules: Rules) -> DataFrame:
    """One row per (flow_file, src_ip) that carries evidence: attacker, sweeper or intel entry.

    Sweep counts come from one aggregate over the flows, intel is reduced to
    one row per address and joined to these distinct pairs (not to flows),
    and attackers are a small distinct table. Pairs without any evidence are
    dropped, so the table joined back to the flows stays small.
    """
    pairs = flows.groupBy("flow_file", "src_ip").agg(
        F.countDistinct("dst_port").alias("n_ports"),
        F.countDistinct("dst_ip").alias("n_hosts"),
    )
    reduced = intel_by_ip(intel).withColumnRenamed("ip", "src_ip")
    attackers = attacked_ports(matched_hits)
    profile = pairs.join(reduced, "src_ip", "left").join(attackers, ["flow_file", "src_ip"], "left")
    evidence = (
        F.col("hit_ports").isNotNull()
        | (F.col("n_ports") >= rules.min_ports)
        | (F.col("n_hosts") >= rules.min_hosts)
        | F.col("threat_intel_score").isNotNull()
        | F.col("country").isNotNull()
    )
    return profile.where(evidence)


def label_expr(port_hit: Column, attacker: Column, flagged: Column, has_tags: Column, safe: Column) -> Column:
    """First matching rule wins, in evidence order."""
    return (
        F.when(port_hit, F.lit(VERIFIED))
        .when(attacker, F.lit(ASSOCIATED))
        .when(flagged | has_tags, F.lit(UNVERIFIED))
        .when(safe, F.lit(BENIGN_VERIFIED))
        .otherwise(F.lit(BENIGN_ASSUMED))
    )


def label_flows(flows: DataFrame, matched_hits: DataFrame, intel: DataFrame, safe: DataFrame,
                taxonomy: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label every flow: one 34-column row per input row (repeats kept).

    Plan: flows are joined once, to the per-(window, source) evidence profile,
    which holds the ports that the source hit. It is small next to the flows, so
    adaptive execution broadcasts it; otherwise flows are shuffled once, and
    skewed keys are split. Taxonomy is a checked broadcast and the safe list an
    inline expression. Features, tags and the label are projections in the same
    codegen stage.
    """
    profile = source_profile(flows, matched_hits, intel, rules)
    joined = match_safe_destinations(flows.join(profile, ["flow_file", "src_ip"], "left"), safe)

    port_hit = port_was_hit(F.col("dst_port"))
    attacker = F.col("hit_ports").isNotNull()
    flagged = intel_flag(F.col("threat_intel_score"), rules.min_score)
    tags = flag_array(
        single_packet_tcp(F.col("protocol"), F.col("packets")), syn_only(F.col("tcp_flags")),
        F.coalesce(F.col("n_ports"), F.lit(0)), F.coalesce(F.col("n_hosts"), F.lit(0)),
        rules.min_ports, rules.min_hosts,
    )
    label = label_expr(port_hit, attacker, flagged, F.size(tags) > 0, F.col("safe_name").isNotNull())
    labeled = joined.select(
        *FLOW_COLUMNS, *feature_columns(rules.zero_duration),
        label.alias("label"),
        F.when(port_hit, F.array().cast("array<string>")).otherwise(tags).alias("behavioral_flags"),
        flagged.alias("_flagged"), "safe_name", "threat_intel_score", "country",
    )
    labeled = classify_attack(labeled, taxonomy)
    benign = F.col("label").isin(*BENIGN_LABELS)
    lab = F.col("label")
    confidence = (
        F.when(lab == VERIFIED, F.lit("honeypot-verified"))
        .when(lab == ASSOCIATED, F.lit("attacker-associated"))
        .when((lab == UNVERIFIED) & F.col("_flagged"), F.lit("threat-intel-flagged"))
        .when(lab == UNVERIFIED, F.lit("behavioral-anomaly"))
        .when(lab == BENIGN_VERIFIED, F.lit("destination-verified"))
        .otherwise(F.lit("no-threat-indicators"))
    )
    evidence = (
        F.when(lab == VERIFIED, F.lit("honeypot:port-match"))
        .when(lab == ASSOCIATED, F.lit("honeypot:port-mismatch"))
        .when((lab == UNVERIFIED) & F.col("_flagged"), F.lit("threat-intel"))
        .when(lab == UNVERIFIED, F.lit("behavior"))
        .when(lab == BENIGN_VERIFIED, F.concat(F.lit("safe-dest:"), F.col("safe_name")))
    )
    classed = {c: F.when(benign, F.lit(BENIGN_CLASS[c])).otherwise(F.col(c)) for c in CLASS_COLUMNS}
    out = labeled.withColumns({
        **{c: e.cast("string") for c, e in classed.items()},
        "confidence": confidence,
        "evidence_source": evidence,
    })
    return out.select(*LABELED_COLUMNS)


def tier_file(label: Column) -> Column:
    """The tier file of a label: attacks, suspicious or normal."""
    return (F.when(label == VERIFIED, F.lit("attacks"))
            .when(label.isin(ASSOCIATED, UNVERIFIED), F.lit("suspicious"))
            .when(label.isin(*BENIGN_LABELS), F.lit("normal")))


def sample_normal(flows: DataFrame, matched_hits: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, m)`` random non-attacker flows per window, without replacement.

    Attackers of the window are excluded first, so the count is exact.
    Repeated rows are separate candidates. The choice depends only on the seed
    and the row values (not on partitioning), and the per-window top-n is
    taken in two phases so a burst window is never sorted in one task.
    """
    normal = non_attacker_flows(flows, attacker_pairs(matched_hits))
    keyed = occurrence_key(normal, normal.columns, seed)
    return top_n_per_group(keyed, ["flow_file"], [F.col("_key")], n).drop("_key")


def label_three_tier(flows: DataFrame, matched_hits: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """The older scheme: every verified flow as ``attack``, every associated one as
    ``suspicious``, plus a per-window random sample of normal flows."""
    tiers = port_match_tiers(flows, matched_hits)
    attacks = tiers.select(
        *flows.columns,
        F.when(F.col("tier") == "verified", F.lit("attack")).otherwise(F.lit("suspicious")).alias("label"),
        F.when(F.col("tier") == "verified", F.lit("honeypot-verified"))
        .otherwise(F.lit("attacker-associated")).alias("confidence"),
    )
    normal = sample_normal(flows, matched_hits, n, seed).select(
        *flows.columns, F.lit("normal").alias("label"), F.lit("normal-sampled").alias("confidence")
    )
    return attacks.unionByName(normal)
