"""Forensic and profiling reports over hits, windows and flows, as ``(spark, root)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from honeyflow.operators import campaigns, investigate, reports
from honeyflow.plans.common import Evidence
from honeyflow.plans.labeling import stored_or_new
from honeyflow.rules import DEFAULT_RULES, Rules
from honeyflow.sources.tables import Tables


def attacker_forensics(spark: SparkSession, root: str) -> DataFrame:
    """Per honeypot source: volume, first and last seen, span, ports and hits per port."""
    return reports.attacker_forensics(Evidence(spark, root).hits)


def sequential_port_runs(spark: SparkSession, root: str, min_len: int = 10) -> DataFrame:
    """Runs of at least ``min_len`` consecutive ports probed by one source."""
    return reports.sequential_port_runs(Evidence(spark, root).hits, min_len)


def source_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered destination-port sequences per window and source."""
    return reports.source_sequences(Evidence(spark, root).flows)


def hit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per window: matched hits, their sources, and how many of those appear in its flows."""
    ev = Evidence(spark, root)
    unmatched = ev.hits.join(ev.matched.select("hit_ts").distinct(), "hit_ts", "left_anti")
    return reports.hit_coverage(ev.matched, unmatched, ev.flows, ev.manifest)


def slack_hit_report(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per window: hits that match only because of the clock slack, to tune that setting."""
    ev = Evidence(spark, root, rules)
    return reports.slack_hits(ev.matched, ev.manifest)


def recurring_attackers(spark: SparkSession, root: str, min_windows: int = 2) -> DataFrame:
    """Attackers seen in at least ``min_windows`` windows."""
    return reports.recurring_attackers(Evidence(spark, root).attackers, min_windows)


def intel_coverage(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per window: attackers known to, and flagged by, the intel feed."""
    ev = Evidence(spark, root, rules)
    return reports.intel_coverage(ev.attackers, ev.tables.threat_intel, rules.min_score)


def dataset_profile(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES, stored: str | None = None) -> DataFrame:
    """One-row profile of the labeled dataset, read from ``stored`` if that names a labeling job's output folder."""
    labeled, summary = stored_or_new(spark, root, rules, stored)
    return reports.dataset_profile(Evidence(spark, root, rules).hits, labeled, summary)


def country_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Origin countries of verified attacks against benign traffic in the released corpus."""
    return reports.country_breakdown(Tables(spark, root).labeled_flows)


def approx_window_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sources, destinations and destination pairs per window."""
    return reports.approx_window_cardinality(Tables(spark, root).flows)


def approx_flow_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate size and duration quantiles per protocol."""
    return reports.approx_flow_quantiles(Tables(spark, root).flows)


def campaign_clusters(spark: SparkSession, root: str, min_windows: int = 2, min_jaccard: float = 0.5) -> DataFrame:
    """Recurring attackers grouped into campaigns by similar port sets."""
    ev = Evidence(spark, root)
    recurring = reports.recurring_attackers(ev.attackers, min_windows)
    return campaigns.campaign_clusters(recurring.select("src_ip", "ports"), min_jaccard)


def attacker_reach(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each honeypot attacker did to the rest of the network, before and after it hit the honeypot."""
    ev = Evidence(spark, root, rules)
    return investigate.attacker_reach(ev.hits, ev.flows, rules.decoy_cidrs)


def benign_contamination(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES, stored: str | None = None) -> DataFrame:
    """Sources labeled benign in a window although they attacked the honeypot at another time."""
    ev = Evidence(spark, root, rules)
    return investigate.benign_contamination(stored_or_new(spark, root, rules, stored)[0], ev.hits, ev.manifest)


def labeling_rule_comparison(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES, min_score: int = 26,
                             stored: str | None = None) -> DataFrame:
    """Labels that would change if attacks were verified by destination and intel flagged from ``min_score`` on."""
    if min_score > rules.min_score:
        raise ValueError(f"min_score can be at most {rules.min_score}, the score of the present rules")
    return investigate.compare_rules(stored_or_new(spark, root, rules, stored)[0], rules.decoy_cidrs, min_score)


def attack_sessions(spark: SparkSession, root: str, gap_min: int = 30) -> DataFrame:
    """Each attacker's honeypot hits in sessions, with what it did to the rest of the network meanwhile."""
    ev = Evidence(spark, root)
    return investigate.attack_sessions(ev.hits, ev.flows, gap_min)


def attacked_hosts(spark: SparkSession, root: str, internal_cidrs: tuple[str, ...] = ("10.0.0.0/8",), rules: Rules = DEFAULT_RULES,
                   stored: str | None = None) -> DataFrame:
    """Internal hosts under attack, by how many attackers, and on which ports that are in use."""
    return investigate.attacked_hosts(stored_or_new(spark, root, rules, stored)[0], internal_cidrs)
