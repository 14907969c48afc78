"""Thresholds and switches of the labeling rules, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    """Parameters of hit matching, behavior tags, intel flags and alerts.

    The defaults are the documented ones; every value is a parameter because the
    published descriptions of the labeling job disagree on several of them.
    """

    # Year of the yearless syslog time stamps of the honeypot log.
    log_year: int = 2025
    # Clock slack, in seconds, on both ends of a capture window when matching hits.
    slack_s: int = 30
    # How long before its capture was opened a flow may have started, in seconds.
    flow_age_s: int = 1800
    # "first": a hit belongs to the first window in (start, end, file) order; "all": to every one.
    match: str = "first"
    # Width of the time buckets that turn the interval join into an equi-join.
    bucket_s: int = 300
    # Behavioral sweep thresholds, inclusive.
    min_ports: int = 10
    min_hosts: int = 10
    # Threat-intel score at or above which a source is flagged.
    min_score: int = 50
    # Zero-duration rates: "zero" gives 0, "floor" divides by 0.001 s.
    zero_duration: str = "zero"
    # Alert thresholds, inclusive.
    alert_min_pct: float = 10.0
    alert_min_flows: int = 100_000
    # Address blocks of the honeypot itself, for the decoy-destination rule.
    decoy_cidrs: tuple[str, ...] = field(default=("192.0.2.0/30",))


DEFAULT_RULES = Rules()
