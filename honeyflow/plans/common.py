"""The evidence chain shared by the labeling jobs: hits, windows and matched hits."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from honeyflow.operators.correlate import match_hits_to_windows, window_attackers
from honeyflow.operators.windows import build_manifest, finished_captures, finished_flows
from honeyflow.rules import DEFAULT_RULES, Rules
from honeyflow.session import use_utc
from honeyflow.sources.honeypot import parse_honeypot_log
from honeyflow.sources.tables import Tables


class Evidence:
    """Lazily built DataFrames of one data folder. Nothing runs until an action.

    ``hits`` are all parsed honeypot hits, ``finished`` the complete captures,
    ``manifest`` their bounds and totals from the flows, ``flows`` the flows of
    finished captures and ``matched`` the hits assigned to a window.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        use_utc(spark)
        self.spark = spark
        self.rules = rules
        self.tables = Tables(spark, root)

    @cached_property
    def hits(self) -> DataFrame:
        return parse_honeypot_log(self.tables.honeypot_log, self.tables.port_taxonomy, self.rules.log_year)

    @cached_property
    def finished(self) -> DataFrame:
        return finished_captures(self.tables.capture_files)

    @cached_property
    def manifest(self) -> DataFrame:
        return build_manifest(self.tables.flows, self.finished)

    @cached_property
    def flows(self) -> DataFrame:
        return finished_flows(self.tables.flows, self.finished)

    @cached_property
    def matched(self) -> DataFrame:
        r = self.rules
        return match_hits_to_windows(self.hits, self.manifest, r.slack_s, r.bucket_s, r.match)

    @cached_property
    def attackers(self) -> DataFrame:
        return window_attackers(self.matched)
