"""Labeling jobs: ingest hits and flows, index windows, correlate, label, summarize and alert.

Each job takes ``(spark, root)`` where ``root`` is a folder of input tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that store output
write it to a new folder in the session's shared folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.functions.features import feature_columns, with_flow_features
from honeyflow.operators import behavior, correlate, enrich, labeling, reports, windows
from honeyflow.plans.common import Evidence
from honeyflow.rules import DEFAULT_RULES, Rules
from honeyflow.schemas import FEATURE_FIELDS, FLOW_COLUMNS, HITS, LABELED_COLUMNS, STATUS_EVENTS, SUMMARY
from honeyflow.session import exists, run_dir, use_utc
from honeyflow.sources.corpus import read_labeled, write_labeled
from honeyflow.sources.flow_export import read_flow_export
from honeyflow.sources.tables import Tables

MATCHED_HIT_COLUMNS = ["flow_file", "hit_ts", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
                       "tcp_flags", "packet_len", "attack_type"]


def honeypot_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the honeypot log into hits and store the hits table."""
    ev = Evidence(spark, root)
    out = out or run_dir(spark, "hits")
    ev.hits.write.mode("errorifexists").parquet(out)
    return spark.read.schema(HITS).parquet(out)


def flow_export_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the flow text exports; store valid flows and quarantine the rejected lines."""
    use_utc(spark)
    out = out or run_dir(spark, "flow_export")
    flows, quarantine = read_flow_export(Tables(spark, root).flow_export)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    flows.write.mode("errorifexists").parquet(f"{out}/flows")
    return spark.read.parquet(f"{out}/flows").select(*FLOW_COLUMNS)


def capture_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index finished captures as windows (bounds and totals from their flows) and store the manifest."""
    ev = Evidence(spark, root)
    out = out or run_dir(spark, "manifest")
    ev.manifest.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def hit_window_match(spark: SparkSession, root: str) -> DataFrame:
    """Hits assigned to their capture window (30 s slack, first window wins)."""
    return Evidence(spark, root).matched.select(*MATCHED_HIT_COLUMNS)


def window_attackers(spark: SparkSession, root: str) -> DataFrame:
    """Per window and attacking source: hits, port set, attack-type set, first and last hit."""
    return Evidence(spark, root).attackers


def port_match_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Attackers' flows split into verified and associated tiers."""
    ev = Evidence(spark, root)
    tiers = correlate.port_match_tiers(ev.flows, ev.matched)
    return tiers.select("flow_start", "protocol", "src_ip", "src_port", "dst_ip", "dst_port", "packets",
                        "bytes", "flow_file", "tier")


def decoy_destination_match(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attacker flows addressed to the honeypot's own address block."""
    ev = Evidence(spark, root, rules)
    decoy = correlate.decoy_destination_flows(ev.flows, ev.matched, rules.decoy_cidrs)
    return decoy.select("flow_start", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "flow_file")


def flow_features(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every flow with guarded rates, flag bits, port classes and duration class."""
    return with_flow_features(Tables(spark, root).flows.select(*FLOW_COLUMNS), rules.zero_duration)


def behavioral_flags(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every flow with its scan-like behavior tags."""
    return behavior.behavioral_flags(Tables(spark, root).flows.select(*FLOW_COLUMNS), rules.min_ports, rules.min_hosts)


def sweep_sources(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sources sweeping many ports or hosts within a window."""
    return behavior.sweep_sources(Tables(spark, root).flows, rules.min_ports, rules.min_hosts)


def port_sweep_timeline(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ports that each sweeping source reaches per minute (UTC), to tell fast scanners from slow ones."""
    use_utc(spark)
    return behavior.port_sweep_timeline(Tables(spark, root).flows, rules.min_ports)


def threat_intel_enrichment(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every flow with its source's intel score, country and flag."""
    t = Tables(spark, root)
    enriched = enrich.enrich_threat_intel(t.flows, t.threat_intel, rules.min_score)
    return enriched.select("flow_start", "src_ip", "src_port", "dst_ip", "dst_port", "flow_file",
                           "threat_intel_score", "country", "intel_flag")


def safe_destination_match(spark: SparkSession, root: str) -> DataFrame:
    """Every flow with the name of the most specific safe destination it goes to."""
    t = Tables(spark, root)
    matched = enrich.match_safe_destinations(t.flows, t.safe_destinations)
    return matched.select("flow_start", "src_ip", "dst_ip", "dst_port", "flow_file", "safe_name")


def labeled_flows(ev: Evidence) -> DataFrame:
    """The five-tier labeling of every flow of every finished window."""
    t = ev.tables
    return labeling.label_flows(ev.flows, ev.matched, t.threat_intel, t.safe_destinations, t.port_taxonomy, ev.rules)


def window_date(flow_file, start):
    """The date folder of a window: the day in its capture name, else the day of its flow."""
    return F.coalesce(F.to_date(windows.name_time(flow_file)), F.to_date(start)).cast("string")


def store_labeling(spark: SparkSession, labeled: DataFrame, out: str, targets: DataFrame | None = None,
                   rules: Rules | None = None) -> DataFrame:
    """Write labeled flows, the per-window summary and status events; return the stored rows.

    The summary is computed from the stored rows, so the stored dataset and
    its summary always agree and the labeling is not computed twice. With
    ``targets`` (a column ``flow_file`` of window names, one row per window)
    only those windows are summarized, marked and returned; the stores keep
    every other window as it was. With the ``rules`` that the flows were labeled
    by, their features, a third of the columns, are computed as the rows are
    written, after the shuffle by window.
    """
    stored = labeled.select(
        "*", labeling.tier_file(F.col("label")).alias("tier_file"),
        window_date(F.col("flow_file"), F.col("flow_start")).alias("date"),
    )
    features = dict(zip([name for name, _ in FEATURE_FIELDS], feature_columns(rules.zero_duration), strict=True)) if rules else {}
    write_labeled(stored.drop(*features), f"{out}/labeled", targets, features)
    rows = read_labeled(spark, f"{out}/labeled")
    if targets is not None:
        rows = rows.join(F.broadcast(targets.select("flow_file")), "flow_file", "left_semi")
    summary = reports.labeling_summary(rows)
    write_summary(summary, f"{out}/summary")
    done = targets if targets is not None else read_summary(spark, f"{out}/summary")
    events = windows.status_events(done.select(F.col("flow_file").alias("file_name")))
    events.write.mode("append").parquet(f"{out}/status")
    return rows


def write_summary(summary: DataFrame, root: str) -> None:
    """Store one summary file per window under ``flow_file=<window>/``, replacing only those windows."""
    (summary.repartition("flow_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("flow_file").parquet(root))


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(root).select(*SUMMARY.fieldNames())


def window_labeling(spark: SparkSession, root: str, out: str | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flagship job: label every flow of every finished window and store the dataset.

    Stores ``labeled/`` (a versioned dataset by date, window and tier file),
    ``summary/`` (one row per window) and ``status/`` (windows marked
    labeled), and returns the stored labeled flows.
    """
    ev = Evidence(spark, root, rules)
    out = out or run_dir(spark, "labeling")
    rows = store_labeling(spark, labeled_flows(ev), out, rules=rules)
    return rows.select(*LABELED_COLUMNS)


def stored_or_new(spark: SparkSession, root: str, rules: Rules, stored: str | None) -> tuple[DataFrame, DataFrame]:
    """Labeled flows and their per-window summary: from the output folder ``stored`` of a labeling job, else computed."""
    if stored is not None:
        use_utc(spark)
        return read_labeled(spark, f"{stored}/labeled"), read_summary(spark, f"{stored}/summary")
    labeled = labeled_flows(Evidence(spark, root, rules))
    return labeled, reports.labeling_summary(labeled)


def labeling_summary(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES, stored: str | None = None) -> DataFrame:
    """Per window: label counts, attack percentage, attackers and attack types.

    With ``stored``, the output folder of a labeling job, nothing is labeled again.
    """
    return stored_or_new(spark, root, rules, stored)[1]


def window_alerts(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES, stored: str | None = None) -> DataFrame:
    """Windows with an abnormal attack share or volume, with the reasons; ``stored`` as in ``labeling_summary``."""
    summary = stored_or_new(spark, root, rules, stored)[1]
    return reports.window_alerts(summary, rules.alert_min_pct, rules.alert_min_flows)


def three_tier_labels(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """The older three-label scheme with a per-window normal sample."""
    ev = Evidence(spark, root)
    rows = labeling.label_three_tier(ev.flows.select(*FLOW_COLUMNS), ev.matched, n, seed)
    return rows.select("flow_start", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "flow_file",
                       "label", "confidence")


def normal_sample(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded random sample of at most ``n`` non-attacker flows per window."""
    ev = Evidence(spark, root)
    rows = labeling.sample_normal(ev.flows.select(*FLOW_COLUMNS), ev.matched, n, seed)
    return rows.select("flow_start", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "packets",
                       "bytes", "flow_file")


def window_bounds_imputed(spark: SparkSession, root: str) -> DataFrame:
    """Bounds of every finished capture, imputed for captures without flows."""
    ev = Evidence(spark, root)
    return windows.impute_window_bounds(ev.finished, ev.manifest)


def pending_windows(spark: SparkSession, root: str, reprocess: bool = False) -> DataFrame:
    """Finished captures with flows that still need labeling."""
    ev = Evidence(spark, root)
    return windows.pending_windows(ev.tables.capture_files, ev.manifest, reprocess)


def relabel_windows(spark: SparkSession, ev: Evidence, out: str, reprocess: bool = False,
                    status_root: str | None = None) -> DataFrame:
    """Relabel the pending windows (all with ``reprocess``) into ``out`` and mark them labeled.

    Targets come from the capture listing overridden by any status events
    already stored under ``status_root``. Their rows are computed with all
    hits known now and replace the stored folders of those windows only.
    """
    listing = ev.tables.capture_files
    if status_root is not None:
        listing = windows.current_status(listing, spark.read.schema(STATUS_EVENTS).parquet(status_root))
    targets = windows.pending_windows(listing, ev.manifest, reprocess).select(F.col("file_name").alias("flow_file"))
    flows = ev.flows.join(targets, "flow_file", "left_semi")
    t = ev.tables
    labeled = labeling.label_flows(flows, ev.matched, t.threat_intel, t.safe_destinations, t.port_taxonomy, ev.rules)
    return store_labeling(spark, labeled, out, targets, ev.rules)


def window_relabel(spark: SparkSession, root: str, reprocess: bool = False, out: str | None = None) -> DataFrame:
    """Relabel only pending (or, with ``reprocess``, all) finished windows, replacing their rows.

    Windows that an earlier run into the same ``out`` has labeled are no longer pending.
    """
    ev = Evidence(spark, root)
    out = out or run_dir(spark, "relabel")
    status = f"{out}/status"
    rows = relabel_windows(spark, ev, out, reprocess, status if exists(spark, status) else None)
    return rows.select("flow_file", "flow_start", "src_ip", "src_port", "dst_ip", "dst_port", "protocol",
                       "packets", "bytes", "label", "attack_type", "confidence", "evidence_source",
                       "behavioral_flags")
