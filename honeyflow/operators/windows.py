"""Capture windows: which captures are finished, their bounds and totals, and their status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_CAPTURE = "nfcapd.current"
LABELED = "labeled"


def finished_captures(capture_files: DataFrame) -> DataFrame:
    """Captures that are complete: all but ``nfcapd.current`` and the newest remaining file.

    The newest file may still be partial. It is found with one global
    ``max_by`` (a tree aggregate, not a sort) and removed with an anti join.
    """
    rest = capture_files.where(F.col("file_name") != CURRENT_CAPTURE)
    newest = rest.agg(F.max_by("file_name", F.struct("modified_at", "file_name")).alias("file_name"))
    return rest.join(F.broadcast(newest), "file_name", "left_anti")


def finished_flows(flows: DataFrame, finished: DataFrame) -> DataFrame:
    """Flows whose capture is finished (semi join on the small capture listing)."""
    names = finished.select(F.col("file_name").alias("flow_file"))
    return flows.join(names, "flow_file", "left_semi")


def whole_seconds(start, end):
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def build_manifest(flows: DataFrame, finished: DataFrame) -> DataFrame:
    """One row per finished capture with flows: bounds and totals taken from its flows.

    ``start_time``/``end_time`` are the first and last ``flow_start``, so the
    window is defined by content, not by the file name. Distinct counts are
    exact. Spark aggregates partially before the shuffle, so a capture with a
    burst of flows is reduced map-side.
    """
    return (
        finished_flows(flows, finished)
        .groupBy("flow_file")
        .agg(
            F.min("flow_start").alias("start_time"),
            F.max("flow_start").alias("end_time"),
            F.count(F.lit(1)).alias("flows"),
            F.sum("bytes").alias("bytes"),
            F.sum("packets").alias("packets"),
            F.countDistinct("src_ip").alias("src_ips"),
            F.countDistinct("dst_ip").alias("dst_ips"),
        )
        .select(
            F.col("flow_file").alias("file_name"), "start_time", "end_time",
            whole_seconds(F.col("start_time"), F.col("end_time")).alias("duration_s"),
            "flows", "bytes", "packets", "src_ips", "dst_ips",
        )
    )


def name_time(file_name):
    """The UTC time stamped in a capture name ``nfcapd.YYYYMMDDhhmm``; null otherwise."""
    stamp = F.regexp_extract(file_name, r"^nfcapd\.([0-9]{12})$", 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMddHHmm"))


def impute_window_bounds(finished: DataFrame, manifest: DataFrame) -> DataFrame:
    """Bounds for every finished capture, estimating those of captures without flows.

    A capture without flows starts at the time in its name and lasts the
    median window length of the captures with flows (the mean of the two
    middle values for an even count).
    """
    median_us = manifest.agg(
        F.median(F.unix_micros("end_time") - F.unix_micros("start_time"))
    ).first()[0]
    known = manifest.select("file_name", "start_time", "end_time")
    joined = finished.select("file_name").join(known, "file_name", "left")
    start = name_time(F.col("file_name"))
    guessed_end = F.timestamp_micros((F.unix_micros(start) + F.lit(median_us)).cast("bigint"))
    imputed = F.col("start_time").isNull()
    return joined.select(
        "file_name",
        F.when(imputed, start).otherwise(F.col("start_time")).alias("start_time"),
        F.when(imputed, guessed_end).otherwise(F.col("end_time")).alias("end_time"),
        imputed.alias("imputed"),
    )


def current_status(capture_files: DataFrame, status_events: DataFrame | None = None) -> DataFrame:
    """The capture listing with each file's latest status.

    Status changes are appended as events ``(file_name, labeling_status,
    status_at)``; the newest event of a file overrides the listed status.
    """
    if status_events is None:
        return capture_files
    latest = status_events.groupBy("file_name").agg(
        F.max_by(F.struct("labeling_status", "status_at"), "status_at").alias("_latest")
    )
    joined = capture_files.join(latest, "file_name", "left")
    return joined.select(
        *[c for c in capture_files.columns if c not in ("labeling_status", "status_at")],
        F.coalesce(F.col("_latest.labeling_status"), F.col("labeling_status")).alias("labeling_status"),
        F.coalesce(F.col("_latest.status_at"), F.col("status_at")).alias("status_at"),
    ).select(*capture_files.columns)


def pending_windows(capture_files: DataFrame, manifest: DataFrame, reprocess: bool = False) -> DataFrame:
    """Finished captures with flows that still need labeling (all of them with ``reprocess``).

    Backfilled captures are included: pending is decided by status, not by age.
    """
    listed = capture_files.select("file_name", "labeling_status")
    rows = manifest.select("file_name", "flows").join(listed, "file_name", "left")
    if not reprocess:
        rows = rows.where(~F.coalesce(F.col("labeling_status") == LABELED, F.lit(False)))
    return rows.select("file_name", "labeling_status", "flows")


def status_events(file_names: DataFrame, status: str = LABELED) -> DataFrame:
    """Status events marking the given captures (column ``file_name``) with ``status`` now."""
    return file_names.select(
        "file_name", F.lit(status).alias("labeling_status"), F.current_timestamp().alias("status_at")
    )
