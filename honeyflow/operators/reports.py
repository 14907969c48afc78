"""Summaries, alerts and forensic reports over hits, flows and labeled flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeyflow.operators.enrich import intel_by_ip
from honeyflow.operators.labeling import ASSOCIATED, ATTACK_LABELS, BENIGN_LABELS, UNVERIFIED, VERIFIED


# What ``country_breakdown`` returns, stated in SQL over the labeled corpus table.
COUNTRY_BREAKDOWN_SQL = """
SELECT NULLIF(UPPER(TRIM(country)), '') AS country,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE label = 'Attack_Verified') AS verified,
       COUNT(*) FILTER (WHERE label IN ('Attack_Verified', 'Attack_Associated')) AS attack,
       COUNT(*) FILTER (WHERE label IN ('Benign_Verified', 'Benign_Assumed')) AS benign
FROM labeled_flows
GROUP BY 1
"""


def pct(part: Column, whole: Column, digits: int = 3) -> Column:
    """``100 * part / whole`` rounded half up, computed in decimal so the rounding is exact."""
    ratio = F.try_divide(part.cast("decimal(38,6)") * F.lit(100), whole.cast("decimal(38,6)"))
    return F.round(ratio, digits).cast("double")


def labeling_summary(labeled: DataFrame) -> DataFrame:
    """Per window: totals per label, attack percentage, distinct attackers and attack types.

    Attack types are sorted as strings (``Port-100-Scan`` before ``Port-11-Scan``).
    """
    lab = F.col("label")
    is_attack = lab.isin(*ATTACK_LABELS)
    return labeled.groupBy("flow_file").agg(
        F.count(F.lit(1)).alias("total_flows"),
        F.count_if(lab == VERIFIED).alias("verified_flows"),
        F.count_if(lab == ASSOCIATED).alias("associated_flows"),
        F.count_if(lab == UNVERIFIED).alias("unverified_flows"),
        F.count_if(lab.isin(*BENIGN_LABELS)).alias("benign_flows"),
        F.countDistinct(F.when(is_attack, F.col("src_ip"))).alias("attackers"),
        F.array_join(F.sort_array(F.collect_set(F.when(is_attack, F.col("attack_type")))), ", ").alias("attack_types"),
    ).select(
        "flow_file", "total_flows", "verified_flows", "associated_flows", "unverified_flows",
        "benign_flows",
        pct(F.col("verified_flows") + F.col("associated_flows"), F.col("total_flows")).alias("attack_pct"),
        "attackers", "attack_types",
    )


def window_alerts(summary: DataFrame, min_pct: float = 10.0, min_flows: int = 100_000) -> DataFrame:
    """Windows with a high attack percentage or a massive attack volume, with each reason that fired."""
    attack_flows = F.col("verified_flows") + F.col("associated_flows")
    high = F.col("attack_pct") >= F.lit(min_pct)
    massive = attack_flows >= F.lit(min_flows)
    reasons = F.concat_ws(
        " | ",
        F.when(high, F.concat(F.lit("High Attack Percentage: "), F.format_number(F.col("attack_pct"), 3), F.lit("%"))),
        F.when(massive, F.concat(F.lit("Massive Attack Volume: "), F.format_number(attack_flows, 0), F.lit(" flows"))),
    )
    return summary.where(high | massive).select(
        "flow_file", "total_flows", attack_flows.cast("bigint").alias("attack_flows"), "attack_pct",
        reasons.alias("reasons"),
    )


def attacker_forensics(hits: DataFrame) -> DataFrame:
    """Per source: hits, first and last seen, span, distinct ports, hits per port and the busiest port.

    Two aggregates: per (source, port), then per source, so a scanner with
    tens of thousands of ports is reduced before its final row is built.
    """
    per_port = hits.groupBy("src_ip", "dst_port").agg(
        F.count(F.lit(1)).alias("_n"), F.min("hit_ts").alias("_first"), F.max("hit_ts").alias("_last")
    )
    per_src = per_port.groupBy("src_ip").agg(
        F.sum("_n").alias("hits"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.count("dst_port").alias("distinct_ports"),
        F.max("_n").alias("max_hits_per_port"),
    )
    span = F.floor((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(1_000_000))
    return per_src.select(
        "src_ip", F.col("hits").cast("bigint").alias("hits"), "first_seen", "last_seen",
        span.cast("bigint").alias("duration_s"), "distinct_ports",
        F.try_divide(F.col("hits").cast("double"), F.col("distinct_ports").cast("double")).alias("hits_per_port"),
        F.col("max_hits_per_port").cast("bigint").alias("max_hits_per_port"),
    )


def sequential_port_runs(hits: DataFrame, min_len: int = 10) -> DataFrame:
    """Runs of consecutive destination ports per source (gaps and islands).

    Distinct (source, port) rows get ``port - dense_rank``; equal values form
    one run. The window is per source over its distinct ports only (at most
    65,536 rows), so a hot scanner stays bounded.
    """
    per_port = hits.where(F.col("dst_port").isNotNull()).groupBy("src_ip", "dst_port").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("src_ip").orderBy("dst_port")
    islands = per_port.withColumn("_island", F.col("dst_port") - F.row_number().over(w))
    runs = islands.groupBy("src_ip", "_island").agg(
        F.min("dst_port").alias("first_port"), F.max("dst_port").alias("last_port"),
        F.sum("_n").alias("hits"),
    )
    ports = F.col("last_port") - F.col("first_port") + 1
    return runs.where(ports >= min_len).select(
        "src_ip", "first_port", "last_port", ports.cast("int").alias("ports"),
        F.col("hits").cast("bigint").alias("hits"),
    )


def source_sequences(flows: DataFrame) -> DataFrame:
    """Per (window, source): destination ports in time order, with transitions and distinct ports.

    Rows are sorted inside one aggregate (``sort_array`` of structs), so no
    global sort is needed. A window/source pair is bounded by the capture's
    length.
    """
    seq = flows.groupBy("flow_file", "src_ip").agg(
        F.sort_array(F.collect_list(F.struct("flow_start", "dst_port", "dst_ip"))).alias("_seq"),
        F.min("flow_start").alias("first_seen"),
        F.max("flow_start").alias("last_seen"),
    )
    ports = F.transform(F.col("_seq"), lambda s: s["dst_port"])
    with_ports = seq.withColumn("ports", ports)
    changes = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size("ports") - 1, F.lit(1))),
        F.lit(0).cast("bigint"),
        lambda acc, i: acc + F.when(
            (F.size("ports") > 1) & ~F.element_at("ports", i).eqNullSafe(F.element_at("ports", i + 1)), 1
        ).otherwise(0),
    )
    return with_ports.select(
        "flow_file", "src_ip", "ports", F.size("ports").cast("bigint").alias("n_flows"),
        changes.alias("transitions"),
        F.size(F.array_distinct("ports")).cast("bigint").alias("distinct_ports"),
        "first_seen", "last_seen",
    )


def hit_coverage(matched_hits: DataFrame, unmatched_hits: DataFrame, flows: DataFrame,
                 manifest: DataFrame) -> DataFrame:
    """Per window: matched hits, hit sources, sources seen in flows, verified (source, port) pairs.

    Plus one row with a null window for hits that matched no window. All
    joins run on distinct key tables.
    """
    per_window = matched_hits.groupBy("flow_file").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("src_ip").alias("hit_sources")
    )
    sources = matched_hits.select("flow_file", "src_ip").distinct()
    seen = sources.join(flows.select("flow_file", "src_ip").distinct(), ["flow_file", "src_ip"], "left_semi")
    seen_n = seen.groupBy("flow_file").agg(F.count(F.lit(1)).alias("sources_in_flows"))
    pairs = matched_hits.select("flow_file", "src_ip", "dst_port").distinct()
    flow_pairs = flows.select("flow_file", "src_ip", "dst_port").distinct()
    verified = pairs.join(flow_pairs, ["flow_file", "src_ip", "dst_port"], "left_semi")
    verified_n = verified.groupBy("flow_file").agg(F.count(F.lit(1)).alias("verified_pairs"))
    windows = manifest.select(F.col("file_name").alias("flow_file"))
    rows = (
        windows.join(per_window, "flow_file", "left").join(seen_n, "flow_file", "left")
        .join(verified_n, "flow_file", "left")
    )
    zero = F.lit(0).cast("bigint")
    covered = rows.select(
        "flow_file", *[F.coalesce(F.col(c), zero).alias(c)
                       for c in ("hits", "hit_sources", "sources_in_flows", "verified_pairs")]
    )
    missed = unmatched_hits.agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("src_ip").alias("hit_sources")
    ).select(F.lit(None).cast("string").alias("flow_file"), "hits", "hit_sources",
             zero.alias("sources_in_flows"), zero.alias("verified_pairs"))
    return covered.unionByName(missed)


def slack_hits(matched_hits: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per window: matched hits and those that fall outside its flows' time span.

    Such hits matched only thanks to the clock slack; their share and the
    largest lead and lag show whether the slack is too tight or too loose.
    The manifest has one row per window, so the join side stays small.
    """
    bounds = manifest.select(F.col("file_name").alias("flow_file"), "start_time", "end_time")
    rows = matched_hits.select("flow_file", "hit_ts").join(bounds, "flow_file")
    early = F.col("hit_ts") < F.col("start_time")
    late = F.col("hit_ts") > F.col("end_time")
    lead = (F.unix_micros("start_time") - F.unix_micros("hit_ts")) / F.lit(1e6)
    lag = (F.unix_micros("hit_ts") - F.unix_micros("end_time")) / F.lit(1e6)
    agg = rows.groupBy("flow_file").agg(
        F.count(F.lit(1)).alias("matched_hits"),
        F.count_if(early).alias("early_hits"),
        F.count_if(late).alias("late_hits"),
        F.max(F.when(early, lead)).alias("max_lead_s"),
        F.max(F.when(late, lag)).alias("max_lag_s"),
    )
    return agg.select(
        "flow_file", "matched_hits", "early_hits", "late_hits",
        pct(F.col("early_hits") + F.col("late_hits"), F.col("matched_hits")).alias("slack_pct"),
        "max_lead_s", "max_lag_s",
    )


def recurring_attackers(attackers: DataFrame, min_windows: int = 2) -> DataFrame:
    """Sources that are attackers in at least ``min_windows`` windows, with span and port union."""
    agg = attackers.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("flow_file").alias("first_window"),
        F.max("flow_file").alias("last_window"),
        F.sum("hits").alias("hits"),
    ).where(F.col("windows") >= min_windows)
    # Distinct ports first, so that no row gathers more than there are ports.
    ports = (attackers.select("src_ip", F.explode("ports").alias("port")).distinct()
             .groupBy("src_ip").agg(F.array_sort(F.collect_list("port")).alias("ports")))
    return agg.join(ports, "src_ip", "left").withColumn("ports", F.coalesce("ports", F.array().cast(ports.schema["ports"].dataType))).select(
        "src_ip", "windows", "first_window", "last_window", F.col("hits").cast("bigint").alias("hits"), "ports"
    )


def intel_coverage(attackers: DataFrame, intel: DataFrame, min_score: int = 50) -> DataFrame:
    """Per window: attackers, how many the intel feed knows, and how many it would flag."""
    reduced = intel_by_ip(intel).select(F.col("ip").alias("src_ip"), "threat_intel_score", F.lit(True).alias("_known"))
    pairs = attackers.select("flow_file", "src_ip").distinct().join(reduced, "src_ip", "left")
    agg = pairs.groupBy("flow_file").agg(
        F.count(F.lit(1)).alias("attackers"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("known"),
        F.count_if(F.coalesce(F.col("threat_intel_score") >= min_score, F.lit(False))).alias("flagged"),
    )
    return agg.select("flow_file", "attackers", "known", "flagged",
                      pct(F.col("known"), F.col("attackers")).alias("known_pct"))


def dataset_profile(hits: DataFrame, labeled: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: hits, attackers, labeled flows, malicious share, per-window ranges, distinct classes."""
    h = hits.agg(F.count(F.lit(1)).alias("total_hits"), F.countDistinct("src_ip").alias("hit_sources"))
    is_attack = F.col("label").isin(*ATTACK_LABELS)
    lab = labeled.agg(
        F.count(F.lit(1)).alias("labeled_flows"),
        F.count_if(is_attack).alias("_malicious"),
        F.countDistinct(F.when(is_attack, F.col("attack_type"))).alias("attack_types"),
        F.countDistinct(F.when(is_attack, F.col("mitre_technique"))).alias("techniques"),
    )
    s = summary.agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("total_flows").alias("min_window_flows"), F.max("total_flows").alias("max_window_flows"),
        F.min("verified_flows").alias("min_verified"), F.max("verified_flows").alias("max_verified"),
        F.min("attackers").alias("min_attackers"), F.max("attackers").alias("max_attackers"),
    )
    # Three global aggregates of exactly one row each, put side by side on a constant key.
    key = F.lit(1).alias("_one")
    one = h.select("*", key).join(lab.select("*", key), "_one").join(s.select("*", key), "_one")
    return one.select(
        "total_hits", "hit_sources", "labeled_flows", "windows",
        pct(F.col("_malicious"), F.col("labeled_flows")).alias("malicious_pct"),
        "min_window_flows", "max_window_flows", "min_verified", "max_verified",
        "min_attackers", "max_attackers", "attack_types", "techniques",
    )


def country_breakdown(labeled: DataFrame) -> DataFrame:
    """Per normalized country: all rows, verified, attack and benign rows."""
    country = F.nullif(F.upper(F.trim(F.col("country"))), F.lit(""))
    lab = F.col("label")
    return labeled.groupBy(country.alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab == VERIFIED).alias("verified"),
        F.count_if(lab.isin(*ATTACK_LABELS)).alias("attack"),
        F.count_if(lab.isin(*BENIGN_LABELS)).alias("benign"),
    )


def approx_window_cardinality(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per window: exact rows and HyperLogLog++ distinct sources, destinations and (dst, port) pairs.

    With ``rsd=0.01`` the relative standard error is 1%, so a 5% error is a
    five-sigma event. The sketches merge map-side; nothing is sorted.
    """
    return flows.groupBy("flow_file").agg(
        F.count(F.lit(1)).alias("flows"),
        F.approx_count_distinct("src_ip", rsd).alias("src_ips"),
        F.approx_count_distinct("dst_ip", rsd).alias("dst_ips"),
        F.approx_count_distinct(F.struct("dst_ip", "dst_port"), rsd).alias("dst_pairs"),
    )


def approx_flow_quantiles(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per protocol: rows and approximate 50/90/99th percentiles of bytes and duration.

    ``percentile_approx`` returns actual values with rank error at most
    ``1/accuracy`` of the row count (here 0.01%), from mergeable sketches.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = flows.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("flows"),
        F.percentile_approx("bytes", qs, accuracy).alias("_b"),
        F.percentile_approx("duration_s", qs, accuracy).alias("_d"),
    )
    return agg.select(
        "protocol", "flows",
        *[F.col("_b")[i].cast("bigint").alias(f"bytes_p{p}") for i, p in enumerate((50, 90, 99))],
        *[F.col("_d")[i].alias(f"duration_p{p}") for i, p in enumerate((50, 90, 99))],
    )
