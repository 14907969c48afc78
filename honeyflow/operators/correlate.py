"""Correlate honeypot hits with capture windows and with flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.ip import in_any_prefix

US = 1_000_000


def _window_buckets(windows: DataFrame, slack_s: int, bucket_s: int) -> DataFrame:
    """Each window's time bucket ids over ``[start - slack, end + slack]``."""
    lo = F.unix_micros("start_time") - F.lit(slack_s * US)
    hi = F.unix_micros("end_time") + F.lit(slack_s * US)
    width = F.lit(bucket_s * US)
    return windows.select(
        F.col("file_name").alias("flow_file"), "start_time", "end_time",
        lo.alias("_lo"), hi.alias("_hi"),
        F.explode(F.sequence(F.floor(lo / width), F.floor(hi / width))).alias("_bucket"),
    )


def window_of_time(times: DataFrame, windows: DataFrame, slack_s: int = 30, bucket_s: int = 300,
                   match: str = "first", time_col: str = "hit_ts") -> DataFrame:
    """Map each distinct time in ``times`` to its window(s).

    The interval condition ``start - slack <= t <= end + slack`` becomes an
    equi-join on a time bucket plus a range filter, so no nested-loop join is
    planned. With ``match="first"`` a time goes to the first window in
    ``(start_time, end_time, file_name)`` order only.
    """
    buckets = _window_buckets(windows, slack_s, bucket_s)
    t = F.unix_micros(time_col)
    distinct_times = times.select(time_col).where(F.col(time_col).isNotNull()).distinct()
    keyed = distinct_times.withColumn("_bucket", F.floor(t / F.lit(bucket_s * US)))
    cand = keyed.join(buckets, "_bucket").where((t >= F.col("_lo")) & (t <= F.col("_hi")))
    if match == "all":
        return cand.select(time_col, "flow_file").distinct()
    order = F.struct("start_time", "end_time", "flow_file")
    return cand.groupBy(time_col).agg(F.min_by("flow_file", order).alias("flow_file"))


def match_hits_to_windows(hits: DataFrame, windows: DataFrame, slack_s: int = 30,
                          bucket_s: int = 300, match: str = "first") -> DataFrame:
    """Hits with the ``flow_file`` of the window they fall in; hits in no window are dropped.

    Which window a hit gets depends on its time only, so the match is solved
    once per distinct time stamp (a small table) and joined back to the hits:
    repeated hits keep their multiplicity and never multiply.
    """
    mapping = window_of_time(hits, windows, slack_s, bucket_s, match)
    return hits.join(mapping, "hit_ts")


def window_attackers(matched_hits: DataFrame) -> DataFrame:
    """Per window and attacking source: hit count, sorted port and attack-type sets, first and last hit.

    The sets are bounded (at most 65,536 ports).
    """
    return matched_hits.groupBy("flow_file", "src_ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sort_array(F.collect_set("dst_port")).alias("ports"),
        F.sort_array(F.collect_set("attack_type")).alias("types"),
        F.min("hit_ts").alias("first_hit"),
        F.max("hit_ts").alias("last_hit"),
    )


def attacker_pairs(matched_hits: DataFrame) -> DataFrame:
    """Distinct (flow_file, src_ip) of matched hits."""
    return matched_hits.select("flow_file", "src_ip").distinct()


def attacked_ports(matched_hits: DataFrame) -> DataFrame:
    """Per (flow_file, src_ip) of matched hits the ports that were hit, as ``hit_ports`` for ``port_was_hit``.

    Ports lie in slots by their remainder, about 64 in each, so one lookup is
    short even for a source that tried them all.
    """
    sets = matched_hits.groupBy("flow_file", "src_ip").agg(F.collect_set("dst_port").alias("ports"))  # at most 65,536
    slots = F.greatest(F.ceil(F.size("ports") / 64), F.lit(1)).cast("int")
    dealt = F.transform(F.sequence(F.lit(0), slots - 1), lambda i: F.filter("ports", lambda port: port % slots == i))
    return sets.select("flow_file", "src_ip", dealt.alias("hit_ports"))


def port_was_hit(port: Column) -> Column:
    """Whether ``port`` is one of the row's ``hit_ports``; false if it has none."""
    return F.coalesce(F.array_contains(F.get("hit_ports", port % F.size("hit_ports")), port), F.lit(False))


def attacker_flows(flows: DataFrame, attackers: DataFrame) -> DataFrame:
    """Flows of a source in a window where it is an attacker (semi join; no port filter)."""
    return flows.join(attackers.select("flow_file", "src_ip"), ["flow_file", "src_ip"], "left_semi")


def non_attacker_flows(flows: DataFrame, attackers: DataFrame) -> DataFrame:
    """Flows of sources that are not attackers in that same window (anti join)."""
    return flows.join(attackers.select("flow_file", "src_ip"), ["flow_file", "src_ip"], "left_anti")


def port_match_tiers(flows: DataFrame, matched_hits: DataFrame) -> DataFrame:
    """Attackers' flows with ``tier``: ``verified`` when the attacker hit that port in the window.

    One join with one row per window and attacker, so repeated hits never
    multiply flows. Protocol and destination address play no part.
    """
    joined = flows.join(attacked_ports(matched_hits), ["flow_file", "src_ip"])
    tier = F.when(port_was_hit(F.col("dst_port")), F.lit("verified")).otherwise(F.lit("associated"))
    return joined.select(*flows.columns, tier.alias("tier"))


def decoy_destination_flows(flows: DataFrame, matched_hits: DataFrame,
                            decoy_cidrs: tuple[str, ...] = ("192.0.2.0/30",)) -> DataFrame:
    """Attacker flows addressed to the honeypot's own blocks (the alternative Tier 1 rule)."""
    decoy = flows.where(in_any_prefix(F.col("dst_ip"), decoy_cidrs))
    return attacker_flows(decoy, attacker_pairs(matched_hits))
