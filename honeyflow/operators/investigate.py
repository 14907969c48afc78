"""Reports that follow honeypot attackers through the rest of the traffic, and try out other labeling rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeyflow.functions.ip import in_any_prefix
from honeyflow.operators.labeling import ASSOCIATED, ATTACK_LABELS, BENIGN_LABELS, UNVERIFIED, VERIFIED


def attacker_reach(hits: DataFrame, flows: DataFrame, decoy_cidrs: tuple[str, ...]) -> DataFrame:
    """Per source of ``hits``: its hits, and its ``flows`` to everything but the honeypot's own blocks.

    ``other_ports`` are ports that it never tried on the honeypot; early and
    late flows start before its first and after its last hit. Flows meet one
    row per source, so repeated hits never multiply them.
    """
    sources = hits.groupBy("src_ip").agg(F.count(F.lit(1)).alias("hits"), F.min("hit_ts").alias("first_hit"), F.max("hit_ts").alias("last_hit"))
    outside = flows.where(~F.coalesce(in_any_prefix(F.col("dst_ip"), decoy_cidrs), F.lit(False)))
    reached = outside.join(sources, "src_ip").groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("flows"), F.countDistinct("flow_file").alias("windows"), F.countDistinct("dst_ip").alias("hosts"),
        F.count_if(F.col("flow_start") < F.col("first_hit")).alias("early_flows"),
        F.count_if(F.col("flow_start") > F.col("last_hit")).alias("late_flows"), F.min("flow_start").alias("first_flow"))
    ports = (outside.select("src_ip", "dst_port").distinct().join(hits.select("src_ip", "dst_port").distinct(), ["src_ip", "dst_port"], "left_anti")
             .groupBy("src_ip").agg(F.count(F.lit(1)).alias("other_ports")))
    counts = ["flows", "windows", "hosts", "other_ports", "early_flows", "late_flows"]
    return (sources.join(reached, "src_ip", "left").join(ports, "src_ip", "left").fillna(0, counts)
            .select("src_ip", "hits", "first_hit", "last_hit", *counts, "first_flow"))


def benign_contamination(labeled: DataFrame, hits: DataFrame, manifest: DataFrame) -> DataFrame:
    """Sources with benign flows in a window that hit the honeypot at another time, and how near that was.

    ``gap_s`` is the time between the window's span and the nearest hit. Hits
    and windows of a source are put in one order of time, so the neighbours of
    each window are found without pairing it with every hit.
    """
    sources = hits.groupBy("src_ip").agg(F.count(F.lit(1)).alias("hits"))
    spans = manifest.select(F.col("file_name").alias("flow_file"), "start_time", "end_time")
    pairs = (labeled.where(F.col("label").isin(*BENIGN_LABELS)).groupBy("flow_file", "src_ip").agg(F.count(F.lit(1)).alias("benign_flows"))
             .join(sources, "src_ip").join(spans, "flow_file"))
    times = hits.select("src_ip", "hit_ts", F.col("hit_ts").alias("start_time")).distinct()
    line = pairs.unionByName(times, allowMissingColumns=True)
    is_hit = F.col("hit_ts").isNotNull()  # a hit at a window's start counts as after it
    earlier = Window.partitionBy("src_ip").orderBy("start_time", is_hit).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("src_ip").orderBy(F.desc("start_time"), is_hit.desc()).rowsBetween(Window.unboundedPreceding, 0)
    near = line.withColumns({"_before": F.max("hit_ts").over(earlier), "_after": F.min("hit_ts").over(later)}).where(~is_hit)

    def micros(a: str, b: str):
        return F.unix_micros(a) - F.unix_micros(b)

    before, after = micros("start_time", "_before"), F.greatest(micros("_after", "end_time"), F.lit(0))
    use_before = F.col("_after").isNull() | F.coalesce(before <= after, F.lit(False))
    return near.select("flow_file", "src_ip", "benign_flows", "hits", (F.when(use_before, before).otherwise(after) / F.lit(1e6)).alias("gap_s"),
                       F.when(use_before, F.col("_before")).otherwise(F.col("_after")).alias("nearest_hit"))


def compare_rules(labeled: DataFrame, decoy_cidrs: tuple[str, ...], min_score: int) -> DataFrame:
    """Per window, how many flows keep or change their label under other rules.

    An attacker's flow becomes verified by going to the honeypot's own blocks,
    whatever its port, and sources count as flagged from ``min_score`` on. That
    may not be above the score that ``labeled`` was made with, as unverified
    flows keep their label. The new labels follow from the old rows, so nothing
    is labeled twice.
    """
    old = F.col("label")
    decoy = F.coalesce(in_any_prefix(F.col("dst_ip"), decoy_cidrs), F.lit(False))
    new = (F.when(old.isin(*ATTACK_LABELS), F.when(decoy, F.lit(VERIFIED)).otherwise(F.lit(ASSOCIATED)))
           .when(F.col("threat_intel_score") >= min_score, F.lit(UNVERIFIED)).otherwise(old))
    return labeled.groupBy("flow_file", old.alias("old_label"), new.alias("new_label")).agg(F.count(F.lit(1)).alias("flows"))


def attack_sessions(hits: DataFrame, flows: DataFrame, gap_min: int = 30) -> DataFrame:
    """Each source's hits in sessions without a pause of more than ``gap_min`` minutes, with its ``flows`` meanwhile.

    Hits are first counted in slots as long as the longest pause. All hits of a
    slot belong to one session, and a session leaves no slot out, so sessions
    are chains of a source's few slots, and each flow meets at most one slot.
    """
    gap = gap_min * 60_000_000

    def slot(ts: str):
        return F.floor(F.unix_micros(ts) / F.lit(gap)).alias("slot")

    slots = hits.groupBy("src_ip", slot("hit_ts")).agg(
        F.min("hit_ts").alias("first"), F.max("hit_ts").alias("last"), F.count(F.lit(1)).alias("hits"),
        F.collect_set("dst_port").alias("ports"), F.collect_set("attack_type").alias("types"))
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    chained = slots.withColumn("new", F.when(pause <= gap, 0).otherwise(1)).withColumn("nr", F.sum("new").over(in_order))
    session = Window.partitionBy("src_ip", "nr")
    chained = chained.withColumns({"session_start": F.min("first").over(session), "session_end": F.max("last").over(session)})
    key = ["src_ip", "session_start"]
    sessions = chained.groupBy(*key, "session_end").agg(
        F.sum("hits").alias("hits"), F.size(F.array_distinct(F.flatten(F.collect_list("ports")))).cast("long").alias("ports"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("attack_types"))
    meanwhile = (flows.select("src_ip", "dst_ip", "flow_start", slot("flow_start")).join(chained.select(*key, "session_end", "slot"), ["src_ip", "slot"])
                 .where(F.col("flow_start").between(F.col("session_start"), F.col("session_end")))
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("flows"), F.countDistinct("dst_ip").alias("hosts")))
    return (sessions.join(meanwhile, key, "left").fillna(0, ["flows", "hosts"])
            .select("src_ip", "session_start", "session_end", "hits", "ports", "attack_types", "flows", "hosts"))


def attacked_hosts(labeled: DataFrame, internal_cidrs: tuple[str, ...]) -> DataFrame:
    """Per internal host with attack flows: how many, from whom, and on which ports that benign traffic uses too."""
    inside = labeled.where(in_any_prefix(F.col("dst_ip"), internal_cidrs))
    attacks = inside.where(F.col("label").isin(*ATTACK_LABELS)).groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("attack_flows"), F.count_if(F.col("label") == VERIFIED).alias("verified_flows"),
        F.countDistinct("src_ip").alias("attackers"), F.countDistinct("flow_file").alias("windows"), F.countDistinct("dst_port").alias("ports"),
        F.min("flow_start").alias("first_seen"), F.max("flow_start").alias("last_seen"))
    used = (inside.groupBy("dst_ip", "dst_port").agg(F.bool_or(F.col("label").isin(*ATTACK_LABELS)).alias("attacked"),
                                                     F.bool_or(F.col("label").isin(*BENIGN_LABELS)).alias("benign"))
            .where("attacked and benign").groupBy("dst_ip").agg(F.count("dst_port").alias("used_ports")))
    return (attacks.join(used, "dst_ip", "left").fillna(0, ["used_ports"])
            .select("dst_ip", "attack_flows", "verified_flows", "attackers", "windows", "ports", "used_ports", "first_seen", "last_seen"))
