"""Hit-to-window matching, port-match tiers, the five-tier labels and normal sampling,
each checked against a plain Python version on small tables built here."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from honeyflow.operators.correlate import match_hits_to_windows, port_match_tiers, window_of_time
from honeyflow.operators.labeling import label_flows, sample_normal
from honeyflow.sources.tables import read_table

T0 = datetime(2025, 6, 2, 0, 0, 0)


def _windows(spark):
    # Touching windows of 340-380 s, plus a duplicate-start window to exercise the tie order.
    rows, start = [], T0
    for i, length in enumerate([360, 340, 380, 355]):
        end = start + timedelta(seconds=length)
        rows.append((f"nfcapd.w{i}", start, end))
        start = end
    rows.append(("nfcapd.w1b", rows[1][1], rows[1][2]))
    return rows, spark.createDataFrame(rows, "file_name string, start_time timestamp, end_time timestamp")


def test_window_of_time_matches_brute_force(spark):
    windows, wdf = _windows(spark)
    rng = random.Random(7)
    times = [T0 + timedelta(seconds=rng.uniform(-60, 1500)) for _ in range(400)]
    times += [T0 - timedelta(seconds=30), T0 + timedelta(seconds=360), None]  # edges and a null
    tdf = spark.createDataFrame([(t,) for t in times], "hit_ts timestamp")
    got = {r.hit_ts: r.flow_file for r in window_of_time(tdf, wdf, slack_s=30).collect()}
    slack = timedelta(seconds=30)
    expected = {}
    for t in times:
        if t is None:
            continue
        cands = sorted((s, e, f) for f, s, e in windows if s - slack <= t <= e + slack)
        if cands:
            expected[t] = cands[0][2]
    assert got == expected
    every = window_of_time(tdf, wdf, slack_s=30, match="all").count()
    assert every == sum(1 for t in times if t is not None
                        for f, s, e in windows if s - slack <= t <= e + slack)


def _flow(src, dport, dst="10.20.0.5", proto="TCP", packets=3, flags=".A..S.", file="nfcapd.w0", sport=40000):
    return (T0 + timedelta(seconds=5), 1.0, proto, src, sport, dst, dport, packets, 180, flags, 0, file)


FLOW_SCHEMA = ("flow_start timestamp, duration_s double, protocol string, src_ip string, src_port int, "
               "dst_ip string, dst_port int, packets bigint, bytes bigint, tcp_flags string, tos int, flow_file string")
HIT_SCHEMA = "flow_file string, src_ip string, dst_port int, hit_ts timestamp, attack_type string"


def test_port_match_tiers(spark):
    flows = [_flow("203.0.113.7", 22), _flow("203.0.113.7", 22), _flow("203.0.113.7", 80),
             _flow("203.0.113.7", 22, file="nfcapd.w1"), _flow("198.51.100.1", 22)]
    hits = [("nfcapd.w0", "203.0.113.7", 22, T0, "SSH-Brute")] * 3  # repeated hits never multiply flows
    fdf = spark.createDataFrame(flows, FLOW_SCHEMA)
    hdf = spark.createDataFrame(hits, HIT_SCHEMA)
    tiers = sorted((r.dst_port, r.flow_file, r.tier) for r in port_match_tiers(fdf, hdf).collect())
    assert tiers == [(22, "nfcapd.w0", "verified"), (22, "nfcapd.w0", "verified"), (80, "nfcapd.w0", "associated")]


def test_hits_keep_multiplicity(spark):
    _, wdf = _windows(spark)
    hits = [("nfcapd.x", "203.0.113.7", 22, T0 + timedelta(seconds=10), "SSH-Brute")] * 2
    hdf = spark.createDataFrame(hits, HIT_SCHEMA).drop("flow_file")
    matched = match_hits_to_windows(hdf, wdf)
    assert [r.flow_file for r in matched.collect()] == ["nfcapd.w0", "nfcapd.w0"]


def test_label_flows_against_rules(spark, small):
    taxonomy = read_table(spark, small, "port_taxonomy")
    # Made-up sources: an attacker, a sweeper, an intel-flagged host, a safe destination, a quiet host.
    flows = [_flow("203.0.113.7", 22), _flow("203.0.113.7", 8080),
             *[_flow("198.51.100.2", p, flags="....S.", packets=1) for p in range(1000, 1012)],
             _flow("198.51.100.3", 443), _flow("198.51.100.4", 53, dst="10.20.0.9"),
             _flow("198.51.100.5", 443), _flow("198.51.100.5", 443)]
    hits = [("nfcapd.w0", "203.0.113.7", 22, T0, "SSH-Brute")]
    intel = spark.createDataFrame([(" 198.51.100.3", 80, " gb", "feed"), ("198.51.100.3", 10, None, "feed")],
                                  "ip string, threat_intel_score int, country string, feed string")
    safe = spark.createDataFrame([("10.20.0.0/24", 53, "dns"), ("10.20.0.0/22", None, "core")],
                                 "cidr string, dst_port int, name string")
    fdf = spark.createDataFrame(flows, FLOW_SCHEMA)
    hdf = spark.createDataFrame(hits, HIT_SCHEMA)
    out = label_flows(fdf, hdf, intel, safe, taxonomy).collect()
    assert len(out) == len(flows)
    by_src = {}
    for r in out:
        by_src.setdefault(r.src_ip, []).append(r)
    assert sorted((r.dst_port, r.label) for r in by_src["203.0.113.7"]) == [(22, "Attack_Verified"),
                                                                         (8080, "Attack_Associated")]
    sweeper = by_src["198.51.100.2"]
    assert {r.label for r in sweeper} == {"Unverified"}
    assert all("scan-like:port-sweep(12)" in r.behavioral_flags for r in sweeper)
    assert all("scan-like:syn-only" in r.behavioral_flags for r in sweeper)
    flagged = by_src["198.51.100.3"][0]
    assert (flagged.label, flagged.confidence, flagged.threat_intel_score, flagged.country) == \
        ("Unverified", "threat-intel-flagged", 80, "GB")
    dns = by_src["198.51.100.4"][0]
    assert (dns.label, dns.evidence_source) == ("Benign_Verified", "safe-dest:dns")
    assert [r.label for r in by_src["198.51.100.5"]] == ["Benign_Verified", "Benign_Verified"]


def test_sample_normal_is_exact_and_attacker_free(spark):
    flows = [_flow(f"198.51.100.{i % 7}", 443, sport=i) for i in range(40)]
    flows += [_flow("203.0.113.7", 22)] * 5 + [_flow("198.51.100.1", 443, sport=1, file="nfcapd.w1")] * 3
    hits = [("nfcapd.w0", "203.0.113.7", 22, T0, "SSH-Brute")]
    fdf = spark.createDataFrame(flows, FLOW_SCHEMA)
    hdf = spark.createDataFrame(hits, HIT_SCHEMA)
    sample = sample_normal(fdf, hdf, n=10, seed=1)
    per_window = {r.flow_file: r["count"] for r in sample.groupBy("flow_file").count().collect()}
    assert per_window == {"nfcapd.w0": 10, "nfcapd.w1": 3}
    assert sample.where(F.col("src_ip") == "203.0.113.7").count() == 0
    again = sample_normal(fdf.repartition(5), hdf, n=10, seed=1)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_slack_hits_brute_force(spark):
    from honeyflow.operators.reports import slack_hits

    windows, wdf = _windows(spark)
    manifest = wdf.select("file_name", "start_time", "end_time")
    rng = random.Random(2)
    hits = [("203.0.113.7", 22, T0 + timedelta(seconds=rng.uniform(-40, 1480)), "SSH-Brute") for _ in range(300)]
    hdf = spark.createDataFrame(hits, "src_ip string, dst_port int, hit_ts timestamp, attack_type string")
    matched = match_hits_to_windows(hdf, manifest)
    got = {r.flow_file: r for r in slack_hits(matched, manifest).collect()}
    bounds = {f: (s, e) for f, s, e in windows}
    expected = {}
    for r in matched.collect():
        s, e = bounds[r.flow_file]
        m, early, late = expected.get(r.flow_file, (0, 0, 0))
        expected[r.flow_file] = (m + 1, early + (r.hit_ts < s), late + (r.hit_ts > e))
    assert {f: (r.matched_hits, r.early_hits, r.late_hits) for f, r in got.items()} == expected
    for f, r in got.items():
        if r.early_hits:
            assert 0 < r.max_lead_s <= 30
        else:
            assert r.max_lead_s is None
