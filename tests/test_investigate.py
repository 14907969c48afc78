"""Reports on attackers outside the honeypot, on hand-made flows and hits."""

from datetime import datetime, timedelta

from honeyflow.operators.investigate import attack_sessions, attacked_hosts, attacker_reach, benign_contamination, compare_rules

T0 = datetime(2025, 6, 2, 5, 0, 0)
DECOY = ("192.0.2.0/30",)


def _at(seconds):
    return T0 + timedelta(seconds=seconds)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_reach_leaves_out_the_honeypot_and_counts_repeats_once_per_flow(spark):
    hits = spark.createDataFrame([("a", 22, _at(10)), ("a", 22, _at(10)), ("a", 23, _at(20)), ("b", 22, _at(5))], "src_ip string, dst_port int, hit_ts timestamp")
    flows = spark.createDataFrame(
        [("a", "10.0.0.1", 22, "w1", _at(9)), ("a", "10.0.0.1", 80, "w2", _at(21)), ("a", "10.0.0.1", 80, "w2", _at(21)), ("a", "2001:db8::1", 81, "w2", _at(15)),
         ("a", "192.0.2.1", 99, "w1", _at(0)), ("b", "192.0.2.2", 22, "w1", _at(5)), ("c", "10.0.0.1", 22, "w1", _at(5))],
        "src_ip string, dst_ip string, dst_port int, flow_file string, flow_start timestamp")
    assert _rows(attacker_reach(hits, flows, DECOY)) == {
        ("a", 3, _at(10), _at(20), 4, 2, 2, 2, 1, 2, _at(9)), ("b", 1, _at(5), _at(5), 0, 0, 0, 0, 0, 0, None)}


def test_nearest_hit_of_benign_sources(spark):
    manifest = spark.createDataFrame([("w1", _at(100), _at(200)), ("w2", _at(300), _at(400))], "file_name string, start_time timestamp, end_time timestamp")
    seconds = {"tie": (90, 210), "inside": (99, 150, 160), "edge": (100,), "after": (10, 201.5), "before": (98,)}
    hits = spark.createDataFrame([(s, _at(t)) for s, times in seconds.items() for t in times] * 2, "src_ip string, hit_ts timestamp")
    labeled = spark.createDataFrame([("w1", s, "Benign_Assumed") for s in [*seconds, "clean", "tie"]] + [("w2", "edge", "Unverified"), ("w2", "tie", "Benign_Verified")],
                                    "flow_file string, src_ip string, label string")
    assert _rows(benign_contamination(labeled, hits, manifest)) == {
        ("w1", "tie", 2, 4, 10.0, _at(90)), ("w1", "inside", 1, 6, 0.0, _at(150)), ("w1", "edge", 1, 2, 0.0, _at(100)),
        ("w1", "after", 1, 4, 1.5, _at(201.5)), ("w1", "before", 1, 2, 2.0, _at(98)), ("w2", "tie", 1, 4, 90.0, _at(210))}


def test_changed_rules(spark):
    rows = [("Attack_Verified", "10.0.0.1", None), ("Attack_Associated", "192.0.2.1", 90), ("Unverified", "10.0.0.1", None), ("Benign_Verified", "10.0.0.1", 26),
            ("Benign_Assumed", "10.0.0.1", 25), ("Benign_Assumed", "10.0.0.1", None)]
    labeled = spark.createDataFrame([("w", *r) for r in rows], "flow_file string, label string, dst_ip string, threat_intel_score int")
    assert _rows(compare_rules(labeled, DECOY, 26)) == {
        ("w", "Attack_Verified", "Attack_Associated", 1), ("w", "Attack_Associated", "Attack_Verified", 1), ("w", "Unverified", "Unverified", 1),
        ("w", "Benign_Verified", "Unverified", 1), ("w", "Benign_Assumed", "Benign_Assumed", 2)}


def test_sessions_end_after_a_pause(spark):
    times = [0, 0, 1799, 3599, 5399.000001, 5400, 9000]  # pauses of exactly half an hour, and of a microsecond more
    hits = spark.createDataFrame([("a", _at(t), None if t == 1799 else 20 + k, "scan" if k % 2 else "brute") for k, t in enumerate(times)] + [("b", _at(7), 22, None)],
                                 "src_ip string, hit_ts timestamp, dst_port int, attack_type string")
    flows = spark.createDataFrame([("a", d, _at(t)) for d, t in (("x", 0), ("x", 0), ("y", 3599), ("z", 3600), ("z", 5399.5), ("x", 9001))] + [("c", "x", _at(7))],
                                  "src_ip string, dst_ip string, flow_start timestamp")
    got = {(r.src_ip, r.session_start): tuple(r)[2:] for r in attack_sessions(hits, flows).collect()}
    assert got == {("a", _at(0)): (_at(3599), 4, 3, ["brute", "scan"], 3, 2), ("a", _at(5399.000001)): (_at(5400), 2, 2, ["brute", "scan"], 1, 1),
                   ("a", _at(9000)): (_at(9000), 1, 1, ["brute"], 0, 0), ("b", _at(7)): (_at(7), 1, 1, [], 0, 0)}


def test_hosts_under_attack(spark):
    rows = [("10.0.0.1", "a", 22, "w1", "Attack_Verified", 1), ("10.0.0.1", "a", 22, "w1", "Attack_Verified", 1), ("10.0.0.1", "b", 80, "w2", "Attack_Associated", 5),
            ("10.0.0.1", "c", 80, "w3", "Benign_Assumed", 9), ("10.0.0.1", "c", 443, "w3", "Benign_Verified", 9), ("10.0.0.2", "c", 80, "w1", "Benign_Assumed", 2),
            ("10.0.0.3", "a", 22, "w1", "Attack_Associated", 3), ("8.8.8.8", "a", 22, "w1", "Attack_Verified", 3), ("2001:db8::1", "a", 22, "w1", "Attack_Verified", 3)]
    labeled = spark.createDataFrame([(*r[:5], _at(r[5])) for r in rows], "dst_ip string, src_ip string, dst_port int, flow_file string, label string, flow_start timestamp")
    assert _rows(attacked_hosts(labeled, ("10.0.0.0/8",))) == {
        ("10.0.0.1", 3, 2, 2, 2, 2, 1, _at(1), _at(5)), ("10.0.0.3", 1, 0, 1, 1, 1, 0, _at(3), _at(3))}
