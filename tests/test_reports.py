"""Reports, metrics and preparation steps on small tables whose results are worked out by hand."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from honeyflow.functions.ranking import dense_row_ids
from honeyflow.operators import prepare, reports, windows

T0 = datetime(2025, 6, 2, 5, 0, 0)


def _at(seconds):
    return T0 + timedelta(seconds=seconds)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_manifest_takes_bounds_and_totals_from_the_flows(spark):
    captures = spark.createDataFrame(
        [("nfcapd.a", _at(1)), ("nfcapd.b", _at(2)), ("nfcapd.c", _at(3)), ("nfcapd.current", _at(4))], "file_name string, modified_at timestamp")
    flows = spark.createDataFrame(
        [("nfcapd.a", _at(9.5), "s1", "d1", 10, 1), ("nfcapd.a", _at(0), "s1", "d2", 5, 2), ("nfcapd.a", _at(0), "s1", "d2", 5, 2),
         ("nfcapd.c", _at(1), "s1", "d1", 1, 1), ("nfcapd.current", _at(1), "s1", "d1", 1, 1)],
        "flow_file string, flow_start timestamp, src_ip string, dst_ip string, bytes long, packets long")
    manifest = windows.build_manifest(flows, windows.finished_captures(captures))
    assert _rows(manifest) == {("nfcapd.a", _at(0), _at(9.5), 9, 3, 20, 5, 1, 2)}  # b has no flows, c is the newest


def test_imputed_bounds_use_the_median_length(spark):
    finished = spark.createDataFrame([("nfcapd.202506020500",), ("nfcapd.202506020600",), ("nfcapd.x",)], "file_name string")
    manifest = spark.createDataFrame([("nfcapd.202506020500", _at(3), _at(343)), ("nfcapd.x", _at(0), _at(360))],
                                     "file_name string, start_time timestamp, end_time timestamp")
    got = _rows(windows.impute_window_bounds(finished, manifest))
    assert ("nfcapd.202506020600", _at(3600), _at(3950), True) in got
    assert ("nfcapd.202506020500", _at(3), _at(343), False) in got


def test_summary_and_alerts(spark):
    rows = [("w1", "Attack_Verified", "s1", "Port-11-Scan"), ("w1", "Attack_Verified", "s1", "Port-100-Scan"), ("w1", "Attack_Associated", "s2", "ssh"),
            ("w1", "Unverified", "s3", "http"), ("w1", "Benign_Verified", "s4", "normal"), ("w1", "Benign_Assumed", "s5", "normal"),
            ("w2", "Benign_Assumed", "s1", "normal")]
    summary = reports.labeling_summary(spark.createDataFrame(rows, "flow_file string, label string, src_ip string, attack_type string"))
    assert _rows(summary) == {("w1", 6, 2, 1, 1, 2, 50.0, 2, "Port-100-Scan, Port-11-Scan, ssh"), ("w2", 1, 0, 0, 0, 1, 0.0, 0, "")}
    assert _rows(reports.window_alerts(summary)) == {("w1", 6, 3, 50.0, "High Attack Percentage: 50.000%")}
    both = reports.window_alerts(summary, min_flows=3).first()
    assert both.reasons == "High Attack Percentage: 50.000% | Massive Attack Volume: 3 flows"


@pytest.fixture
def hits(spark):
    rows = [("s1", p, _at(p)) for p in (20, 21, 22, 22, 30)] + [("s2", None, _at(0))]
    return spark.createDataFrame(rows, "src_ip string, dst_port int, hit_ts timestamp")


def test_attacker_forensics(hits):
    got = {r.src_ip: r for r in reports.attacker_forensics(hits).collect()}
    s1 = got["s1"]
    assert (s1.hits, s1.first_seen, s1.last_seen, s1.duration_s, s1.distinct_ports, s1.hits_per_port, s1.max_hits_per_port) == (
        5, _at(20), _at(30), 10, 4, 1.25, 2)
    assert (got["s2"].hits, got["s2"].distinct_ports, got["s2"].hits_per_port) == (1, 0, None)


def test_sequential_port_runs(hits):
    assert _rows(reports.sequential_port_runs(hits, min_len=3)) == {("s1", 20, 22, 3, 4)}


def test_source_sequences(spark):
    flows = spark.createDataFrame([("w", "s", _at(t), port, "d") for t, port in ((2, 80), (0, 22), (1, 22), (3, 22))] + [("w", "t", _at(0), 1, "d")],
                                  "flow_file string, src_ip string, flow_start timestamp, dst_port int, dst_ip string")
    got = {r.src_ip: (r.ports, r.n_flows, r.transitions, r.distinct_ports) for r in reports.source_sequences(flows).collect()}
    assert got == {"s": ([22, 22, 80, 22], 4, 2, 2), "t": ([1], 1, 0, 1)}


def test_hit_coverage(spark):
    matched = spark.createDataFrame([("w1", "s1", 22), ("w1", "s1", 22), ("w1", "s2", 23)], "flow_file string, src_ip string, dst_port int")
    flows = spark.createDataFrame([("w1", "s1", 22), ("w1", "s2", 80), ("w2", "s1", 22)], "flow_file string, src_ip string, dst_port int")
    manifest = spark.createDataFrame([("w1",), ("w2",)], "file_name string")
    got = _rows(reports.hit_coverage(matched, matched.limit(1), flows, manifest))
    assert got == {("w1", 3, 2, 2, 1), ("w2", 0, 0, 0, 0), (None, 1, 1, 0, 0)}


def test_row_ids_are_dense_and_in_order(spark):
    df = spark.createDataFrame([(v % 37,) for v in range(200)] + [(None,)], "v int").repartition(7)
    got = sorted((r.id, r.v) for r in dense_row_ids(df, [F.col("v").asc_nulls_first()]).collect())
    assert [i for i, _ in got] == list(range(1, 202))
    assert [v for _, v in got] == [None, *sorted(v % 37 for v in range(200))]


@pytest.fixture
def scored(spark):
    rows = [("m", "Attack_Verified", 1, 1, "T1", "recon", 0), ("m", "Attack_Verified", 1, 0, "T1", "recon", 29), ("m", "Attack_Associated", 1, 1, "T2", "recon", 30),
            ("m", "Benign_Assumed", 0, 1, None, None, 61), ("m", "Benign_Assumed", 0, 0, None, None, 61)]
    df = spark.createDataFrame(rows, "model string, label string, target int, prediction int, mitre_technique string, mitre_tactic string, day int")
    return df.withColumn("flow_start", F.timestamp_add("DAY", F.col("day"), F.lit(T0)))


def test_preparation_steps(spark):
    types = spark.createDataFrame([("Port-9-Scan",)] * 2 + [("Port-8-Scan",), ("ssh",), (None,)], "attack_type string")
    assert sorted(str(r[0]) for r in prepare.collapse_rare_scans(types, 2).collect()) == ["None", "Port-9-Scan", "Port-9-Scan", "Port-Scan-Generic", "ssh"]
    ports = spark.createDataFrame([("well-known", "dynamic"), ("registered", None), ("odd", "odd")], "src_port_category string, dst_port_category string")
    assert _rows(prepare.ordinal_port_categories(ports).select("src_port_ord", "dst_port_ord")) == {(0, 2), (1, None), (None, None)}
    values = spark.createDataFrame([(-3.0,), (1.0,), (math.inf,), (None,)], "bytes double")
    assert _rows(prepare.log_scale(values, ("bytes",)).select("log_bytes")) == {(0.0,), (math.log(2),), (math.inf,), (None,)}
    targets = spark.createDataFrame([(1,), (0,), (0,), (0,)], "target int")
    assert _rows(prepare.class_weights(targets)) == {(1, 1, 2.0), (0, 3, 4 / 6)}
    assert _rows(prepare.class_weights(targets, {1: 5})) == {(1, 1, 5.0), (0, 3, 1.0)}
    corpus = spark.createDataFrame([("d/a_attacks.csv", "2025-05-01"), ("d/b_attacks.csv", "2025-05-03"), ("d/a_normal.csv", "2025-05-01")], "source_file string, date string")
    assert _rows(prepare.load_tier(corpus, "attacks", "2025-05-01", "2025-05-02")) == {("d/a_attacks.csv", "2025-05-01")}
