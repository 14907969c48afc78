"""Per-flow features on edge values: zero and null durations, null flags, port and duration edges."""

from datetime import datetime

from pyspark.sql import functions as F

from honeyflow.functions.features import with_flow_features
from honeyflow.functions.ip import in_any_prefix, ipv4_to_long

SCHEMA = ("flow_start timestamp, duration_s double, protocol string, src_ip string, src_port int, "
          "dst_ip string, dst_port int, packets bigint, bytes bigint, tcp_flags string, tos int, flow_file string")
T = datetime(2025, 6, 2, 1, 0, 0)


def test_feature_edges(spark):
    rows = [
        (T, 2.0, "TCP", "a", 1023, "b", 1024, 4, 400, ".AP.SF", 0, "f"),
        (T, 0.0, "TCP", "a", 49151, "b", 49152, 1, 60, None, None, "f"),
        (T, None, "ICMP", "a", 0, "b", 0, 0, 84, "......", 0, "f"),
        (T, 600.0, "UDP", "a", 65535, "b", 53, 2, 100, "U.....", 0, "f"),
        (T, 600.5, "UDP", "a", None, "b", 70000, 2, 100, "", 0, "f"),
        (T, 0.0005, "TCP", "a", 80, "b", 80, 1, 40, "....S.", 0, "f"),
    ]
    out = with_flow_features(spark.createDataFrame(rows, SCHEMA)).collect()
    r0, r1, r2, r3, r4, r5 = out
    assert (r0.bytes_per_sec, r0.packets_per_sec, r0.bytes_per_packet) == (200.0, 2.0, 100.0)
    assert (r0.flag_syn, r0.flag_ack, r0.flag_fin, r0.flag_rst, r0.flag_psh, r0.flag_urg) == (1, 1, 1, 0, 1, 0)
    assert (r0.src_port_category, r0.dst_port_category, r0.flow_duration_class) == ("well-known", "registered", "short")
    assert (r1.bytes_per_sec, r1.flag_syn, r1.flow_duration_class) == (0.0, 0, "instant")
    assert (r1.src_port_category, r1.dst_port_category) == ("registered", "dynamic")
    assert r2.bytes_per_sec is None and r2.flow_duration_class is None and r2.bytes_per_packet == 84.0
    assert r3.flow_duration_class == "long" and r3.flag_urg == 1
    assert r4.flow_duration_class == "persistent" and r4.src_port_category is None and r4.dst_port_category is None
    assert r5.flow_duration_class == "instant" and r5.bytes_per_sec == 40 / 0.001
    floor = with_flow_features(spark.createDataFrame(rows, SCHEMA), zero_duration="floor").collect()
    assert floor[1].bytes_per_sec == 60 / 0.001


def test_ipv4_prefixes(spark):
    # Made-up addresses for the test, including IPv6, junk and out-of-range octets.
    vals = ["10.20.0.1", "10.20.15.255", "10.20.16.0", "2001:db8::1", "300.1.1.1", "abc", None, " 10.20.0.9"]
    df = spark.createDataFrame([(v,) for v in vals], "ip string")
    rows = df.select("ip", ipv4_to_long(F.col("ip")).alias("n"),
                     in_any_prefix(F.col("ip"), ["10.20.0.0/20"]).alias("inside")).collect()
    got = {r.ip: (r.n, r.inside) for r in rows}
    assert got["10.20.0.1"] == ((10 << 24) + (20 << 16) + 1, True)
    assert got["10.20.15.255"][1] is True and got["10.20.16.0"][1] is False
    assert got["2001:db8::1"][0] is None and got["300.1.1.1"][0] is None and got["abc"][0] is None
    assert not got["2001:db8::1"][1]
