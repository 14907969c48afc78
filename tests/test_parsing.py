"""Line parsers: honeypot syslog drops and the second sensor's text export."""

from datetime import datetime

from honeyflow.sources.flow_export import read_flow_export
from honeyflow.sources.honeypot import parse_honeypot_log
from honeyflow.sources.tables import read_table

# Made-up syslog lines for the test, in the router's drop format, plus odd ones.
DROP = ("Jun  2 05:13:46 kernel: HONEYPOT: in:ether1 out:(none), src-mac aa:bb:cc:dd:ee:ff, "
        "proto TCP (SYN), 203.0.113.7:40001->192.0.2.1:23, len 60")
LINES = [
    DROP,
    DROP,  # delivered twice: two hits
    "Jun 12 23:59:01 kernel: honeypot: in:ether1 out:(none), src-mac aa:bb, proto UDP, "
    "198.51.100.9:5353->192.0.2.2:161, len 80",
    "Jun  2 05:13:47 kernel: HONEYPOT: in:ether1 out:(none), proto ICMP (type 8, code 0), "
    "203.0.113.7->192.0.2.1, len 84",
    "Jun  2 05:13:48 kernel: HONEYPOT: in:ether1 out:(none), proto TCP (SYN), "
    "[2001:db8::1]:4000->[2001:db8::2]:22, len 80",
    "Jun  2 05:14:00 system,info: user admin logged in from 10.20.0.5",
    "",
    None,
]


def test_honeypot_lines(spark, small):
    taxonomy = read_table(spark, small, "port_taxonomy")
    lines = spark.createDataFrame([("r.log", v) for v in LINES], "log_file string, value string")
    hits = parse_honeypot_log(lines, taxonomy, year=2025).orderBy("hit_ts").collect()
    assert len(hits) == 3
    first, second, udp = hits
    assert first.hit_ts == datetime(2025, 6, 2, 5, 13, 46)
    assert (first.src_ip, first.src_port, first.dst_ip, first.dst_port) == ("203.0.113.7", 40001, "192.0.2.1", 23)
    assert (first.protocol, first.tcp_flags, first.interface_in, first.packet_len) == ("TCP", "SYN", "ether1", 60)
    assert first.raw_log == DROP and second.raw_log == DROP
    assert udp.hit_ts == datetime(2025, 6, 12, 23, 59, 1)
    assert udp.protocol == "UDP" and udp.tcp_flags is None and udp.dst_port == 161


def test_a_hit_line_is_taken_apart_once(spark, small, capsys):
    # A made-up line whose flags hold a line break, and which names two hits: the first one counts.
    line = DROP.replace("(SYN)", "(SYN,\nACK)") + "\n" + DROP.replace("203.0.113.7", "203.0.113.8")
    lines = spark.createDataFrame([(line,)], "value string").checkpoint()
    hits = parse_honeypot_log(lines, read_table(spark, small, "port_taxonomy"))
    hit = hits.first()
    assert (hit.interface_in, hit.protocol, hit.tcp_flags, hit.src_ip, hit.dst_port, hit.packet_len) == ("ether1", "TCP", "SYN,\nACK", "203.0.113.7", 23, 60)
    assert hit.raw_log == line
    hits.explain()
    assert capsys.readouterr().out.count("HONEYPOT:") == 2


def test_honeypot_table_counts_every_matching_line(spark, small):
    taxonomy = read_table(spark, small, "port_taxonomy")
    lines = read_table(spark, small, "honeypot_log")
    parsed = parse_honeypot_log(lines, taxonomy).count()
    # Brute force: the same pattern matched line by line in Python.
    import re

    from honeyflow.sources.honeypot import HIT_PATTERN
    pattern = re.compile(HIT_PATTERN)
    expected = sum(1 for r in lines.collect() if r.value is not None and pattern.search(r.value))
    assert parsed == expected


# Made-up export lines for the test: extended, basic, header, summary, truncated, n/a, extra field.
EXPORT = [
    ("s2/nfcapd.202506020915.csv", "ts,td,pr,sa,sp,da,dp,pkt,byt,fl,flg,tos,bps,pps,bpp"),
    ("s2/nfcapd.202506020915.csv",
     "2025-06-02 09:15:01.250,1.5,  TCP,203.0.113.7,40001,10.20.0.5,22,3,180,1,.A..S.,0,960,2,60"),
    ("s2/nfcapd.202506020915.csv",
     "2025-06-02 09:15:01.250,1.5,  TCP,203.0.113.7,40001,10.20.0.5,22,3,180,1,.A..S.,0,960,2,60"),
    ("s2/nfcapd.202506020915.csv", "2025-06-02 09:15:02.000,0.0,UDP,198.51.100.9,53,10.20.0.6"),
    ("s2/nfcapd.202506020915.csv", "2025-06-02 09:15:02.000,n/a,UDP,198.51.100.9,53,10.20.0.6,53,1,70,1,......,0,0,0,70"),
    ("s2/nfcapd.202506020915.csv",
     "2025-06-02 09:15:03.000,0.1,TCP,1.2.3.4,1,10.20.0.7,80,1,40,1,....S.,0,0,0,40,extra"),
    ("s2/nfcapd.202506020915.csv", "Summary: total flows: 4"),
    ("s2/nfcapd.202506020915.csv", ""),
    ("s2/nfcapd.202506021000.csv", "2025-06-02 10:00:00.001,2.0,ICMP,203.0.113.8,0,10.20.0.5,0,2,168,1"),
]


def test_flow_export_lines(spark):
    lines = spark.createDataFrame(EXPORT, "export_file string, line string")
    flows, quarantine = read_flow_export(lines)
    rows = flows.orderBy("flow_start").collect()
    assert len(rows) == 3
    assert rows[0].protocol == "TCP" and rows[0].flow_file == "nfcapd.202506020915"
    assert rows[0].tcp_flags == ".A..S." and rows[0].tos == 0 and rows[0].bytes == 180
    assert rows[0].flow_start == datetime(2025, 6, 2, 9, 15, 1, 250000)
    basic = rows[2]
    assert basic.flow_file == "nfcapd.202506021000"
    assert basic.tcp_flags is None and basic.tos is None and basic.packets == 2
    assert quarantine.count() == len(EXPORT) - 3
