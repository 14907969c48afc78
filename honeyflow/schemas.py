"""Declared schemas of every table the engine reads or writes. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T, B = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType(), BooleanType()

FLOW_FIELDS = (
    ("flow_start", T), ("duration_s", D), ("protocol", S), ("src_ip", S), ("src_port", I),
    ("dst_ip", S), ("dst_port", I), ("packets", L), ("bytes", L), ("tcp_flags", S), ("tos", I),
    ("flow_file", S),
)
FLOWS = _schema(*FLOW_FIELDS)
FLOW_COLUMNS = [name for name, _ in FLOW_FIELDS]

FLOW_EXPORT = _schema(("export_file", S), ("line", S))
HONEYPOT_LOG = _schema(("log_file", S), ("value", S))
CAPTURE_FILES = _schema(
    ("file_name", S), ("modified_at", T), ("size_bytes", L), ("labeling_status", S), ("status_at", T)
)
THREAT_INTEL = _schema(
    ("ip", S), ("threat_intel_score", I), ("country", S), ("feed", S), ("updated_at", T)
)
SAFE_DESTINATIONS = _schema(("cidr", S), ("dst_port", I), ("name", S))
PORT_TAXONOMY = _schema(
    ("dst_port", I), ("attack_type", S), ("attack_category", S), ("mitre_technique", S),
    ("mitre_tactic", S),
)

HIT_FIELDS = (
    ("hit_ts", T), ("src_ip", S), ("dst_ip", S), ("src_port", I), ("dst_port", I), ("protocol", S),
    ("tcp_flags", S), ("interface_in", S), ("packet_len", I), ("attack_type", S), ("raw_log", S),
)
HITS = _schema(*HIT_FIELDS)
HIT_COLUMNS = [name for name, _ in HIT_FIELDS]

FEATURE_FIELDS = (
    ("bytes_per_sec", D), ("packets_per_sec", D), ("bytes_per_packet", D),
    ("flag_syn", I), ("flag_ack", I), ("flag_fin", I), ("flag_rst", I), ("flag_psh", I),
    ("flag_urg", I), ("src_port_category", S), ("dst_port_category", S),
    ("flow_duration_class", S),
)

# The 34 columns of a labeled flow, in their published order.
LABELED_FIELDS = (
    FLOW_FIELDS[:11]
    + FEATURE_FIELDS
    + (
        ("label", S), ("attack_type", S), ("attack_category", S), ("mitre_technique", S),
        ("mitre_tactic", S), ("confidence", S), ("evidence_source", S), ("flow_file", S),
        ("threat_intel_score", I), ("country", S), ("behavioral_flags", ArrayType(S)),
    )
)
LABELED = _schema(*LABELED_FIELDS)
LABELED_COLUMNS = [name for name, _ in LABELED_FIELDS]

# The released corpus: a labeled flow plus its date folder and tier file.
CORPUS = _schema(*(LABELED_FIELDS + (("date", S), ("source_file", S))))
CORPUS_COLUMNS = CORPUS.fieldNames()

SCORED_FLOWS = _schema(
    ("id", L), ("model", S), ("flow_file", S), ("flow_start", T), ("label", S), ("target", I),
    ("attack_type", S), ("mitre_technique", S), ("mitre_tactic", S), ("score", D),
    ("prediction", I),
)

SUMMARY = _schema(
    ("flow_file", S), ("total_flows", L), ("verified_flows", L), ("associated_flows", L),
    ("unverified_flows", L), ("benign_flows", L), ("attack_pct", D), ("attackers", L),
    ("attack_types", S),
)

MANIFEST = _schema(
    ("file_name", S), ("start_time", T), ("end_time", T), ("duration_s", L), ("flows", L), ("bytes", L),
    ("packets", L), ("src_ips", L), ("dst_ips", L),
)
STATUS_EVENTS = _schema(("file_name", S), ("labeling_status", S), ("status_at", T))

TABLE_SCHEMAS = {
    "flows": FLOWS,
    "flow_export": FLOW_EXPORT,
    "honeypot_log": HONEYPOT_LOG,
    "capture_files": CAPTURE_FILES,
    "threat_intel": THREAT_INTEL,
    "safe_destinations": SAFE_DESTINATIONS,
    "port_taxonomy": PORT_TAXONOMY,
    "labeled_flows": CORPUS,
    "scored_flows": SCORED_FLOWS,
}
