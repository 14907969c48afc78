"""Data sets made from the labeled corpus, against plain Python over its rows."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from honeyflow.operators import prepare, splits
from honeyflow.operators.audit import broken_rules
from honeyflow.operators.sequences import sequence_chunks
from honeyflow.plans import corpus
from honeyflow.sources.tables import Tables


@pytest.fixture(scope="module")
def rows(spark, small):
    return [r.asDict() for r in Tables(spark, small).labeled_flows.collect()]


def test_address_graph(spark, small, rows, tmp_path):
    edges = corpus.address_graph(spark, small, str(tmp_path / "graph")).collect()
    nodes = spark.read.parquet(str(tmp_path / "graph" / "nodes")).collect()

    def name(ip):
        return hashlib.sha256(ip.encode()).hexdigest()[:12]
    names = sorted({name(r[c]) for r in rows for c in ("src_ip", "dst_ip")})
    assert {n.id: n.address for n in nodes} == dict(enumerate(names)) and len(nodes) == len(names)
    groups = defaultdict(list)
    for r in rows:
        groups[name(r["src_ip"]), name(r["dst_ip"])].append(r)
    want = {pair: (len(own), sum(r["bytes"] for r in own), len({r["dst_port"] for r in own}), sum(r["label"] in ("Attack_Verified", "Attack_Associated") for r in own),
                   min(r["flow_start"] for r in own), max(r["flow_start"] for r in own)) for pair, own in groups.items()}
    assert {(names[e.src_id], names[e.dst_id]): tuple(e)[2:] for e in edges} == want and len(edges) == len(want)
    assert {n.address: (n.sources, n.destinations) for n in nodes} == {n: (sum(b == n for _, b in groups), sum(a == n for a, _ in groups)) for n in names}


def test_audit_splits_the_corpus(spark, small, rows, tmp_path):
    found = corpus.corpus_audit(spark, small, str(tmp_path / "audit")).collect()
    stored = spark.read.parquet(str(tmp_path / "audit"))
    assert stored.count() == len(rows) and stored.where("part = 'clean' and size(broken) > 0").count() == 0
    five = ("Attack_Verified", "Attack_Associated", "Unverified", "Benign_Verified", "Benign_Assumed")
    attackers = {(r["flow_file"], r["src_ip"]) for r in rows if r["label"] == five[0]}
    want = Counter()
    for r in rows:
        if r["label"] not in five:
            want[r["source_file"], "label"] += 1
            continue
        tier = "attacks" if r["label"] == five[0] else "suspicious" if r["label"] in five[1:3] else "normal"
        want[r["source_file"], "file"] += r["source_file"] != f"{r['date']}/{r['flow_file']}_{tier}.csv"
        want[r["source_file"], "source"] += tier == "normal" and (r["flow_file"], r["src_ip"]) in attackers
    for r in rows:
        right = r["bytes"] / max(r["duration_s"], 0.001) if r["duration_s"] > 0 else 0
        want[r["source_file"], "rate"] += not math.isfinite(r["bytes_per_sec"]) or abs(r["bytes_per_sec"] - right) > 1e-6 * right
    got = {(r.source_file, r.rule): r.violations for r in found}
    assert {k: n for k, n in got.items() if k[1] in ("label", "file", "source", "rate")} == {k: n for k, n in want.items() if n}
    sizes = Counter(r["source_file"] for r in rows)
    assert all(r.file_rows == sizes[r.source_file] for r in found)


def test_audit_finds_each_rule(spark, small):
    good = broken_rules(Tables(spark, small).labeled_flows).where("size(broken) = 0 and label = 'Benign_Assumed' and bytes > 0").drop("broken").limit(1).checkpoint()
    assert good.count() == 1
    spoiled = {"label": ("label", "'normal'"), "file": ("date", "'2020-01-01'"), "evidence": ("confidence", "'honeypot-verified'"), "flags": ("flag_syn", "1 - flag_syn"),
               "category": ("flow_duration_class", "'none'"), "rate": ("bytes_per_packet", "bytes_per_packet * 1.00001")}
    for rule, (column, value) in spoiled.items():
        assert broken_rules(good.withColumn(column, F.expr(value).cast(good.schema[column].dataType))).first().broken == [rule]


def _chunks(sequence, max_len):
    at, out = sorted(sequence), []
    for start in range(0, len(at), max_len):
        part = range(start, min(start + max_len, len(at)))
        gaps = [(at[i][0] - at[max(i - 1, 0)][0]) // timedelta(milliseconds=1) for i in part]
        out.append((len(part), [at[i][1] for i in part], gaps, [at[i][2] for i in part]))
    return dict(enumerate(out))


def test_sequences_join_up(spark, small, rows, tmp_path):
    table = Tables(spark, small).labeled_flows
    split = {r.flow_file: r.split for r in splits.temporal_split(prepare.binary_target(table)).collect()}
    kind = {"attacks": 2, "suspicious": 1, "normal": 0}
    sequences = defaultdict(list)
    for r in rows:
        if r["flow_file"] in split:
            sequences[split[r["flow_file"]], r["src_ip"]].append((r["flow_start"], r["dst_port"], kind[r["source_file"].rsplit("_", 1)[1][:-4]]))
    for max_len in (128, 2):
        got = defaultdict(dict)
        for r in corpus.sequence_training_set(spark, small, max_len, str(tmp_path / str(max_len))).collect():
            got[r.split, r.src_ip][r.chunk] = tuple(r)[3:]
        assert got == {key: _chunks(own, max_len) for key, own in sequences.items()}


def test_no_rows_give_no_sequences(spark):
    assert sequence_chunks(spark.createDataFrame([], "k string, flow_start timestamp, dst_port int, class int"), ["k"]).count() == 0


def test_audit_writes_each_part_by_itself(spark, small, tmp_path):
    corpus.corpus_audit(spark, small, str(tmp_path / "audit"))
    assert all((tmp_path / "audit" / f"part={part}" / "_SUCCESS").exists() for part in ("clean", "quarantine"))
