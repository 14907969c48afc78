"""Metrics, splits and pseudonyms checked against plain Python versions on rows built here."""

import hashlib
import math
import random

from pyspark.sql import functions as F
from honeyflow.operators.privacy import anonymize, anonymize_internal
from honeyflow.operators.splits import stratified_split, temporal_split

SCORED = "model string, target int, score double, prediction int"


def _scored_rows(seed=3, n=300):
    rng = random.Random(seed)
    rows = []
    for model in ("a", "b"):
        for _ in range(n):
            t = rng.random() < 0.3
            s = round(min(1.0, max(0.0, rng.gauss(0.65 if t else 0.35, 0.2))), 2)  # rounded: many ties
            rows.append((model, int(t), s, int(s >= 0.5)))
    rows += [("a", None, 0.9, 1), ("b", 1, None, None), ("c", 0, 0.2, 0)]  # odd rows: null target, null score
    return rows


def test_stratified_split_quotas(spark):
    rows = [(i % 7 == 0 and 1 or 0, i % 13) for i in range(1000)] + [(1, 5)] * 4  # repeats are separate rows
    df = spark.createDataFrame(rows, "target int, v int")
    split = stratified_split(df, test_frac=0.2, seed=9)
    counts = {(r.target, r.split): r["count"] for r in split.groupBy("target", "split").count().collect()}
    n1 = sum(1 for t, _ in rows if t == 1)
    n0 = len(rows) - n1
    assert counts[(1, "test")] == math.floor(0.2 * n1 + 0.5) and counts[(0, "test")] == math.floor(0.2 * n0 + 0.5)
    assert split.count() == len(rows)
    again = stratified_split(df.repartition(3), test_frac=0.2, seed=9)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_temporal_split_orders_windows(spark):
    windows = [f"nfcapd.2025060200{m:02d}" for m in range(10)]
    rows = [(w, 1 if i != 4 else 0) for i, w in enumerate(windows) for _ in range(3)]
    df = spark.createDataFrame(rows, "flow_file string, target int")
    got = {r.flow_file: r.split for r in temporal_split(df, 0.8).collect()}
    attack = [w for i, w in enumerate(windows) if i != 4]
    cut = math.floor(0.8 * len(attack))
    assert got == {w: ("train" if k < cut else "test") for k, w in enumerate(attack)}


def test_pseudonyms(spark):
    # Made-up addresses for the test.
    rows = [("10.20.0.5", "203.0.113.7", "raw"), ("203.0.113.7", "10.20.0.5", "raw"), (None, "2001:db8::1", None)]
    df = spark.createDataFrame(rows, "src_ip string, dst_ip string, raw_log string")
    out = anonymize(df).collect()
    h = hashlib.sha256(b"10.20.0.5").hexdigest()[:12]
    assert out[0].src_ip == h and out[1].dst_ip == h and out[0].raw_log == "[ANONYMIZED_RAW_LOG]"
    assert out[2].src_ip is None
    internal = anonymize_internal(df, ("10.20.0.0/20",), salt="k").collect()
    salted = hashlib.sha256(b"k10.20.0.5").hexdigest()
    assert internal[0].src_ip == salted and internal[1].dst_ip == salted
    assert internal[0].dst_ip == "203.0.113.7"
    assert internal[2].dst_ip == hashlib.sha256(b"k2001:db8::1").hexdigest()
    assert internal[2].src_ip is None
