"""SMOTE rows: how many are added, and that each lies within the minority rows' range."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from honeyflow.operators.oversample import smote


def test_smote_counts_and_bounds(spark):
    rng = random.Random(5)
    rows = [(0, float(rng.randint(1, 100)), rng.random(), rng.randint(1, 9)) for _ in range(200)]
    rows += [(1, float(rng.randint(500, 600)), rng.random() + 5, rng.randint(10, 20)) for _ in range(30)]
    rows += [(1, None, float("inf"), 15), (1, 550.0, 5.5, 12), (1, 550.0, 5.5, 12)]  # odd: null, inf, repeats
    df = spark.createDataFrame(rows, "target int, bytes double, duration_s double, packets int")
    out = smote(df, features=("bytes", "duration_s", "packets"), ratio=1.0, seed=3)
    real = out.where(~F.col("synthetic"))
    synth = out.where(F.col("synthetic"))
    assert real.count() == len(rows)
    n_min = sum(1 for r in rows if r[0] == 1)
    need = 200 - n_min
    per_row = need / n_min
    got = synth.count()
    assert math.floor(per_row) * n_min <= got <= math.ceil(per_row) * n_min
    assert synth.where(F.col("target") != 1).count() == 0
    lo = min(r[1] for r in rows if r[0] == 1 and r[1] is not None)
    hi = max(r[1] for r in rows if r[0] == 1 and r[1] is not None)
    bounds = synth.agg(F.min("bytes"), F.max("bytes"), F.min("packets"), F.max("packets")).first()
    assert lo <= bounds[0] and bounds[1] <= hi
    assert 10 <= bounds[2] and bounds[3] <= 20
    assert synth.where(F.isnan("bytes") | F.isnan("duration_s")).count() == 0


def test_partners_are_true_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.lognormal(3, 1, (300, 3))
    rows = [(i, 1, *map(float, v)) for i, v in enumerate(x)] + [(1000 + i, 0, 1.0, 1.0, 1.0) for i in range(900)]
    df = spark.createDataFrame(rows, "nr long, target int, a double, b double, c double")
    z = np.log1p(x)
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    near = np.argsort(np.square(z[:, None] - z).sum(2), axis=1)[:, 1:6]
    made = smote(df, features=("a", "b", "c")).where("synthetic").collect()
    assert len(made) == 600
    for r in made:
        step, ways = np.array(r[2:5]) - x[r.nr], x[near[r.nr]] - x[r.nr]
        share = ways @ step / np.square(ways).sum(axis=1)
        on_the_way = np.isclose(share[:, None] * ways, step, atol=1e-9).all(axis=1)
        assert (on_the_way & (share > -1e-9) & (share < 1 + 1e-9)).any()
