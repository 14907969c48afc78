"""Nearest neighbours against all distances."""

import numpy as np
import pytest

from honeyflow.functions import neighbours
from honeyflow.operators.triage import triage_unverified
from honeyflow.sources.tables import Tables


def _frame(spark, points, copies=None):
    rows = [(i, p.tolist(), 1 if copies is None else int(copies[i])) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, point array<double>, copies long")


@pytest.mark.parametrize("n, k", [(3000, 5), (3, 5), (0, 5)])
def test_all_true_neighbours_are_found(spark, monkeypatch, n, k):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 50)
    monkeypatch.setattr(neighbours, "PIECE", 40)
    rng = np.random.default_rng(2)
    points = np.unique(np.column_stack([rng.normal(size=n).round(2), rng.exponential(size=n) * rng.integers(0, 2, n), rng.integers(0, 2, n)]), axis=0)
    asked = np.vstack([rng.normal(size=(300, 3)) * 3, points[:50]])
    got = {r.id: [x.distance for x in r.neighbours] for r in neighbours.nearest(_frame(spark, asked), _frame(spark, points), k).collect()}
    true = np.sort(np.sqrt(np.square(asked[:, None] - points).sum(2)), axis=1)[:, :k]
    assert len(got) == (len(asked) if n else 0)
    assert all(np.allclose(got[i], true[i], rtol=1e-12) for i in got)


def test_triage_equals_all_distances(spark, small):
    corpus = Tables(spark, small).labeled_flows
    columns = ["duration_s", "packets", "bytes", "flag_syn", "flag_ack", "flag_fin", "flag_rst", "flag_psh", "flag_urg"]
    rows = triage_unverified(corpus)
    assert rows.columns[:-3] == corpus.columns

    def points(df):
        x = np.array([[float(v) for v in r] for r in df.select(*columns).collect()])
        return np.column_stack([np.log1p(np.maximum(x[:, :3], 0)), x[:, 3:]])
    own = rows.checkpoint()
    asked = points(own)
    far = [np.sort(np.sqrt(np.square(asked[:, None] - points(corpus.where(f"label = '{label}'"))).sum(2)), axis=1)[:, :5].mean(axis=1)
           for label in ("Attack_Verified", "Benign_Verified")]
    got = own.select("attack_distance", "benign_distance", "looks_like").collect()
    assert len(got) == corpus.where("label = 'Unverified'").count()
    assert np.allclose([r[:2] for r in got], np.column_stack(far), rtol=1e-9, atol=1e-12)
    assert all(r.looks_like == ("attack" if r[0] < r[1] else "benign" if r[1] < r[0] else "unclear") for r in got)
