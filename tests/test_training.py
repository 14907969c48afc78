"""Training jobs on the smallest corpus, with few trees."""

import pytest
from honeyflow.plans import training

TREES = 5


def test_feature_sets_are_compared_on_all_test_rows(spark, small):
    rows = {r.feature_set: r for r in training.feature_set_comparison(spark, small, TREES).collect()}
    _, test = training.split_corpus(spark, small)
    assert {name: r.inputs for name, r in rows.items()} == {"readme": 13, "code": 15, "guide": 18}
    assert {(r.test_rows, r.attack_rows) for r in rows.values()} == {(test.count(), test.where("target = 1").count())}
    assert all(r.auc_roc > 0.5 and r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall)) for r in rows.values())


def test_rolling_training_tests_on_later_periods(spark, small, tmp_path):
    rows = training.rolling_training(spark, small, 10, str(tmp_path), TREES).collect()
    assert rows and all(r.test_period > r.train_period for r in rows)
    assert len({(r.train_period, r.test_period) for r in rows}) == len(rows)
    train, test = training.split_corpus(spark, small)
    assert {f"period-{r.train_period}" for r in rows} == {p.name for p in tmp_path.iterdir()}
    for r in rows:
        assert 0 < r.attack_rows <= r.test_rows or r.attack_rows == 0
        assert r.test_rows < 1000 or r.auc_roc > 0.5
    by_test = {}
    for r in rows:
        by_test.setdefault(r.test_period, set()).add((r.test_windows, r.test_rows, r.attack_rows))
    assert all(len(sizes) == 1 for sizes in by_test.values())


def test_training_rows_take_few_partitions(spark, small):
    train, _ = training.split_corpus(spark, small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert training.in_fixed_order(train).rdd.getNumPartitions() == training.LEAST_PARTS
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_confusion_counts_hold_no_forest(spark, small, capsys):
    counts = training.tier_tactic_confusion(spark, small, TREES)
    shares = {}
    for r in counts.collect():
        shares[r.task, r.actual] = shares.get((r.task, r.actual), 0) + r.share
    assert {task for task, _ in shares} == {"tier", "tactic"} and all(s == pytest.approx(1) for s in shares.values())
    counts.explain()
    assert "UDF" not in capsys.readouterr().out
