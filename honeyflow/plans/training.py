"""Training jobs: split the corpus by window, train detectors, save, reload, score and report."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.functions.features import with_flow_features
from honeyflow.functions.joins import bounded_broadcast
from honeyflow.functions.ranking import dense_row_ids, occurrence_key
from honeyflow.operators import evaluate, models, prepare, splits, windows
from honeyflow.operators.labeling import BENIGN_LABELS
from honeyflow.plans.common import Evidence
from honeyflow.plans.labeling import labeled_flows
from honeyflow.schemas import FLOW_COLUMNS
from honeyflow.session import run_dir, use_utc
from honeyflow.sources.tables import Tables

OUTPUT = ["flow_file", "target", "prediction", "probability"]

# Rows of a training partition, and partitions that even small training sets are dealt to.
PART_ROWS = 250_000
LEAST_PARTS = 12


def split_corpus(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` rows of the binary corpus, split by window in time order."""
    use_utc(spark)
    rows = prepare.binary_target(Tables(spark, root).labeled_flows)
    with_split = splits.with_split(rows, splits.temporal_split(rows))
    return (with_split.where(F.col("split") == "train").drop("split"),
            with_split.where(F.col("split") == "test").drop("split"))


def in_fixed_order(train: DataFrame) -> DataFrame:
    """Training rows with only the columns that matter, checkpointed in an order that depends on their values alone.

    Trees sample rows by their place in a partition, so one seed gives one
    model only if rows always take the same places. Every pass over the rows
    returns the statistics of all open nodes from each partition, so there are
    only as many partitions as the rows need, at most the session's number.
    """
    cols = list(dict.fromkeys([*FLOW_COLUMNS, *models.NUMERIC_FEATURES, *models.CATEGORICAL_FEATURES, "flow_duration_class", "target"]))
    parts = min(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")), max(LEAST_PARTS, -(-train.count() // PART_ROWS)))
    return train.select(*cols).repartition(parts, *cols).sortWithinPartitions(*cols).checkpoint()


def _train_detector(spark: SparkSession, root: str, estimator, scale: bool = False):
    train, test = split_corpus(spark, root)
    train = in_fixed_order(train)
    model, steps = models.train_binary(train, estimator, scale=scale)
    return model, steps, train, test


def boosted_trees_train(spark: SparkSession, root: str) -> DataFrame:
    """Train the boosted-tree detector on training windows and score the test windows."""
    model, _, _, test = _train_detector(spark, root, models.gbt())
    return models.score(model, test, ["flow_file", "target"]).select(*OUTPUT)


def random_forest_train(spark: SparkSession, root: str) -> DataFrame:
    """Train the random-forest detector on training windows and score the test windows."""
    model, _, _, test = _train_detector(spark, root, models.random_forest())
    return models.score(model, test, ["flow_file", "target"]).select(*OUTPUT)


def mlp_train(spark: SparkSession, root: str) -> DataFrame:
    """Train a two-hidden-layer perceptron on standardized features and score the test windows."""
    train, test = split_corpus(spark, root)
    train = in_fixed_order(train)
    n_inputs = len(models.fit_feature_steps(train).names)
    model, _ = models.train_binary(train, models.mlp(n_inputs), scale=True)
    return models.score(model, test, ["flow_file", "target"]).select(*OUTPUT)


def detector_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End-to-end detector run: train, save with its feature steps, reload, score and report.

    Stores ``model/`` (the fitted pipeline), ``predictions/``,
    ``confusion/``, ``report/`` and ``importances/``, and returns the reloaded
    model's predictions on the test windows.
    """
    out = out or run_dir(spark, "detector")
    model, steps, _, test = _train_detector(spark, root, models.gbt())
    reloaded = models.save_and_reload(model, f"{out}/model")
    predictions = models.score(reloaded, test, ["flow_file", "target"]).select(*OUTPUT)
    predictions.write.parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    matrix = evaluate.confusion_matrix(stored.withColumn("model", F.lit("gbt-300")))
    matrix.write.parquet(f"{out}/confusion")
    evaluate.classification_report(spark.read.parquet(f"{out}/confusion")).write.parquet(f"{out}/report")
    models.top_features(spark, reloaded, steps).write.parquet(f"{out}/importances")
    return stored


def top_feature_importances(spark: SparkSession, root: str, detector: str | None = None) -> DataFrame:
    """The ten most important features of the boosted-tree detector.

    ``detector`` names the output folder of an earlier ``detector_training``; without it one is trained.
    """
    if detector is not None:
        return spark.read.parquet(f"{detector}/importances")
    model, steps, _, _ = _train_detector(spark, root, models.gbt())
    return models.top_features(spark, model, steps)


def multiclass_train(spark: SparkSession, root: str, task: str = "attack_category") -> DataFrame:
    """Train a forest for attack type, category or threat level; predict the test windows' classes."""
    use_utc(spark)
    corpus = Tables(spark, root).labeled_flows
    split = splits.temporal_split(prepare.binary_target(corpus))
    rows = splits.with_split(prepare.experiment_set(corpus, task), split)
    train = rows.where(F.col("split") == "train").checkpoint(eager=True)
    test = rows.where(F.col("split") == "test")
    model = models.train_multiclass(train)
    return model.transform(models.spread(test)).select("flow_file", F.col("class").alias("actual"), "predicted")


def tier_tactic_confusion(spark: SparkSession, root: str, num_trees: int = 200) -> DataFrame:
    """Which tiers, and which tactics of attacks, a forest confuses on the test windows: rows per actual and predicted class."""
    use_utc(spark)
    corpus = Tables(spark, root).labeled_flows
    split = splits.temporal_split(prepare.binary_target(corpus))
    tier = prepare.tier_of(F.col("source_file"))

    def confusion(task: str, name) -> DataFrame:
        """Counted at once, so that the driver holds one forest at a time."""
        rows = splits.with_split(corpus.withColumn("class", name).where("class is not null"), split)
        model = models.train_multiclass(rows.where("split = 'train'").checkpoint(), num_trees=num_trees)
        return (model.transform(models.spread(rows.where("split = 'test'"))).groupBy(F.lit(task).alias("task"), F.col("class").alias("actual"), "predicted")
                .agg(F.count(F.lit(1)).alias("rows")).checkpoint())

    counts = confusion("tier", tier).unionByName(confusion("tactic", F.when(tier == "attacks", F.col("mitre_tactic"))))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("task", "actual")))


def class_weighted_training(spark: SparkSession, root: str, out: str | None = None, num_trees: int = 200) -> DataFrame:
    """Train the forest without weights, with balanced ones and with attacks counting 500 times; compare them on the test windows.

    The fitted models are saved below ``out``, one folder per weighting.
    """
    out = out or run_dir(spark, "weighted")
    train, test = split_corpus(spark, root)
    train = in_fixed_order(train)
    balanced = {r.target: r.weight for r in prepare.class_weights(train).collect()}  # one row per class
    forest = models.random_forest(num_trees, weight_col="weight")
    scored = None
    for name, weights in {"none": {0: 1.0, 1: 1.0}, "balanced": balanced, "1:500": {0: 1.0, 1: 500.0}}.items():
        normal, attack = weights.get(0, 1.0), weights.get(1, 1.0)
        model, _ = models.train_binary(train.withColumn("weight", F.when(F.col("target") == 1, attack).otherwise(normal)), forest)
        model = models.save_and_reload(model, f"{out}/{name.replace(':', '-')}")
        one = models.score(model, test, ["target"]).select(
            F.lit(name).alias("weighting"), F.lit(normal).alias("normal_weight"), F.lit(attack).alias("attack_weight"), "target",
            F.col("probability").alias("score"))
        scored = one if scored is None else scored.unionByName(one)
    weights = scored.groupBy("weighting").agg(F.first("normal_weight").alias("normal_weight"), F.first("attack_weight").alias("attack_weight"))
    return evaluate.threshold_metrics(scored, (0.5,), "weighting").join(weights, "weighting").select(
        "weighting", "normal_weight", "attack_weight", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "mcc", "fpr")


def flow_scoring(spark: SparkSession, root: str, out: str | None = None, detector: str | None = None) -> DataFrame:
    """Score every raw flow with the saved detector, after the same feature steps as in training.

    ``detector`` names the output folder of an earlier ``detector_training``;
    without it one is trained and saved to ``out``.
    """
    if detector is None:
        detector = out or run_dir(spark, "scoring")
        _train_detector(spark, root, models.gbt())[0].write().save(f"{detector}/model")
    reloaded = PipelineModel.load(f"{detector}/model")
    flows = with_flow_features(Tables(spark, root).flows.select(*FLOW_COLUMNS))
    keep = ["flow_start", "src_ip", "dst_ip", "dst_port", "flow_file"]
    return models.score(reloaded, flows, keep, few=False).select(*keep, "probability", "prediction")


def prevalence_restore(spark: SparkSession, root: str, ratio: int = 500, seed: int = 42) -> DataFrame:
    """The test windows' rows plus normal flows drawn from the labeled capture flows,
    until there are ``ratio`` normal rows per attack row (or no candidates are left).

    Candidates are benign flows of the capture labeling that are not already
    held; the draw takes the smallest seeded hash keys, ranked with
    range-partitioned ids so the candidates are never sorted in one task.
    """
    _, test = split_corpus(spark, root)
    keys = ["flow_file", "flow_start", "src_ip", "src_port", "dst_ip", "dst_port"]
    held = test.select(*keys, "target", F.lit(False).alias("added"))
    counts = held.agg(F.count_if(F.col("target") == 1).alias("a"), F.count_if(F.col("target") == 0).alias("n")).first()
    needed = max(0, int(counts["a"]) * ratio - int(counts["n"]))
    labeled = labeled_flows(Evidence(spark, root))
    normal = labeled.where(F.col("label").isin(*BENIGN_LABELS)).select(*keys)
    normal = normal.join(held.select(*keys), keys, "left_anti")
    if needed == 0:
        return held
    ranked = dense_row_ids(occurrence_key(normal, keys, seed), [F.col("_key")], "_draw")
    drawn = ranked.where(F.col("_draw") <= needed)
    added = drawn.select(*keys, F.lit(0).alias("target"), F.lit(True).alias("added"))
    return held.unionByName(added)


def _quality(scored: DataFrame, group: str) -> DataFrame:
    """Rows, attack rows and all quality measures of ``scored`` (``score``, ``target``) per ``group``, at probability 0.5."""
    at_half = evaluate.threshold_metrics(scored, (0.5,), group)
    counts = at_half.select("*", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("test_rows"), (F.col("tp") + F.col("fn")).alias("attack_rows"))
    return counts.join(evaluate.ranking_metrics(scored, group).select(group, "auc_roc", "auc_pr"), group)


def feature_set_comparison(spark: SparkSession, root: str, num_trees: int = 200) -> DataFrame:
    """Train the forest on each published feature set and compare the quality on the test windows."""
    train, test = split_corpus(spark, root)
    train, scored = in_fixed_order(train), None
    for name, columns in models.FEATURE_SETS.items():
        model, _ = models.train_binary(train, models.random_forest(num_trees), features=name)
        one = models.score(model, test, ["target"]).select(
            F.lit(name).alias("feature_set"), F.lit(sum(map(len, columns))).alias("inputs"), "target", F.col("probability").alias("score"))
        scored = one if scored is None else scored.unionByName(one)
    scored = scored.checkpoint()
    inputs = scored.groupBy("feature_set").agg(F.first("inputs").alias("inputs"))
    return _quality(scored, "feature_set").join(inputs, "feature_set").select(
        "feature_set", "inputs", "test_rows", "attack_rows", "precision", "recall", "f1", "mcc", "fpr", "auc_roc", "auc_pr")


def novel_attacker_recall(spark: SparkSession, root: str, num_trees: int = 200) -> DataFrame:
    """Recall on the attacks of the test windows, apart for sources and ports that attacked in training windows too."""
    train, test = split_corpus(spark, root)
    model, _ = models.train_binary(in_fixed_order(train), models.random_forest(num_trees))
    found = models.score(model, test.where("target = 1"), ["src_ip", "dst_port"])
    for column, known in (("src_ip", "known_source"), ("dst_port", "known_port")):
        seen = train.where("target = 1").select(column).distinct().withColumn(known, F.lit(True))
        found = found.join(bounded_broadcast(seen), column, "left")
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("known_source", "known_port")]
    return found.groupBy(*known).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("src_ip").alias("sources"), F.count_if(F.col("prediction") == 1).alias("detected"),
        (F.count_if(F.col("prediction") == 1) / F.count(F.lit(1))).alias("recall"))


def rolling_training(spark: SparkSession, root: str, period_days: int = 10, out: str | None = None, num_trees: int = 200) -> DataFrame:
    """Train the forest on each period of the corpus and test it on every later one; save each model below ``out``.

    A window belongs to the period of the day in its name. Periods without rows
    of both targets train no model.
    """
    use_utc(spark)
    out = out or run_dir(spark, "rolling")
    rows = prepare.binary_target(Tables(spark, root).labeled_flows).withColumn("day", F.to_date(windows.name_time(F.col("flow_file")))).where("day is not null")
    first = rows.agg(F.min("day")).first()[0]
    rows = rows.withColumn("period", F.floor(F.datediff("day", F.lit(first)) / period_days).cast("int"))
    sizes = rows.groupBy("period").agg(F.countDistinct("flow_file").alias("windows"), F.count(F.lit(1)).alias("rows"), F.countDistinct("target").alias("targets")).checkpoint()
    periods = sizes.orderBy("period").collect()  # one row per period
    scored = None
    for p in periods[:-1]:
        if p.targets < 2:
            continue
        model, _ = models.train_binary(in_fixed_order(rows.where(F.col("period") == p.period)), models.random_forest(num_trees))
        model = models.save_and_reload(model, f"{out}/period-{p.period}")
        one = models.score(model, rows.where(F.col("period") > p.period), ["period", "target"]).select(
            F.struct(F.lit(p.period).alias("train_period"), F.col("period").alias("test_period")).alias("pair"), "target", F.col("probability").alias("score"))
        scored = one if scored is None else scored.unionByName(one)
    if scored is None:
        raise ValueError("no period with rows of both targets comes before another period")
    tested = _quality(scored.checkpoint(), "pair").select("pair.*", *[c for c in ("test_rows", "attack_rows", "precision", "recall", "f1", "mcc", "fpr", "auc_roc")])
    for kind in ("train", "test"):
        own = sizes.select(F.col("period").alias(f"{kind}_period"), F.col("windows").alias(f"{kind}_windows"), *[F.col("rows").alias("train_rows")] * (kind == "train"))
        tested = tested.join(F.broadcast(own), f"{kind}_period")
    return tested.select("train_period", "test_period", "train_windows", "test_windows", "train_rows", "test_rows", "attack_rows",
                         "precision", "recall", "f1", "mcc", "fpr", "auc_roc")
