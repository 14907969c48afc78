"""Jobs over scored predictions: confusion, reports, threshold, ranking, tier, ATT&CK and drift metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.operators import evaluate
from honeyflow.session import run_dir, use_utc
from honeyflow.sources.corpus import export_predictions
from honeyflow.sources.tables import Tables


def _scored(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, root).scored_flows


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """TN, FP, FN, TP per model."""
    return evaluate.confusion_matrix(_scored(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages, per model."""
    return evaluate.classification_report(evaluate.confusion_matrix(_scored(spark, root)))


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1, MCC and FPR per model at thresholds 0.1 to 0.9."""
    return evaluate.threshold_metrics(_scored(spark, root))


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC-ROC and average precision per model."""
    return evaluate.ranking_metrics(_scored(spark, root))


def tier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Detection and false-alarm rates per model and label."""
    return evaluate.tier_metrics(_scored(spark, root))


def mitre_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Detection rate per ATT&CK tactic and technique, with subtotals, per model."""
    return evaluate.mitre_coverage(_scored(spark, root))


def temporal_generalization(spark: SparkSession, root: str, period_days: int = 30) -> DataFrame:
    """Metrics per period after each model's first scored day."""
    return evaluate.temporal_generalization(_scored(spark, root), period_days)


def prediction_export(spark: SparkSession, root: str, model: str = "gbt-300", out: str | None = None) -> DataFrame:
    """Write one model's ``id,prediction`` CSV with a header and return what was written."""
    rows = _scored(spark, root).where(F.col("model") == model)
    out = out or run_dir(spark, "predictions")
    export_predictions(rows, out)
    return spark.read.schema("id bigint, prediction int").option("header", "true").csv(out)
