"""Jobs over the released labeled corpus: loading, preparation, splits and release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from honeyflow.functions.ranking import dense_row_ids
from honeyflow.operators import address_graph as graph
from honeyflow.operators import audit, oversample, prepare, privacy, sequences, splits, triage
from honeyflow.operators.models import NUMERIC_FEATURES
from honeyflow.schemas import CORPUS
from honeyflow.session import run_dir, use_utc
from honeyflow.sources.corpus import (csv_line, csv_to_parquet, read_csv_rows, read_headers, read_labeled_csv,
                                      read_labeled_parquet, relative_file)
from honeyflow.sources.tables import Tables
from honeyflow.sources.text_files import full_path, write_text_files


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, root).labeled_flows


def tier_load(spark: SparkSession, root: str, tier: str = "attacks", date_from: str | None = None,
              date_to: str | None = None) -> DataFrame:
    """One tier file kind of the corpus for an inclusive range of date folders."""
    rows = prepare.load_tier(_corpus(spark, root), tier, date_from, date_to)
    return rows.select("flow_start", "src_ip", "dst_ip", "dst_port", "label", "flow_file", "date", "source_file")


def class_balance(spark: SparkSession, root: str, unverified: str = "benign") -> DataFrame:
    """Rows per binary target and rows that training would drop."""
    return prepare.class_balance(_corpus(spark, root), unverified)


def rare_scan_collapse(spark: SparkSession, root: str, min_count: int = 50) -> DataFrame:
    """Rare generic port-scan types collapsed into ``Port-Scan-Generic``."""
    rows = prepare.collapse_rare_scans(_corpus(spark, root), min_count)
    return rows.select("flow_start", "src_ip", "dst_port", "label", "attack_type", "flow_file")


def row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids 1..N in (flow_file, flow_start, src_ip, src_port, dst_ip, dst_port) order."""
    keys = ["flow_file", "flow_start", "src_ip", "src_port", "dst_ip", "dst_port"]
    rows = _corpus(spark, root).select(*keys, "label")
    ided = dense_row_ids(rows, [F.col(k).asc_nulls_first() for k in keys])
    return ided.select("id", *keys, "label")


def internal_anonymize(spark: SparkSession, root: str, internal_cidrs: tuple[str, ...] = ("10.0.0.0/8",),
                       salt: str = "s1") -> DataFrame:
    """Flows with salted pseudonyms for internal addresses only."""
    flows = Tables(spark, root).flows
    rows = privacy.anonymize_internal(flows, internal_cidrs, salt)
    return rows.select("flow_start", "src_ip", "src_port", "dst_ip", "dst_port", "flow_file")


def binary_target(spark: SparkSession, root: str, unverified: str = "benign") -> DataFrame:
    """Corpus rows with a known label and their integer attack target."""
    rows = prepare.binary_target(_corpus(spark, root), unverified)
    return rows.select("flow_start", "src_ip", "dst_port", "label", "flow_file", "target")


def ordinal_port_categories(spark: SparkSession, root: str) -> DataFrame:
    """Port classes as ordered integers."""
    rows = prepare.ordinal_port_categories(_corpus(spark, root))
    return rows.select("src_port", "dst_port", "src_port_category", "dst_port_category", "src_port_ord",
                       "dst_port_ord")


def log_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Log-scaled volume and rate features."""
    rows = prepare.log_scale(_corpus(spark, root))
    return rows.select("bytes", "packets", "bytes_per_sec", *[f"log_{c}" for c in prepare.LOG_SCALED])


def release_anonymize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pseudonymize the corpus and write it to a new folder, keeping the date and tier layout."""
    corpus = _corpus(spark, root)
    out = out or run_dir(spark, "release")
    released = privacy.anonymize(corpus).withColumn("tier_file", prepare.tier_of(F.col("source_file")))
    (released.hint("rebalance", "date", "tier_file").write.mode("errorifexists")
     .partitionBy("date", "tier_file").parquet(out))
    stored = spark.read.schema(CORPUS).parquet(out)
    return stored.select("src_ip", "dst_ip", "flow_file", "flow_start", "label", "source_file")


def convert_corpus_csv(spark: SparkSession, csv_root: str, out: str) -> DataFrame:
    """Convert per-window corpus CSV files under ``csv_root`` to Parquet partitioned by date."""
    use_utc(spark)
    csv_to_parquet(read_labeled_csv(spark, csv_root), out)
    return read_labeled_parquet(spark, out)


def release_csv(spark: SparkSession, csv_root: str, out: str, schema: StructType = CORPUS) -> DataFrame:
    """Write every CSV file under ``csv_root`` anew under ``out``, with pseudonyms for its addresses and without raw logs.

    Files keep their relative paths, their columns in their order and their
    lines in theirs. ``out`` must not exist, so no input is ever written over.
    Returns the released rows as ``schema``, with ``source_file`` for the file's
    relative path.
    """
    use_utc(spark)
    headers = read_headers(spark, csv_root).checkpoint()
    rows = read_csv_rows(spark, csv_root, headers=headers)
    file = relative_file(F.col("path"), full_path(spark, csv_root)).alias("file")
    lines = rows.select(file, "block", "row", csv_line(F.zip_with("names", "fields", privacy.released_field)).alias("line"))
    first = headers.select(file, F.lit(-1).cast("long").alias("block"), F.lit(-1).cast("long").alias("row"), F.col("header").alias("line"))
    write_text_files(first.unionByName(lines), out, ["block", "row"])
    return read_labeled_csv(spark, out, schema, escape='"', file_col="source_file")


def experiment_sets(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (task, class) of the standard experiment sets."""
    return prepare.experiment_sets(_corpus(spark, root))


def class_weights(spark: SparkSession, root: str, mode: str | dict = "balanced") -> DataFrame:
    """Training weight per binary target."""
    return prepare.class_weights(prepare.binary_target(_corpus(spark, root)), mode)


def temporal_split(spark: SparkSession, root: str, train_frac: float = 0.8,
                   keep_attackless: bool = False) -> DataFrame:
    """Windows split in time order into train and test."""
    return splits.temporal_split(prepare.binary_target(_corpus(spark, root)), train_frac, keep_attackless)


def stratified_split(spark: SparkSession, root: str, test_frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Row counts per (target, split) of a stratified random split."""
    keys = ["flow_file", "flow_start", "src_ip", "src_port", "dst_ip", "dst_port", "target"]  # all that the counts need to travel
    rows = splits.stratified_split(prepare.binary_target(_corpus(spark, root)).select(*keys), test_frac, seed)
    return rows.groupBy("target", "split").agg(F.count(F.lit(1)).alias("rows"))


def split_report(spark: SparkSession, root: str) -> DataFrame:
    """Date range, windows and label counts of each split of the temporal split."""
    rows = prepare.binary_target(_corpus(spark, root))
    return splits.split_report(rows, splits.temporal_split(rows))


def minority_oversample(spark: SparkSession, root: str, ratio: float = 1.0, seed: int = 42) -> DataFrame:
    """Training rows of the temporal split plus SMOTE rows of the minority target.

    Only the training windows are oversampled; the held-out windows are left
    untouched, so test quality is measured on real flows.
    """
    rows = prepare.binary_target(_corpus(spark, root))
    train = splits.with_split(rows, splits.temporal_split(rows)).where(F.col("split") == "train").drop("split")
    cols = ["flow_file", "flow_start", "src_ip", "dst_ip", "dst_port", "protocol", *NUMERIC_FEATURES, "target"]
    return oversample.smote(train.select(*cols), NUMERIC_FEATURES, "target", ratio, seed)


def address_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the corpus as a graph, ``edges/`` and ``nodes/``, without raw addresses; return the edges."""
    out = out or run_dir(spark, "address-graph")
    edges, nodes = graph.address_graph(_corpus(spark, root))
    nodes.write.parquet(f"{out}/nodes")
    edges.write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def corpus_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the corpus against the labeling rules; return the violations per file and rule.

    Every row is stored below ``out``, those that break a rule with its name in
    ``part=quarantine`` and the others in ``part=clean``. Each part is written
    by itself, as a task that writes both must first sort its rows by part.
    """
    out = out or run_dir(spark, "audit")
    rows = audit.broken_rules(_corpus(spark, root))
    for part, own in (("quarantine", F.size("broken") > 0), ("clean", F.size("broken") == 0)):
        rows.where(own).write.parquet(f"{out}/part={part}")
    return audit.count_violations(spark.read.parquet(out))


def sequence_training_set(spark: SparkSession, root: str, max_len: int = 128, out: str | None = None) -> DataFrame:
    """Each source's flows in time order, in chunks of at most ``max_len``, stored by split.

    A flow's class is that of its tier file; windows keep to one split.
    """
    corpus, out = _corpus(spark, root), out or run_dir(spark, "sequences")
    tier = prepare.tier_of(F.col("source_file"))
    rows = corpus.withColumn("class", F.when(tier == "attacks", 2).when(tier == "suspicious", 1).when(tier == "normal", 0)).where("class is not null")
    split = splits.with_split(rows, splits.temporal_split(prepare.binary_target(corpus)))
    chunks = sequences.sequence_chunks(split, ["split", "src_ip"], max_len)
    chunks.write.partitionBy("split").parquet(out)
    return spark.read.schema(chunks.schema).parquet(out).select(*chunks.columns)


def unverified_triage(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each unverified flow with its distance to the most similar verified attacks and benign flows."""
    keys = ["flow_file", "flow_start", "src_ip", "src_port", "dst_ip", "dst_port"]
    return triage.triage_unverified(_corpus(spark, root), k).select(*keys, "attack_distance", "benign_distance", "looks_like")
