"""Prepare the labeled corpus for training: targets, encodings, scaling and experiment sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.operators.labeling import (
    ASSOCIATED, BENIGN_ASSUMED, BENIGN_VERIFIED, LABELS, UNVERIFIED, VERIFIED,
)

# What ``class_balance`` returns with unverified flows counted as benign, in SQL over the corpus.
CLASS_BALANCE_SQL = """
WITH t AS (
  SELECT CASE WHEN label IN ('Attack_Verified', 'Attack_Associated') THEN 1
              WHEN label IN ('Benign_Verified', 'Benign_Assumed', 'Unverified') THEN 0 END AS target
  FROM labeled_flows
), counts AS (
  SELECT target, COUNT(*) AS n FROM t GROUP BY target
), k(target) AS (VALUES (1), (0), (NULL))
SELECT k.target, COALESCE(counts.n, 0) AS rows,
       COALESCE(counts.n, 0) / (SELECT COUNT(*) FROM labeled_flows)::DOUBLE AS share
FROM k LEFT JOIN counts ON k.target IS NOT DISTINCT FROM counts.target
"""

# Ordinal codes of the port classes.
PORT_CLASS_ORDER = {"well-known": 0, "registered": 1, "dynamic": 2}

# Heavy-tailed columns that get a log scale.
LOG_SCALED = ("bytes", "packets", "bytes_per_sec", "packets_per_sec", "bytes_per_packet")

TIER_SUFFIXES = ("attacks", "suspicious", "normal")


def target_expr(label: Column, unverified: str = "benign") -> Column:
    """1 for the two attack labels, 0 for the two benign ones; ``Unverified`` per
    ``unverified`` ("benign" 0, "attack" 1, "drop" null). Other labels give null."""
    unv = {"benign": F.lit(0), "attack": F.lit(1), "drop": F.lit(None)}[unverified]
    return (
        F.when(label.isin(VERIFIED, ASSOCIATED), F.lit(1))
        .when(label.isin(BENIGN_VERIFIED, BENIGN_ASSUMED), F.lit(0))
        .when(label == UNVERIFIED, unv)
        .cast("int")
    )


def binary_target(df: DataFrame, unverified: str = "benign") -> DataFrame:
    """Rows with a known label and an integer ``target``; unknown and older labels are dropped."""
    return df.withColumn("target", target_expr(F.col("label"), unverified)).where(F.col("target").isNotNull())


def class_balance(df: DataFrame, unverified: str = "benign") -> DataFrame:
    """Rows per target 1 and 0, and a null-target row for the rows that would be dropped.

    All three rows are present even when a count is 0 (the three-row frame of
    targets is generated, then left-joined to the counts).
    """
    counts = df.groupBy(target_expr(F.col("label"), unverified).alias("target")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    spark = df.sparkSession
    targets = spark.range(3).select(
        F.when(F.col("id") == 0, F.lit(1)).when(F.col("id") == 1, F.lit(0)).cast("int").alias("target")
    )
    rows = targets.join(counts, targets["target"].eqNullSafe(counts["target"]), "left").select(
        targets["target"], F.coalesce(counts["rows"], F.lit(0)).alias("rows")
    )
    key = F.lit(1).alias("_one")
    joined = rows.select("*", key).join(total.select("*", key), "_one")
    return joined.select(
        "target", F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def collapse_rare_scans(df: DataFrame, min_count: int = 50) -> DataFrame:
    """Generic ``Port-<n>-Scan`` types seen on fewer than ``min_count`` rows become ``Port-Scan-Generic``.

    The per-type counts are one small aggregate joined back by type.
    """
    generic = F.col("attack_type").rlike(r"^Port-[0-9]+-Scan$")
    counts = df.where(generic).groupBy("attack_type").agg(F.count(F.lit(1)).alias("_type_rows"))
    rare = counts.where(F.col("_type_rows") < min_count).select("attack_type", F.lit(True).alias("_rare"))
    joined = df.join(rare, "attack_type", "left")
    collapsed = F.when(F.col("_rare"), F.lit("Port-Scan-Generic")).otherwise(F.col("attack_type"))
    return joined.withColumn("attack_type", collapsed).select(*df.columns)


def ordinal_port_categories(df: DataFrame) -> DataFrame:
    """``src_port_ord``/``dst_port_ord``: well-known 0, registered 1, dynamic 2, else null."""
    mapping = F.create_map(*[x for k, v in PORT_CLASS_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumns({
        "src_port_ord": F.try_element_at(mapping, F.col("src_port_category")).cast("int"),
        "dst_port_ord": F.try_element_at(mapping, F.col("dst_port_category")).cast("int"),
    })


def log_scale(df: DataFrame, cols: tuple[str, ...] = LOG_SCALED) -> DataFrame:
    """``log_<c> = ln(1 + max(c, 0))``; null stays null, NaN stays NaN, +inf stays +inf."""
    def scaled(c: str) -> Column:
        x = F.col(c).cast("double")
        clipped = F.when(F.isnan(x), x).when(x < 0, F.lit(0.0)).otherwise(x)
        return F.log1p(clipped)
    return df.withColumns({f"log_{c}": scaled(c) for c in cols})


def tier_of(source_file: Column) -> Column:
    """The tier file kind of a corpus file name ``.../<window>_<tier>.csv``."""
    return F.nullif(F.regexp_extract(source_file, r"_(attacks|suspicious|normal)\.csv$", 1), F.lit(""))


def experiment_sets(df: DataFrame) -> DataFrame:
    """Rows per (task, class) of the standard experiment sets, in one pass over the corpus.

    Each row is expanded into at most five (task, class) pairs with
    ``inline``, then counted: one scan and one small aggregate.
    """
    tier = tier_of(F.col("source_file"))
    binary = F.when(tier == "attacks", F.lit("1")).when(tier == "normal", F.lit("0"))
    three = (F.when(tier == "attacks", F.lit("2")).when(tier == "suspicious", F.lit("1"))
             .when(tier == "normal", F.lit("0")))
    five = F.when(F.col("label").isin(*LABELS), F.col("label"))
    attacks_only = tier == "attacks"
    pairs = F.array(
        F.struct(F.lit("binary").alias("task"), binary.alias("class")),
        F.struct(F.lit("three_class").alias("task"), three.alias("class")),
        F.struct(F.lit("five_class").alias("task"), five.alias("class")),
        F.struct(F.lit("attack_type").alias("task"), F.when(attacks_only, F.col("attack_type")).alias("class")),
        F.struct(F.lit("attack_category").alias("task"),
                 F.when(attacks_only, F.col("attack_category")).alias("class")),
    )
    expanded = df.select(F.inline(pairs)).where(F.col("class").isNotNull())
    return expanded.groupBy("task", "class").agg(F.count(F.lit(1)).alias("rows"))


def experiment_set(df: DataFrame, task: str) -> DataFrame:
    """The rows of one experiment set with its string ``class`` column."""
    tier = tier_of(F.col("source_file"))
    cls = {
        "binary": F.when(tier == "attacks", F.lit("1")).when(tier == "normal", F.lit("0")),
        "three_class": (F.when(tier == "attacks", F.lit("2")).when(tier == "suspicious", F.lit("1"))
                        .when(tier == "normal", F.lit("0"))),
        "five_class": F.when(F.col("label").isin(*LABELS), F.col("label")),
        "attack_type": F.when(tier == "attacks", F.col("attack_type")),
        "attack_category": F.when(tier == "attacks", F.col("attack_category")),
    }[task]
    return df.withColumn("class", cls).where(F.col("class").isNotNull())


def class_weights(df: DataFrame, mode: str | dict = "balanced", target_col: str = "target") -> DataFrame:
    """Per target value: rows and a weight, balanced ``N / (k * rows)`` or from a map."""
    counts = df.groupBy(target_col).agg(F.count(F.lit(1)).alias("rows"))
    if isinstance(mode, dict):
        mapping = F.create_map(*[x for k, v in mode.items() for x in (F.lit(k), F.lit(float(v)))])
        weight = F.coalesce(F.try_element_at(mapping, F.col(target_col)), F.lit(1.0))
        return counts.select(target_col, "rows", weight.alias("weight"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    key = F.lit(1).alias("_one")
    joined = counts.select("*", key).join(F.broadcast(totals.select("*", key)), "_one")
    weight = F.col("_n").cast("double") / (F.col("_k") * F.col("rows")).cast("double")
    return joined.select(target_col, "rows", weight.alias("weight"))


def load_tier(corpus: DataFrame, tier: str, date_from: str | None = None,
              date_to: str | None = None) -> DataFrame:
    """Rows of one tier file kind whose date folder lies in ``[date_from, date_to]``.

    The range tests the folder date (a partition column when the corpus is
    partitioned by date), not ``flow_start``, so it prunes whole folders.
    """
    cond = F.col("source_file").endswith(f"_{tier}.csv")
    if date_from is not None:
        cond = cond & (F.col("date") >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(date_to))
    return corpus.where(cond)
