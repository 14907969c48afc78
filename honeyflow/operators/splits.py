"""Train/test splits of the labeled corpus: by window in time order, or stratified by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeyflow.functions.ranking import occurrence_key, rank_within_groups
from honeyflow.operators.labeling import ASSOCIATED, BENIGN_LABELS, UNVERIFIED, VERIFIED


def temporal_split(df: DataFrame, train_frac: float = 0.8, keep_attackless: bool = False) -> DataFrame:
    """One row per window with a split: the first ``floor(train_frac * n)`` attack windows
    (sorted as strings) train, the rest test.

    Windows without attack rows get no split unless ``keep_attackless``, which
    puts them in train before the first test window and in test after it. The
    rank runs over the distinct window names only (one row per capture, a few
    hundred per day), never over flows.
    """
    per_window = df.groupBy("flow_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 1).alias("attack_rows")
    )
    attack_windows = per_window.where(F.col("attack_rows") > 0).select("flow_file")
    ordered = Window.orderBy("flow_file")
    everything = Window.partitionBy(F.lit(1))
    ranked = attack_windows.select(
        "flow_file", F.row_number().over(ordered).alias("_rank"), F.count(F.lit(1)).over(everything).alias("_n")
    )
    split = F.when(F.col("_rank") <= F.floor(F.col("_n") * F.lit(train_frac)), F.lit("train")).otherwise(F.lit("test"))
    splits = ranked.select("flow_file", split.alias("split"))
    if keep_attackless:
        first_test = splits.where(F.col("split") == "test").agg(F.min("flow_file").alias("_first_test"))
        key = F.lit(1).alias("_one")
        rest = per_window.where(F.col("attack_rows") == 0).select("flow_file", key).join(
            F.broadcast(first_test.select("*", key)), "_one"
        )
        extra = rest.select(
            "flow_file",
            F.when(F.col("_first_test").isNull() | (F.col("flow_file") < F.col("_first_test")), F.lit("train"))
            .otherwise(F.lit("test")).alias("split"),
        )
        splits = splits.unionByName(extra)
    return per_window.join(splits, "flow_file").select("flow_file", "split", "rows", "attack_rows")


def with_split(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Rows of ``df`` with the ``split`` of their window; rows of unsplit windows are dropped."""
    return df.join(splits.select("flow_file", "split"), "flow_file")


def stratified_split(df: DataFrame, test_frac: float = 0.2, seed: int = 42,
                     target_col: str = "target") -> DataFrame:
    """Every row in exactly one split; per target value with ``n`` rows exactly
    ``round_half_up(test_frac * n)`` random rows go to test.

    Each row gets a seeded key (repeats are separate rows); ranks inside each
    class come from range-partitioned ids plus per-class offsets, so a class
    of billions of rows is never ranked in one task.
    """
    keyed = occurrence_key(df, df.columns, seed)
    ranked = rank_within_groups(keyed, [target_col], [F.col("_key")], "_rank")
    sizes = df.groupBy(F.col(target_col).alias("_class")).agg(F.count(F.lit(1)).alias("_n"))
    quota = F.round(F.col("_n").cast("decimal(38,6)") * F.lit(test_frac).cast("decimal(38,6)"), 0)
    joined = ranked.join(F.broadcast(sizes), F.col(target_col).eqNullSafe(F.col("_class"))).drop("_class")
    split = F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    return joined.withColumn("split", split).drop("_rank", "_n", "_key")


def split_report(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Per split: time range, windows, rows per label group, and windows shared by both splits."""
    rows = with_split(df, splits)
    lab = F.col("label")
    per_split = rows.groupBy("split").agg(
        F.min("flow_start").alias("first_start"), F.max("flow_start").alias("last_start"),
        F.countDistinct("flow_file").alias("windows"), F.count(F.lit(1)).alias("rows"),
        F.count_if(lab == VERIFIED).alias("verified"), F.count_if(lab == ASSOCIATED).alias("associated"),
        F.count_if(lab == UNVERIFIED).alias("unverified"), F.count_if(lab.isin(*BENIGN_LABELS)).alias("benign"),
    )
    shared = (rows.select("flow_file", "split").distinct().groupBy("flow_file").agg(F.count(F.lit(1)).alias("_k"))
              .agg(F.count_if(F.col("_k") > 1).alias("shared_windows")))
    key = F.lit(1).alias("_one")
    return per_split.select("*", key).join(F.broadcast(shared.select("*", key)), "_one").drop("_one")
