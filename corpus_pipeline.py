"""From raw documents to token shards: the stages of the training corpus, in order.

Each stage takes the documents that the one before it kept, written as Parquet,
and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from honeyflow.llm.decontaminate import drop_contaminated
from honeyflow.llm.mixing import mix_sources
from honeyflow.llm.simhash import drop_near_copies
from honeyflow.llm.text import keep_columns
from honeyflow.llm.token_shards import read_ranks, write_token_shards
from honeyflow.llm.toxicity import score_toxicity
from honeyflow.session import materialize, run_dir
from honeyflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic. Columns that are named like a score stay as they are."""
    own = {c: f"_own_{c}" for c in ("score", "predicted") if c in docs.columns}
    scored = score_toxicity(docs.withColumnsRenamed(own), read_table(spark, sf_dir, "labels")).where("predicted = 0")
    return keep_columns(scored.drop("score", "predicted").withColumnsRenamed({mine: c for c, mine in own.items()}), docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks for, shuffled."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order; returns where every sequence went."""
    return write_token_shards(docs, run_dir(spark, "corpus"), read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_duplicates),
    ("decontamination", drop_benchmarks),
    ("mixing", mix),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each one's result before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
