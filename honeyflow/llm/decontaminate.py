"""Find benchmark passages in training documents by windows of words.

The benchmark's word n-grams are hashed once and broadcast. A benchmark window of
ten words always covers one of the five-word blocks that start at every sixth
word of a document, so only those blocks are looked up; around each hit, the
full windows are then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.functions.joins import bounded_broadcast
from honeyflow.llm.text import document_key, keep_columns, lower_ascii
from honeyflow.session import materialize
from honeyflow.sources.tables import read_table

WINDOW = 10  # words
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # before lower-casing
STRETCH = 1000  # words of a document looked at together
MAX_WINDOWS = 500_000  # a larger benchmark is joined by a shuffle instead of a broadcast


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def _blocks(list_of_words: Column, size: int, step: int) -> Column:
    """Hashes of the runs of ``size`` words that start at every ``step``-th word."""
    last = F.size(list_of_words) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(list_of_words, i + 1, size)))


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Each distinct window of each item: ``item_id``, ``length`` and ``window`` (its words).

    An item of fewer words than ``length`` is one window; one without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    return (items.select("item_id", size.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
            .distinct())


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Verified hits: ``doc_key``, ``first`` (0-based word), ``length`` and ``item_id``.

    ``doc_key`` is ``document_key()`` of the row, so rows with the same id and
    text share their hits. Documents are cut into stretches that overlap by a
    window, so the work grows with their length and no faster.
    """
    known = materialize(benchmark_windows(benchmark, length), "benchmark-windows")
    whole = documents.select(document_key().alias("doc_key"), words(F.col("text")).alias("all"))
    cuts = F.sequence(F.lit(0), F.greatest(F.size("all") - 1, F.lit(0)), F.lit(STRETCH))
    stretches = F.transform(cuts, lambda i: F.struct(i.alias("cut"), F.slice("all", i + 1, STRETCH + length - 1).alias("w")))
    split = whole.select("doc_key", F.inline(stretches))
    hits = None
    for n in sorted(r.length for r in known.select("length").distinct().collect()) or [length]:  # at most ``length`` values
        size = (n + 1) // 2
        step = n - size + 1
        same = known.where(F.col("length") == n)
        parts = same.select(F.explode(_blocks(F.col("window"), size, 1)).alias("hash")).distinct()
        near = (split.select("doc_key", "cut", "w", F.posexplode(_blocks(F.col("w"), size, step)).alias("block", "hash"))
                .join(bounded_broadcast(parts, MAX_WINDOWS), "hash")
                .withColumn("at", F.col("block") * step))
        starts = F.sequence(F.greatest(F.col("at") - step + 1, F.lit(0)), F.col("at"))
        around = (near.select("doc_key", "cut", "w", F.explode(starts).alias("first"))
                  .where((F.col("first") + n <= F.size("w")) & (F.col("first") < STRETCH))
                  .select("doc_key", (F.col("cut") + F.col("first")).alias("first"), F.slice("w", F.col("first") + 1, n).alias("window")))
        found = around.join(bounded_broadcast(same, MAX_WINDOWS), "window").select("doc_key", "first", "length", "item_id")
        hits = found if hits is None else hits.unionByName(found)
    return hits


def measure_contamination(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Per contaminated ``doc_key``: ``n_hit`` words inside benchmark windows, their ``spans`` and ``item_ids``.

    ``spans`` are the merged stretches of hit words, as 0-based ``first`` and
    exclusive ``end``.
    """
    hits = find_passages(documents, benchmark, length).distinct().withColumn("end", F.col("first") + F.col("length"))
    in_order = Window.partitionBy("doc_key").orderBy("first", "length")
    apart = F.col("first") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (hits.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("nr", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    merged = numbered.groupBy("doc_key", "nr").agg(F.min("first").alias("first"), F.max("end").alias("end"), F.collect_set("item_id").alias("items"))
    return merged.groupBy("doc_key").agg(
        F.sum(F.col("end") - F.col("first")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("item_ids"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``documents`` without those that hold a benchmark window. Null and empty texts stay."""
    found = find_passages(documents, benchmark, length).select(F.col("doc_key").alias("_doc_key")).distinct()
    return keep_columns(documents.join(found, document_key() == F.col("_doc_key"), "left_anti"), documents)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items they come from."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = measure_contamination(documents, read_table(spark, root, "benchmark"))
    counted = documents.select("doc_id", document_key().alias("doc_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    ids = F.concat_ws(",", F.sort_array(F.transform(F.coalesce("item_ids", F.array().cast("array<long>")), lambda x: x.cast("string"))))
    return counted.join(found, "doc_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
