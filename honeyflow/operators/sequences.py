"""Training sequences: each source's flows in time order, in chunks of bounded length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.joins import bounded_broadcast
from honeyflow.functions.ranking import dense_row_ids


def sequence_chunks(rows: DataFrame, keys: list[str], max_len: int = 128) -> DataFrame:
    """Cut the rows of each sequence, told apart by ``keys``, into chunks of ``max_len`` rows from its start.

    ``rows`` has ``flow_start``, ``dst_port`` and ``class`` (int), by which a
    sequence is sorted. Returns per chunk: ``keys``, its number ``chunk``, its
    ``length``, and in order ``ports``, ``gaps_ms`` (milliseconds since the
    sequence's previous row, 0 for the first) and ``classes``.

    Rows get their positions from one sort of all sequences over many tasks, so
    a source with a large share of all flows is never sorted or held in one. The
    last row of each chunk also goes to the next one, which needs its time.
    """
    order = ["flow_start", "dst_port", "class"]
    numbered = dense_row_ids(rows.select(*keys, *order), [F.col(c) for c in (*keys, *order)], "nr")
    starts = bounded_broadcast(numbered.groupBy(*keys).agg(F.min("nr").alias("first")))
    place = F.col("nr") - F.col("first")
    chunk = F.floor(place / max_len)
    chunks = F.when(place % max_len == max_len - 1, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    placed = numbered.join(starts, keys).select(*keys, place.alias("place"), *order, F.explode(chunks).alias("chunk"))
    grouped = placed.groupBy(*keys, "chunk").agg(F.sort_array(F.collect_list(F.struct("place", *order))).alias("all"))  # at most max_len + 1
    own = F.filter("all", lambda x: F.floor(x.place / max_len) == F.col("chunk"))
    before = F.concat(F.slice("all", 1, 1), F.col("all"))  # a sequence's first row counts as its own predecessor
    gaps = F.zip_with(own, F.slice(before, F.size("all") - F.size(own) + 1, F.size(own)),
                      lambda x, y: F.floor((F.unix_micros(x.flow_start) - F.unix_micros(y.flow_start)) / 1000))
    return grouped.where(F.size(own) > 0).select(
        *keys, F.col("chunk").cast("int").alias("chunk"), F.size(own).alias("length"), F.transform(own, lambda x: x.dst_port).alias("ports"),
        gaps.alias("gaps_ms"), F.transform(own, lambda x: x["class"]).alias("classes"))
