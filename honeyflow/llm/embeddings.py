"""Near-duplicate embeddings by binary codes and exact cosines.

Iterative quantisation learns a rotation after which the signs of a vector's
coordinates keep as much of it as possible. Close vectors then agree in most
bits, so they meet in at least one of many hash tables that each look at a few
bits of the code. Pairs that meet are compared by their original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.functions.graph import connected_components
from honeyflow.llm.groups import deal_groups
from honeyflow.llm.text import sorted_groups
from honeyflow.session import materialize
from honeyflow.sources.tables import read_table

MIN_COSINE = 0.93
SAMPLE = 20_000  # vectors that the rotation is learned from
STEPS = 50
RECALL = 0.99  # share of pairs just at the threshold that should meet in a table
FULL = 8  # unrelated vectors that a table should bring together, at most
TILE = 1024
SEED = 7


def learn_rotation(vectors: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """The projection whose signs are the codes: principal axes, rotated to fit the corners of a cube."""
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    axes = np.linalg.svd(x.T @ x)[0][:, :64]
    flat = x @ axes
    turn = np.linalg.qr(np.random.default_rng(SEED).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return axes @ turn


def choose_tables(n: int, bits: int, min_cosine: float) -> np.ndarray:
    """Bit masks of the tables for ``n`` vectors: enough bits to tell vectors apart, enough tables for ``RECALL``."""
    used = min(bits, max(1, math.ceil(math.log2(max(n / FULL, 2)))))
    same = (1 - math.acos(min_cosine) / math.pi) ** used
    rng = np.random.default_rng(SEED)
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - same)) if same < 1 else 1
    return np.array([sum(1 << int(b) for b in rng.choice(bits, used, replace=False)) for _ in range(tables)], np.uint64)


def _encode(projection: np.ndarray, masks: np.ndarray):
    weights = np.uint64(1) << np.arange(projection.shape[1], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                codes = ((x @ projection >= 0) * weights).sum(axis=1, dtype=np.uint64)
                keys = pa.array(list((codes[:, None] & masks).view(np.int64)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64)), keys], [*batch.schema.names, "code", "keys"])
    return run


def _compare(masks: np.ndarray, min_cosine: float):
    """Counts links within each piece; a pair counts in the first table where it meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "piece"):
            x = np.vstack(rows["embedding"]).astype(np.float64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            codes, nodes, copies = rows["code"].view(np.uint64), rows["node"], rows["copies"]
            out: list[np.ndarray] = []
            cuts = np.flatnonzero(np.diff(rows["piece"])) + 1
            for at, to in zip(np.append(0, cuts).tolist(), np.append(cuts, len(x)).tolist(), strict=True):
                i, j = np.nonzero(np.triu(x[at:to] @ x[at:to].T >= min_cosine, 1))
                i, j = i + at, j + at
                fits = rows["label"][i] == rows["label"][j]
                if rows["mixed"][at]:
                    fits &= rows["side"][i] != rows["side"][j]
                earlier = masks[:rows["nr"][at]]
                fits &= ~((codes[i] ^ codes[j])[:, None] & earlier == 0).any(axis=1)
                i, j = i[fits], j[fits]
                if len(i):
                    links = np.bincount(i - at, copies[j], to - at) + np.bincount(j - at, copies[i], to - at)
                    low = nodes[at:to].copy()  # the smallest neighbour connects what all links do, once tables are joined
                    np.minimum.at(low, i - at, nodes[j])
                    np.minimum.at(low, j - at, nodes[i])
                    while True:  # and within the piece, the smallest reachable one
                        before = low.copy()
                        np.minimum.at(low, i - at, before[j - at])
                        np.minimum.at(low, j - at, before[i - at])
                        if (low == before).all():
                            break
                    linked = np.flatnonzero(links)
                    out.append(np.column_stack([nodes[at:to][linked], low[linked], links[linked].astype(np.int64)]))
            found = np.vstack(out) if out else np.zeros((0, 3), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in range(3)], ["node", "near", "links"])
    return run


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null or empty, not zero, and every component finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _link_length(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Links and component of each distinct one of ``vectors``, which have one length."""
    classes = materialize(vectors.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    sample = np.array([r.embedding for r in classes.select("embedding", "node").orderBy(F.xxhash64("node")).limit(SAMPLE).collect()])
    projection = learn_rotation(sample)
    masks = choose_tables(classes.count(), projection.shape[1], min_cosine)
    coded = classes.mapInArrow(_encode(projection, masks), "label string, embedding array<double>, node long, copies long, code long, keys array<long>")
    keyed = (coded.select("node", "label", "embedding", "copies", "code", F.posexplode("keys").alias("nr", "bits"))
             .withColumn("key", F.xxhash64("nr", "label", "bits")).drop("bits"))
    met = materialize(deal_groups(keyed, "key", "node", TILE).mapInArrow(_compare(masks, min_cosine), "node long, near long, links long"), "vector-links")
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select(F.col("node").alias("a"), F.col("near").alias("b")))
    return (classes.join(links, "node", "left").join(groups.select(F.col("id").alias("node"), F.col("label").alias("first")), "node", "left")
            .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("first", "node").alias("component_id")))


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one ``label`` are linked if their cosine, in double precision, is
    at least ``min_cosine``; each pair at the threshold is found with a
    probability of about ``RECALL``, closer pairs almost surely, and no pair
    below it. ``n_links`` counts the others linked directly, copies included;
    ``component_id`` is the smallest ``vec_id`` reachable by links.
    ``kept`` marks one vector of each component. Vectors without a label or
    direction (see ``usable``) link with nothing, and neither do vectors of
    different lengths. Each length has an index of its own.

    A rotation is learned from at most ``SAMPLE`` vectors; all are indexed.
    Copies are merged before, and large groups are compared in tiles.
    """
    good = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("label").isNotNull() & usable(F.col("embedding")))
    sizes = [r.size for r in good.select(F.size("embedding").alias("size")).distinct().collect()]
    if not sizes:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    known = reduce(DataFrame.unionByName, [_link_length(good.where(F.size("embedding") == size), min_cosine) for size in sizes])
    same = (F.col("label").cast("string") == F.col("_label")) & (F.col("embedding").cast("array<double>") == F.col("_embedding"))
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return embeddings.join(known, same, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                                                       (F.col("vec_id") == component).alias("kept"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_embeddings(read_table(spark, root, "embeddings"))
