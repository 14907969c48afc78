"""Exact nearest neighbours of many points, without comparing all of them.

A k-d tree, cut from a bounded sample, deals the reference points into cells
with about equal numbers. Each query first looks into the cell that is closest
to it. How far its neighbours are there bounds how far the true ones can be, so
the second search covers just the other cells that come that close. Cells with
very many queries are searched by several tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 12  # cuts from the whole to a cell, at most
CELL_POINTS = 2_000  # reference points in a cell, unless that takes more cuts
SAMPLE = 100_000  # points from which cells are cut, at most
PIECE = 20_000  # queries that a task searches for in a cell
BLOCK = 2_000_000  # distances held at a time

_FOUND = "id long, neighbours array<struct<distance:double,ref:long,copies:long>>"
_NEIGHBOUR = pa.struct([("distance", pa.float64()), ("ref", pa.int64()), ("copies", pa.int64())])


def _points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def cut_cells(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A k-d tree of ``depth`` cuts: for each node, in heap order from 1, the dimension and the greatest value of its lower half."""
    dims, cuts = np.zeros(1 << depth, np.int64), np.full(1 << depth, np.inf)
    held = {1: sample}
    for node in range(1, 1 << depth):
        points = held.pop(node)
        spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
        if spread.max() > 0:
            dim = int(spread.argmax())
            values = points[:, dim]
            middle = np.median(values)
            cuts[node] = middle if middle < values.max() else values[values < middle].max()
            dims[node] = dim
        lower = points[:, dims[node]] <= cuts[node]
        held[2 * node], held[2 * node + 1] = points[lower], points[~lower]
    return dims, cuts


def _into_cells(dims: np.ndarray, cuts: np.ndarray):
    def run(batches):
        for batch in batches:
            points, node = _points(batch.column("point")), np.ones(batch.num_rows, np.int64)
            for _ in range(int(math.log2(len(dims)))):
                node = 2 * node + (points[np.arange(len(node)), dims[node]] > cuts[node])
            yield batch.append_column("cell", pa.array(node))
    return run


def _to_boxes(cells: np.ndarray, low: np.ndarray, high: np.ndarray, closest: bool):
    """Send queries to the closest cell, or to the others that are no farther than ``reach``."""
    def run(batches):
        for batch in batches:
            points = _points(batch.column("point"))
            for at in range(0, batch.num_rows, max(1, BLOCK // len(cells))):
                own = points[at:at + max(1, BLOCK // len(cells))]
                gap = np.zeros((len(own), len(cells)))
                for d in range(points.shape[1]):
                    x = own[:, d, None]
                    gap += np.square(np.maximum(np.maximum(low[:, d] - x, x - high[:, d]), 0))
                part = batch.slice(at, len(own))
                if closest:
                    rows, found = np.arange(len(own)), gap.argmin(axis=1)
                else:
                    reach = part.column("reach").to_numpy()[:, None] * (1 + 1e-9)  # room for rounding
                    rows, found = np.nonzero((np.sqrt(gap) <= reach) & (cells != part.column("cell").to_numpy()[:, None]))
                yield pa.RecordBatch.from_arrays([part.column(c).take(pa.array(rows)) for c in ("id", "point")] + [pa.array(cells[found])], ["id", "point", "cell"])
    return run


def _search(references: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest references in each query's cell."""
    pieces = F.broadcast(queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias("pieces")))  # one row per cell
    held = references.join(pieces, "cell").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")
    asked = queries.join(pieces, "cell").withColumn("piece", F.pmod(F.xxhash64("id"), "pieces").cast("int")).drop("pieces")

    def nearest_here(references: pa.Table, queries: pa.Table) -> pa.Table:
        a, b = _points(references["point"]), _points(queries["point"])
        ids, copies, found = references["id"].to_numpy(), references["copies"].to_numpy(), []
        for at in range(0, len(b) if len(a) else 0, max(1, BLOCK // max(1, len(a)))):
            own = b[at:at + max(1, BLOCK // len(a))]
            far = np.zeros((len(own), len(a)))
            for d in range(a.shape[1]):
                far += np.square(own[:, d, None] - a[:, d])
            near = np.argpartition(far, k - 1, axis=1)[:, :k] if k < len(a) else np.tile(np.arange(len(a)), (len(own), 1))
            for row, which in zip(far, near, strict=True):
                which = which[np.argsort(row[which], kind="stable")]
                found.append([{"distance": d, "ref": r, "copies": c} for d, r, c in zip(np.sqrt(row[which]).tolist(), ids[which].tolist(), copies[which].tolist(), strict=True)])
        return pa.table([queries["id"].slice(0, len(found)), pa.array(found, pa.list_(_NEIGHBOUR))], ["id", "neighbours"])
    return held.groupBy("cell", "piece").cogroup(asked.groupBy("cell", "piece")).applyInArrow(nearest_here, _FOUND)


def nearest(queries: DataFrame, references: DataFrame, k: int) -> DataFrame:
    """For each of the ``queries`` its ``k`` nearest ``references`` by Euclidean distance, exactly.

    Both have an ``id`` (long) and a ``point`` (finite doubles). References are
    distinct points and have ``copies``, the rows that share the point. Returns
    ``id`` and ``neighbours``, the closest first: ``distance``, ``ref`` (the
    reference's id) and ``copies``. All are listed if there are fewer than ``k``;
    without references, no query is returned.
    """
    references = references.select("id", "point", F.col("copies").cast("long").alias("copies")).checkpoint()
    n = references.count()
    if not n:
        return references.select("id", F.lit(None).cast("array<struct<distance:double,ref:long,copies:long>>").alias("neighbours"))
    depth = max(0, min(DEPTH, math.ceil(math.log2(n / CELL_POINTS))))
    sample = references.select("point").sample(min(1.0, SAMPLE / n), 1).limit(SAMPLE).collect() if depth else []
    dims, cuts = cut_cells(np.array([r.point for r in sample]) if sample else np.zeros((0, 1)), depth)
    references = references.mapInArrow(_into_cells(dims, cuts), "id long, point array<double>, copies long, cell long").checkpoint()
    size = len(references.first().point)
    ends = [F.array(*[end(F.col("point")[d]) for d in range(size)]).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
    boxes = references.groupBy("cell").agg(*ends).collect()  # at most 2 ** DEPTH cells
    cells, low, high = (np.array([r[c] for r in boxes]) for c in ("cell", "low", "high"))

    route = "id long, point array<double>, cell long"
    at_home = queries.select("id", "point").mapInArrow(_to_boxes(cells, low, high, True), route).checkpoint()
    first = _search(references, at_home, k).checkpoint()
    full = F.size("neighbours") == k
    reach = first.select("id", F.when(full, F.element_at("neighbours", -1).distance).otherwise(float("inf")).alias("reach"))
    others = at_home.join(reach, "id").mapInArrow(_to_boxes(cells, low, high, False), route)
    both = first.unionByName(_search(references, others.checkpoint(), k))
    return both.groupBy("id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k).alias("neighbours"))  # k for each cell at most
