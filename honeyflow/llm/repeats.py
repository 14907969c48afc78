"""Remove passages that also stand earlier in the corpus, by suffix arrays of shards.

Two equal strings of 100 bytes have the same smallest hash among their short
substrings. Each document is cut into runs of strings that share this smallest
hash, their anchor, and runs are brought together by it: equal strings always
meet in one shard, whichever documents they come from. Most anchors stand in one
place only, and most of the others in equal runs, whose hashes decide. What is
left are runs that agree in part. Their bytes are sorted into suffix arrays,
shard by shard, by doubling the compared length, as Larsson and Sadakane do:
only suffixes that still have an equal go on to the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.llm.groups import deal_groups
from honeyflow.llm.text import sorted_groups
from honeyflow.session import materialize
from honeyflow.sources.tables import read_table

LENGTH = 100  # bytes that must repeat
GRAM = 32  # bytes of an anchor
SPAN = LENGTH - GRAM + 1  # places for an anchor in a string of LENGTH
PIECE = 1 << 18  # bytes looked at together
LONGEST = 1000  # strings in a run
TILE = 4096

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_POWER = np.multiply.accumulate(np.append(np.uint64(1), np.full(PIECE + LENGTH, _BASE, np.uint64)))
_INVERSE = np.multiply.accumulate(np.append(np.uint64(1), np.full(PIECE + LENGTH, pow(_BASE, -1, 2**64), np.uint64)))
_SELF, _DONE = 1, 2  # flags of a run: may hold equal strings itself; known to repeat


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Smallest or largest value of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        x = best(x[:-size], x[size:])
        size *= 2
    return best(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def _runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first string, number of strings and flags of each run in a piece of text."""
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[data] * _POWER[:len(data)], dtype=np.uint64))
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * _INVERSE[:len(sums) - GRAM])
    low = _slide(grams, SPAN, np.minimum)
    starts = np.append(0, np.flatnonzero(low[1:] != low[:-1]) + 1)
    ends = np.append(starts[1:], len(low))
    padded = np.concatenate([np.zeros(SPAN - 1, np.uint64), low, np.zeros(SPAN - 1, np.uint64)])
    anchors = np.flatnonzero(_slide(padded, SPAN, np.maximum) == grams)
    again = (grams[anchors[1:]] == grams[anchors[:-1]]) & (np.diff(anchors) <= SPAN)
    looped = np.isin(low[starts], grams[anchors[1:][again]]) if again.any() else np.zeros(len(starts), bool)
    if (ends - starts).max() > LONGEST:
        parts = -(-(ends - starts) // LONGEST)
        nr = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends, looped = np.repeat(starts, parts) + nr * LONGEST, np.repeat(ends, parts), np.repeat(looped, parts)
        ends = np.minimum(ends, starts + LONGEST)
    whole = _mix((sums[ends + LENGTH - 1] - sums[starts]) * _INVERSE[starts] + (ends - starts).astype(np.uint64))
    return low[starts], whole, starts, ends - starts, looped * _SELF


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        texts, found = batch.column("text"), []
        for k in np.argsort(ids, kind="stable").tolist():
            data = np.frombuffer(texts[k].as_py() or b"", np.uint8)
            for at in range(0, len(data) - LENGTH + 1, PIECE):
                anchor, whole, start, n, flags = _runs(data[at:at + PIECE + LENGTH - 1])
                found.append((anchor, whole, np.full(len(n), ids[k]), (start + at) << 12 | n << 2 | flags))
        if found:
            anchor, whole, doc, run = map(np.concatenate, zip(*found, strict=True))
            first = np.zeros(len(run), bool)
            first[np.unique(anchor ^ whole * np.uint64(3), return_index=True)[1]] = True  # the others repeat it in this batch
            anchor[~first] = _mix(run[~first].astype(np.uint64) ^ whole[~first])
            run[~first] |= _DONE
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor.view(np.int64), whole.view(np.int64), doc, run)], ["anchor", "whole", "doc", "run"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the runs whose anchor stands elsewhere too; all but the first of equal runs are known to repeat."""
    for rows in sorted_groups(batches, "anchor"):
        anchor, whole, doc, run = (rows[c] for c in ("anchor", "whole", "doc", "run"))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_run = new_anchor | np.append(True, whole[1:] != whole[:-1])
        group = np.cumsum(new_anchor) - 1
        kinds = np.bincount(group, new_run)
        looped = np.bincount(group, run & _SELF)
        run = np.where(new_run, run, run | _DONE)
        keep = (run & _DONE > 0) | (kinds[group] > 1) | (looped[group] > 0)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (anchor, doc, run)], ["anchor", "doc", "run"])


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``starts`` begin strings of ``length`` bytes that begin elsewhere too, and a number for each string.

    The suffixes are sorted by their first 8 bytes, then by 16, 32 and so on;
    those without an equal drop out. Ranks of the last power of two, taken at
    both ends of a string, tell whether all of it is equal.
    """
    size, padded = 8, np.append(data, np.zeros(2 * length, np.uint8))
    words = np.lib.stride_tricks.as_strided(padded, (len(data) + length, 8), (1, 1))
    rank = np.zeros(len(data) + 2 * length, np.int64)
    _, order, count = np.unique(np.ascontiguousarray(words[:len(data)]).view(">u8").ravel(), return_inverse=True, return_counts=True)
    rank[:len(data)] = order
    still = np.flatnonzero(count[order] > 1)
    while 2 * size <= length:
        # A suffix that went on alone keeps its rank; the others get new ones above all old ones.
        pairs, order, count = np.unique(rank[still] << 32 | rank[still + size], return_inverse=True, return_counts=True)
        rank[still] = rank.max() + 1 + order
        still, size = still[count[order] > 1], 2 * size
    pairs = rank[starts] << 32 | rank[starts + length - size]
    _, string, count = np.unique(pairs, return_inverse=True, return_counts=True)
    return np.flatnonzero(count[string] > 1), string


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in sorted_groups(batches, "piece"):
        # A run of a large group stands in several pieces, but is no repeat of itself.
        order = np.lexsort((rows["run"], rows["doc"]))
        new = np.append(True, (np.diff(rows["doc"][order]) != 0) | (np.diff(rows["run"][order]) != 0))
        rows = {name: x[order[new]] for name, x in rows.items()}
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        n = (rows["run"] >> 2) & 1023
        sizes = n + LENGTH - 1
        nr = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)  # of a string in its run
        at = np.repeat(np.cumsum(sizes) - sizes, n) + nr
        doc, start = np.repeat(rows["doc"], n), np.repeat(rows["run"] >> 12, n) + nr
        twice, string = repeated_strings(data, at)
        twice = twice[np.lexsort((start[twice], doc[twice], string[twice]))]
        later = twice[1:][string[twice[1:]] == string[twice[:-1]]]
        later = later[np.lexsort((start[later], doc[later]))]
        cut = np.flatnonzero((np.diff(doc[later]) != 0) | (np.diff(start[later]) > 1)) + 1
        first, last = np.append(0, cut)[:len(later)], np.append(cut, len(later))[:len(later)] - 1
        yield pa.RecordBatch.from_arrays([pa.array(doc[later][first]), pa.array(start[later][first]), pa.array(start[later][last] + LENGTH)], ["doc", "start", "end"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Bytes that repeat earlier text, as overlapping spans ``doc``, ``start`` and exclusive ``end``.

    ``documents`` has unique long ``doc_id`` and binary ``text``. A string of
    ``LENGTH`` bytes repeats if it also starts in a document with a smaller id,
    or earlier in its own.
    """
    runs = documents.mapInArrow(_find_runs, "anchor long, whole long, doc long, run long")
    settled = materialize(runs.repartition("anchor").sortWithinPartitions("anchor", "whole", "doc", "run")
                          .mapInArrow(_settle, "anchor long, doc long, run long"), "repeats")
    start, n = F.shiftright("run", 12), F.shiftright("run", 2).bitwiseAND(F.lit(1023))
    done = F.col("run").bitwiseAND(F.lit(_DONE)) > 0
    known = settled.where(done).select("doc", start.alias("start"), (start + n + LENGTH - 1).alias("end"))
    texts = documents.select(F.col("doc_id").alias("doc"), "text")
    partly = (settled.where(~done).join(texts, "doc")
              .select("anchor", "doc", "run", F.substring("text", (start + 1).cast("int"), (n + LENGTH - 1).cast("int")).alias("bytes")))
    found = deal_groups(materialize(partly, "repeats-partly"), "anchor", "run", TILE, least=1).mapInArrow(_compare, "doc long, start long, end long")
    return known.unionByName(found)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data, at, kept, removed, n = text.as_py() or b"", 0, [], 0, 0
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            for start, end in merged:
                kept.append(data[at:start])
                removed, n, at = removed + end - start, n + 1, end
            out.append((len(data), removed, n, b"".join([*kept, data[at:]])))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, its remaining UTF-8 bytes.

    Removes every byte that a repeated string covers (see ``repeated_spans``),
    judged on the texts as they come in. Null texts count as empty. Rows that
    share a ``doc_id``, or have none, count as one document with their texts in
    order, one per line. As a cut may split a character, ``kept`` is binary.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    if texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        texts = texts.groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
        texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63))))
    texts = texts.select("doc_id", F.col("text").cast("binary").alias("text"))
    spans = materialize(repeated_spans(texts), "repeated-spans").groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = texts.join(spans, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "spans")
    cut = cut.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
