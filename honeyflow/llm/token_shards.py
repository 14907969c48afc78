"""Write a corpus as token ids in training order.

Documents are tokenised and packed end to end into sequences of one length. A
keyed permutation of the sequence numbers gives each sequence its slot in the
training order, without sorting or a table of random numbers: a Feistel network
permutes the next power of four, and numbers that land outside are permuted
again until they fall inside. Shards own ranges of slots and are written as
records of one size, so a reader finds any slot by arithmetic, reads shards from
front to back, and resumes from a slot number alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.session import materialize, run_dir
from honeyflow.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256
LENGTH = 2048  # tokens in a sequence
SHARD = 16_384  # sequences in a shard
STRIDE = 2 * LENGTH + 1  # bytes of a record: 16-bit little-endian ids and a line feed
KEY = 0x5EED_1DEA
PIECE = 1 << 20  # characters tokenised at a time

RECORD = np.dtype([("tokens", "<u2", LENGTH), ("end", "u1")])


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def encode(ranks: bytes, text: str) -> np.ndarray:
    """Token ids of ``text``. Long texts go in pieces cut before white space, where no token can cross."""
    out, at = [], 0
    while len(text) - at > PIECE:
        to = at + PIECE
        while to < len(text) and not (text[to].isspace() and not text[to - 1].isspace()):
            to += 1
        out += tokenizer(ranks).encode_ordinary(text[at:to])
        at = to
    return np.array(out + tokenizer(ranks).encode_ordinary(text[at:]), np.uint16)


def permute(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """A permutation of 0 .. ``n`` - 1, fixed by ``key``, applied to ``numbers``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(4):
            x = (right + np.uint64((key + r * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(29))) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


_PACKED = "part int, nr long, n_tokens int, doc_ids array<long>, tokens binary"


def _pack(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, nr = TaskContext.get().partitionId(), 0
        held, size, docs, rows = [], 0, [], []

        def flush() -> pa.RecordBatch:
            cols = list(zip(*rows, strict=True)) or [[]] * 4
            rows.clear()
            kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
            arrays = [pa.array(c, k) for c, k in zip(cols, kinds, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([part] * len(arrays[0]), pa.int32()), *arrays], ["part", "nr", "n_tokens", "doc_ids", "tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(ranks, text.as_py() or ""), np.uint16(END_OF_TEXT))
                held.append(ids)
                docs.append(doc_id)
                size += len(ids)
                if size >= LENGTH:
                    flat = np.concatenate(held)
                    for at in range(0, size - LENGTH + 1, LENGTH):
                        rows.append((nr, LENGTH, docs, flat[at:at + LENGTH].tobytes()))
                        nr, docs = nr + 1, [doc_id]
                        if len(rows) >= 1000:
                            yield flush()
                    rest = flat[size - size % LENGTH:]
                    held, size, docs = [rest], len(rest), docs if len(rest) else []
        if size:
            flat = np.concatenate([*held, np.full(LENGTH - size, END_OF_TEXT, np.uint16)])
            rows.append((nr, size, docs, flat.tobytes()))
        yield flush()
    return run


def _placed(packed: DataFrame, offsets: dict[int, int], n: int, key: int) -> DataFrame:
    """``packed`` with the ``slot`` of each sequence instead of its number in its part; tokens travel compressed."""
    names = [c for c in packed.columns if c not in ("part", "nr")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = np.array([offsets[p] for p in batch.column("part").to_pylist()], np.int64)
            slots = permute(before + batch.column("nr").to_numpy(), n, key)
            rest = {c: batch.column(c) for c in names}
            if "tokens" in rest:
                squeeze = zstandard.ZstdCompressor(3, write_content_size=False)
                rest["tokens"] = pa.array([squeeze.compress(x) for x in rest["tokens"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots), *rest.values()], ["slot", *names])

    kinds = {"n_tokens": "int", "doc_ids": "array<long>", "tokens": "binary"}
    return packed.mapInArrow(run, ", ".join(["slot long", *[f"{c} {kinds[c]}" for c in names]]))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spread = zstandard.ZstdDecompressor()
        raw = [spread.decompress(x, 2 * LENGTH) for x in batch.column("tokens").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("slot"), pa.array(raw, pa.binary())], ["slot", "tokens"])


def write_token_shards(documents: DataFrame, path: str, ranks: bytes, key: int = KEY) -> DataFrame:
    """Write ``documents`` as token shards below ``path``; return where every sequence went.

    Shard ``s`` is the one file in ``path/shard=s``; its record ``r`` (``RECORD``,
    ``STRIDE`` bytes) is slot ``s * SHARD + r`` of the training order. Every
    document ends with ``END_OF_TEXT``, null and empty texts too; the last
    sequence of each input partition is filled up with it. ``ranks`` are the
    contents of a tokenizer's rank file with at most 65,536 tokens.

    Returns per sequence: ``slot``, ``shard``, ``byte_offset``, ``n_tokens``
    (without filling) and the ``doc_ids`` in it, in order. Spark commits each
    shard as a whole, so a lost executor leaves no torn files. No documents give
    no shards.
    """
    packed = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(ranks), _PACKED), "token-sequences", "zstd")
    counts = sorted((r.part, r.n) for r in packed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())  # one row per task
    offsets, n = {}, 0
    for part, size in counts:
        offsets[part], n = n, n + size
    shard = F.floor(F.col("slot") / SHARD).cast("long")
    (_placed(packed.select("part", "nr", "tokens"), offsets, n, key)
     .repartition(max(1, -(-n // SHARD)), shard).mapInArrow(_unpack, "slot long, tokens binary")
     .withColumn("shard", shard).sortWithinPartitions("shard", "slot")
     .select(F.col("tokens").cast("string").alias("value"), "shard")
     .write.partitionBy("shard").option("lineSep", "\n").text(path))
    index = _placed(packed.select("part", "nr", "n_tokens", "doc_ids"), offsets, n, key)
    return index.select("slot", shard.alias("shard"), (F.col("slot") % SHARD * STRIDE).alias("byte_offset"), "n_tokens", "doc_ids")


def read_ranks(folder: str | None = None) -> bytes:
    """The default tokenizer's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token shards to a new folder and list their sequences."""
    return write_token_shards(read_table(spark, root, "documents"), run_dir(spark, "token-shards"), read_ranks())
