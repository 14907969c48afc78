"""Align the tokens of two tokenizers, and score each link by how common it is.

Both tokenizers cut the same bytes, so wherever both have a token end, the text
falls into groups: the tokens on either side of a group cover the same bytes and
are linked. To carry a model over to the other vocabulary, one wants to know in
how many documents a pair of tokens is linked.

That takes an inverted index. Tasks number their documents in blocks and keep,
for every pair, a compressed bitmap of the documents that link it, with further
bitmaps (planes) for the binary digits of how often they do. Population counts
of the bitmaps, added up over all blocks, are the pairs' document counts. These
go back to the blocks, where the bitmaps say which documents they score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.llm.byte_pairs import encoding, pieces, read_vocabulary, token_bytes
from honeyflow.session import materialize
from honeyflow.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
BATCH_CHARS = 1 << 20  # characters aligned at a time; a longer text is a batch of its own
BLOCK_DOCS = 65_536
BLOCK_PAIRS = 2_000_000  # a block ends when its documents have so many pairs
LARGE_GROUP = 4_096  # links; groups with more are counted by distinct tokens
ID_BITS = 20  # vocabularies have up to a million tokens

# One 64-document word of a pair's bitmap: plane 0 tells which documents link the
# pair, planes 1, 2, ... hold the binary digits of how many more times they do.
_WORD = np.dtype([("plane", "u1"), ("at", "<u2"), ("bits", "<u8")])

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


@lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, model: bytes):
    """Tokenizer and tokens' bytes of both vocabularies."""
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = {rank: token for token, rank in token_bytes(ranks).items()}
    text_a = [table.get(i, b"") for i in range(max(table) + 1)]
    text_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(b))]
    return encoding(ranks), b, text_a, text_b


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.arange(0)
    return values[first], np.diff(np.append(first, len(values)))


class Alignment:
    """Groups and links of some documents' tokens, given each document's token ids and the tokens' lengths in bytes."""

    def __init__(self, ids: tuple[list, list], lengths: tuple[np.ndarray, np.ndarray]):
        self.n_docs = len(ids[0])
        self.counts = [np.array([len(x) for x in side], np.int64) for side in ids]
        self.ids = [np.concatenate([np.arange(0), *side]).astype(np.int64) for side in ids]
        ends = [np.cumsum(size[own]) for own, size in zip(self.ids, lengths, strict=True)]
        seen = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, np.int8)
        for end in ends:
            seen[end] += 1
        self.last = [seen[end] == 2 for end in ends]  # tokens that end a group
        self.group = [np.cumsum(last) - last for last in self.last]
        n = int(self.last[0].sum())
        self.size = [np.bincount(group, minlength=n) for group in self.group]
        self.doc = np.repeat(np.arange(self.n_docs), self.counts[0])[self.last[0]]  # of each group
        self.links = self.size[0] * self.size[1]

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(self.n_docs, np.int64)
        np.add.at(out, self.doc, values)
        return out

    def texts(self, names: tuple[list[str], list[str]]) -> list[str]:
        """Each document's groups as text, like ``12,7|5;9|31,4``; ``names`` hold each id with its separators."""
        before = [np.cumsum(size) - size for size in self.size]
        place = [np.arange(len(self.ids[0])) + before[1][self.group[0]], np.arange(len(self.ids[1])) + (before[0] + self.size[0])[self.group[1]]]
        names_a, names_b = names
        code = np.empty(len(self.ids[0]) + len(self.ids[1]), np.int64)
        code[place[0]] = self.ids[0] * 2 + self.last[0]
        code[place[1]] = self.ids[1] * 2 + self.last[1] + len(names_a)
        both = names_a + names_b
        cuts = np.cumsum(np.append(0, self.counts[0] + self.counts[1]))
        return ["".join(map(both.__getitem__, code[a:b].tolist()))[:-1] for a, b in zip(cuts, cuts[1:])]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs of each document as ``doc, id, id`` in one number, in order, and how often each is linked."""
        first = np.cumsum(self.size[1]) - self.size[1]
        small = self.links <= LARGE_GROUP
        a = np.flatnonzero(small[self.group[0]])
        partners = self.size[1][self.group[0][a]]
        of_a = np.repeat(a, partners)
        nth = np.arange(len(of_a)) - np.repeat(np.cumsum(partners) - partners, partners)
        group = self.group[0][of_a]
        found = [_counted(self._key(self.doc[group], self.ids[0][of_a], self.ids[1][first[group] + nth]))]
        for g in np.flatnonzero(~small):
            own = [_counted(ids[group == g]) for ids, group in zip(self.ids, self.group, strict=True)]
            found.append((self._key(self.doc[g], own[0][0][:, None], own[1][0]).ravel(), np.outer(own[0][1], own[1][1]).ravel()))
        if len(found) == 1:
            return found[0]
        keys, times = map(np.concatenate, zip(*found, strict=True))
        distinct, where = np.unique(keys, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, where, times)
        return distinct, total

    @staticmethod
    def _key(doc, a, b):
        return (doc << 2 * ID_BITS) | (a << ID_BITS) | b


def _align(ranks: bytes, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder_a, coder_b, text_a, text_b = _vocabularies(ranks, model)
        lengths = tuple(np.array([len(x) for x in text]) for text in (text_a, text_b))
        names = tuple([f"{i}{mark}" for i in range(len(text)) for mark in marks] for text, marks in ((text_a, ",|"), (text_b, ",;")))

        def aligned(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
            ids = ([], [])
            for text in texts:
                whole = " " + text
                a = np.concatenate([np.arange(0), *[coder_a.encode_ordinary(x) for x in pieces(whole)]]).astype(np.int64)
                b = coder_b.encode(text) if text else []
                same = text and b"".join(map(text_b.__getitem__, b)) == whole.encode()
                ids[0].append(a if same else [])
                ids[1].append(b if same else [])
            found = Alignment(ids, lengths)
            keys, times = found.pairs()
            cuts = np.searchsorted(keys, np.arange(len(texts) + 1) << 2 * ID_BITS)
            keys, times = keys & ((1 << 2 * ID_BITS) - 1), times.astype(np.uint32)
            split = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (keys, times)]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), *map(pa.array, (*found.counts, found.per_doc(np.ones_like(found.doc)), found.per_doc(found.links))),
                 pa.array(found.texts(names), pa.string()), *split],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

        for batch in batches:
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield aligned(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
            if texts:
                yield aligned(doc_ids, texts)
    return run


def align_tokens(documents: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Each document's tokens in both vocabularies, in linked groups.

    ``ranks`` are the contents of a byte-level tokenizer's rank file (A), which
    gets the text after a space; ``model`` those of a piece tokenizer's model
    file (B), which puts a space there itself. Strings of special tokens are
    plain text. Returns ``doc_id``, the numbers of tokens, groups and links
    (``n_a``, ``n_b``, ``n_groups``, ``n_links``), ``groups`` as text, like
    ``12,7|5;9|31,4``, and for ``score_links`` the distinct pairs as ``pairs``
    and ``times``. A null or empty text, or one that B doesn't give back byte by
    byte, has no tokens. Repeated rows are documents of their own.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(ranks, model), _ALIGNED)


def _bitmaps(rows: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """The inverted index of a block: one row per pair, with its number of documents and its bitmap."""
    order = np.argsort(pairs, kind="stable")
    rows, pairs, more = rows[order], pairs[order], times[order].astype(np.int64) - 1
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.arange(0)
    number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(pairs))))
    words, owners = [], []
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        held = np.flatnonzero(more >> (plane - 1) & 1) if plane else np.arange(len(rows))
        at = number[held] << 10 | rows[held] >> 6
        start = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.arange(0)
        word = np.zeros(len(start), _WORD)
        word["plane"], word["at"] = plane, at[start] & 1023
        word["bits"] = np.bitwise_or.reduceat(np.uint64(1) << (rows[held] & 63).astype(np.uint64), start) if len(start) else 0
        words.append(word)
        owners.append(at[start] >> 10)
    words, owners = np.concatenate(words), np.concatenate(owners)
    docs = np.bincount(owners, np.where(words["plane"] == 0, np.bitwise_count(words["bits"]), 0), len(first)).astype(np.int64)
    words = words[np.argsort(owners, kind="stable")]
    cuts = np.append(0, np.cumsum(np.bincount(owners, minlength=len(first)))) * _WORD.itemsize
    bitmaps = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(words.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(pairs[first]), pa.array(docs), bitmaps], ["pair", "docs", "bitmap"])


def _index(schema: pa.Schema):
    """Documents with their block and row, and the bitmaps of each block; each kind of row leaves the other's columns null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, held, size, row = TaskContext.get().partitionId() << 33, [], 0, 0

        def out(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in schema], schema=schema)

        def flush() -> pa.RecordBatch:
            found = _bitmaps(*map(np.concatenate, zip(*held, strict=True)))
            return out(dict(zip(found.schema.names, found.columns, strict=True)), found.num_rows)

        for batch in batches:
            at = 0
            while at < batch.num_rows:
                start, first_row = at, row
                while at < batch.num_rows and row < BLOCK_DOCS and size < BLOCK_PAIRS:
                    pairs = np.frombuffer(batch.column("pairs")[at].as_py(), np.int64)
                    held.append((np.full(len(pairs), row), pairs, np.frombuffer(batch.column("times")[at].as_py(), np.uint32)))
                    at, row, size = at + 1, row + 1, size + len(pairs)
                part = batch.slice(start, at - start)
                columns = {name: part.column(name) for name in part.schema.names if name not in ("pairs", "times")}
                yield out(columns | {"row": pa.array(np.arange(first_row, row))}, at - start)
                if row == BLOCK_DOCS or size >= BLOCK_PAIRS:
                    yield flush()
                    block, held, size, row = block + 1, [], 0, 0
        if held:
            yield flush()
    return run


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, from a block's bitmaps and its pairs' counts, what each of its documents scores."""
    block, best, total = None, np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)

    def scores() -> pa.RecordBatch:
        rows = np.flatnonzero(total)
        out = [np.full(len(rows), block or 0), rows, best[rows], total[rows]]
        best[:], total[:] = 0, 0
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in out], ["block", "row", "n_best", "count_sum"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if blocks[a] != block:
                if block is not None:
                    yield scores()
                block = blocks[a]
            bitmaps = batch.column("bitmap")[a:b].to_pylist()
            words = np.frombuffer(b"".join(bitmaps), _WORD)
            owner = np.repeat(np.arange(a, b), [len(x) // _WORD.itemsize for x in bitmaps])
            times = np.int64(1) << np.maximum(words["plane"].astype(np.int64) - 1, 0)
            at, bit = np.nonzero(np.unpackbits(np.ascontiguousarray(words["bits"]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            rows = words["at"][at].astype(np.int64) * 64 + bit
            np.add.at(total, rows, (times * batch.column("count").to_numpy()[owner])[at])
            np.add.at(best, rows, (times * batch.column("best").to_numpy(zero_copy_only=False)[owner])[at])
    if block is not None:
        yield scores()


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` documents with ``n_best`` and ``count_sum`` instead of ``pairs`` and ``times``.

    The count of a pair of tokens is the number of documents in which it is
    linked. ``count_sum`` adds up the counts of all links of a document, and
    ``n_best`` is how many links have the highest count that their A token has
    with any B token, ties included. Documents without links get zeros. Other
    columns are kept, but for clashing names: ``block``, ``row``, ``pair``,
    ``docs``, ``bitmap``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]
    added = StructType.fromDDL("block long, row long, pair long, docs long, bitmap binary")
    schema = StructType(kept + added.fields)
    index = materialize(aligned.mapInArrow(_index(to_arrow_schema(schema)), schema), "token-links", "zstd")
    bitmaps = index.where("pair is not null").select("block", "pair", "docs", "bitmap")
    counts = bitmaps.groupBy("pair").agg(F.sum("docs").alias("count"))
    of_a = Window.partitionBy(F.shiftright("pair", ID_BITS))  # at most one row per token of B
    counts = counts.select("pair", "count", (F.col("count") == F.max("count").over(of_a)).alias("best"))
    scores = (bitmaps.drop("docs").join(counts, "pair").drop("pair").repartition("block").sortWithinPartitions("block")
              .mapInArrow(_score, "block long, row long, n_best long, count_sum long"))
    documents = index.where("row is not null").select("block", "row", *[f.name for f in kept])
    zero = F.lit(0).cast("long")
    return documents.join(scores, ["block", "row"], "left").select(
        *[f.name for f in kept], F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token links of all documents between the two default vocabularies, with a digest of the groups."""
    aligned = align_tokens(read_table(spark, root, "documents"), read_vocabulary(), read_vocabulary(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
