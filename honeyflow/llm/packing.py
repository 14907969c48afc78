"""Pack documents into training windows of several context lengths, without padding.

Attention costs grow with the square of the context, so short documents are
best trained in short windows. Context lengths are powers of two. A document
longer than the longest context fills whole windows of it; what is left of it
is routed to the shortest context that holds it. Contexts are packed from the
longest to the shortest: a window starts with the longest text that waits, and
its gap is filled with the longest waiting texts that fit, from whatever shorter
context. When none fits, the next text is cut, so that every window is full.

Windows are dealt to training steps. A step has one context length and a fixed
number of tokens, and the steps of a group get about the same attention cost.

Each task packs its own part of the corpus while it tokenises it. Nothing is
shuffled, and a task holds a bounded number of texts however many it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.llm.byte_pairs import encoding, pieces, read_vocabulary
from honeyflow.sources.tables import read_table

CONTEXTS = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
STEP_TOKENS = 65_536  # tokens in a training step
STEP_GROUP = 8  # steps that are balanced against each other
WAITING = 4096  # texts that a task holds back to choose from

WINDOW = ("sequence_id long, context int, step long, "
          "parts array<struct<doc_id:long,start:long,length:long,offset:long,doc_tokens:long>>, tokens binary")
_PART = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "offset", "doc_tokens")])


class Waiting:
    """Texts that wait for a place, by length. A text is ``(tokens, doc_id, start, doc_tokens)``."""

    def __init__(self, longest: int):
        self.by_length: list[list] = [[] for _ in range(longest + 1)]
        self.lengths = 0  # bit n: a text of n tokens waits
        self.count = 0

    def add(self, text: tuple) -> None:
        size = len(text[0])
        self.by_length[size].append(text)
        self.lengths |= 1 << size
        self.count += 1

    def take(self, room: int) -> tuple | None:
        """The longest text of up to ``room`` tokens."""
        size = (self.lengths & ((2 << room) - 1)).bit_length() - 1
        if size < 1:
            return None
        text = self.by_length[size].pop()
        if not self.by_length[size]:
            self.lengths ^= 1 << size
        self.count -= 1
        return text

    def fill(self, contexts: tuple[int, ...]) -> tuple[int, list[tuple]]:
        """The next window: its context and texts. It is full unless no text is left."""
        longest = contexts[-1]
        texts = [self.take(longest)]
        context = next(c for c in contexts if c >= len(texts[0][0]))
        room = context - len(texts[0][0])
        while room and self.count:
            text = self.take(room)
            if text is None:  # all are longer: cut one, and let the rest of it wait
                tokens, doc_id, start, total = self.take(longest)
                self.add((tokens[room:], doc_id, start + room, total))
                text = (tokens[:room], doc_id, start, total)
            texts.append(text)
            room -= len(text[0])
        return (longest if room else context), texts


def balanced(costs: list[int], steps: int) -> np.ndarray:
    """A step for each window: dealt out from the dearest to the cheapest, back and forth."""
    turn, at = np.divmod(np.arange(len(costs)), steps)
    out = np.empty(len(costs), np.int64)
    out[np.argsort(-np.array(costs), kind="stable")] = np.where(turn % 2, steps - 1 - at, at)
    return out


def _pack(ranks: bytes, contexts: tuple[int, ...], end: int):
    longest = contexts[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first_id = TaskContext.get().partitionId() << 33
        coder, waiting = encoding(ranks), Waiting(longest)
        packed: dict[int, list] = {c: [] for c in contexts}
        made = {"windows": 0, "steps": 0}

        def deal(context: int) -> pa.RecordBatch:
            """The windows packed for ``context``, with their steps."""
            windows, size = packed[context], STEP_TOKENS // context
            packed[context] = []
            step = balanced([sum(len(t[0]) ** 2 for t in w) for w in windows], -(-len(windows) // size))
            parts = []
            for texts in windows:
                offsets = np.cumsum([0, *[len(t[0]) for t in texts]]).tolist()
                parts.append([{"doc_id": d, "start": s, "length": len(t), "offset": o, "doc_tokens": n}
                              for (t, d, s, n), o in zip(texts, offsets, strict=False)])
            ids = first_id + made["windows"] + np.arange(len(windows))
            steps = first_id + made["steps"] + step
            made["windows"] += len(windows)
            made["steps"] += int(step.max()) + 1
            tokens = [np.concatenate([t[0] for t in w]).astype("<u4").tobytes() for w in windows]
            arrays = [pa.array(ids), pa.array([context] * len(windows), pa.int32()), pa.array(steps), pa.array(parts, pa.list_(_PART)), pa.array(tokens, pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, ["sequence_id", "context", "step", "parts", "tokens"])

        def place(context: int, texts: list[tuple]) -> Iterator[pa.RecordBatch]:
            packed[context].append(texts)
            if len(packed[context]) == STEP_GROUP * STEP_TOKENS // context:
                yield deal(context)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                coded = [coder.encode_to_numpy(x, allowed_special="all") for x in pieces(text.as_py() or "")]
                tokens = np.concatenate([*coded, [end]]).astype(np.uint32)
                total = len(tokens)
                whole = total - total % longest
                for at in range(0, whole, longest):
                    yield from place(longest, [(tokens[at:at + longest], doc_id, at, total)])
                if whole < total:
                    waiting.add((tokens[whole:].copy(), doc_id, whole, total))
                while waiting.count > WAITING:
                    yield from place(*waiting.fill(contexts))
        while waiting.count:
            yield from place(*waiting.fill(contexts))
        for context in contexts:
            if packed[context]:
                yield deal(context)
    return run


def pack_documents(documents: DataFrame, ranks: bytes, contexts: tuple[int, ...] = CONTEXTS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack the tokens of all ``documents``, each closed by ``end``, into windows of the given ``contexts``.

    Returns one row per window: ``sequence_id``, ``context``, the training
    ``step`` that it belongs to, ``tokens`` (little-endian 32-bit ids, without
    padding) and its ``parts`` in order. A part says which tokens of which
    document stand at which ``offset``. Every window is full, but for the last
    one of each input partition, which is to be padded to the longest context.

    ``ranks`` are the contents of a tokenizer's rank file. Null and empty texts
    are documents of the one token ``end``, repeated rows are documents of their
    own, a null ``doc_id`` stays null, and other columns are ignored. No
    documents give no windows. A window's id depends on its input partition.
    """
    contexts = tuple(sorted(contexts))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(ranks, contexts, end), WINDOW)


def packed_parts(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of each document went, with a checksum of each part."""
    windows = pack_documents(read_table(spark, root, "documents"), read_vocabulary())

    def part(p):
        own = F.substring("tokens", (p.offset * 4 + 1).cast("int"), (p.length * 4).cast("int"))
        return F.struct(p.doc_id.alias("doc_id"), p.start.alias("start"), p.length.alias("length"), F.crc32(own).alias("ids_crc32"),
                        p.doc_tokens.alias("doc_tokens"), F.col("sequence_id"), p.offset.alias("offset"), F.col("context"), F.col("step"))
    return windows.select(F.inline(F.transform("parts", part)))
