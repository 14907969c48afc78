"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def remainder(doc_id: Column, n: int) -> Column:
    """CRC-32 of the id written as text, modulo ``n``: a split that never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def document_key() -> Column:
    """Identifies a row of documents by its id and text; only equal rows share it."""
    return F.xxhash64("doc_id", "text")


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Regroup Arrow batches that are sorted by ``key`` so that no key spans two chunks.

    Yields columns as numpy arrays. At most one batch and the rows of one key
    are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield _columns([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {name: table.column(name).to_numpy() for name in table.column_names}


def keep_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with only the columns of ``like``, in their order."""
    return df.select(*[F.col(f"`{c}`") for c in like.columns])
