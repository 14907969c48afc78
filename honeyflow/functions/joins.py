"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; larger ones are
# left to adaptive execution, which picks a broadcast or a sort-merge join from
# their measured size at run time.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def small_rows(df: DataFrame, max_rows: int) -> list | None:
    """The rows of ``df`` if it has at most ``max_rows`` of them, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
