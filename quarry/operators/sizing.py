"""Size-checked broadcasting.

A side is broadcast only after its row count is measured against a bound;
above the bound the plan keeps a shuffled join.  Callers pass frames that are
cheap to count: read from a written table, or derived from the incoming batch
rather than from the accumulated history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df



def broadcast_if_bounded(df: DataFrame, bound: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when ``bound`` (which has at least as many rows) is small.

    Useful when ``df`` is a distinct or aggregate of ``bound``: counting the
    plain input is a cheap scan, while counting ``df`` would run its shuffle.
    """
    if bound.count() <= max_rows:
        return F.broadcast(df)
    return df
