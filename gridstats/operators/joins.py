"""Joins against small per-file or per-batch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is ever broadcast, in rows.  Per-file tables hold one
# short row per landing file, so this covers a few hundred thousand files in
# a few tens of megabytes; beyond it the join shuffles and adaptive execution
# splits skewed partitions.
BROADCAST_MAX_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark df for broadcast when its row count is within max_rows.

    The count stops after max_rows + 1 rows.  The join then computes df again, so
    one that takes a whole scan should be materialised first.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
