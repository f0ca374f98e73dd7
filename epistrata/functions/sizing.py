"""Size checks that guard broadcasts and driver-side lists.

A broadcast copies a table to every executor, so it is only safe for data with a proven bound.
These helpers count at most ``limit + 1`` rows (a cheap, bounded job) and choose the broadcast or
the driver-side list only under the limit; above it the callers fall back to a shuffle plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Rows a lookup may hold and still be broadcast. A lookup row here is a handful of columns, so
# this stays far below the executors' memory.
BROADCAST_ROWS = 1_000_000

# Values a driver-side list (an IN filter or a literal array) may hold.
LITERAL_VALUES = 10_000


def is_small(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else ``df`` unchanged.

    Unchanged means the join falls back to a shuffle join planned by Spark.
    """
    return F.broadcast(df) if is_small(df, limit) else df


def small_rows(df: DataFrame, limit: int = LITERAL_VALUES) -> list[Row] | None:
    """The rows of ``df`` when it has at most ``limit`` of them, else None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
