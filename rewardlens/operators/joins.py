"""Join helpers.

Dimension tables here grow with the data, so no side is assumed small.  A
side is broadcast only after counting it; beyond the bound the join stays a
shuffle join, which adaptive execution may still turn into a broadcast from
measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast.  The sides passed here are a
# few integer and short text columns wide, so this keeps a broadcast to a few
# tens of megabytes.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs one job over ``df`` only; it stops early via ``limit`` so
    a large side costs no more than reading ``max_rows + 1`` rows.
    """
    if max_rows <= 0:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
