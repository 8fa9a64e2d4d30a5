"""Broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row bound for which a join side is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when ``row_bound`` (an upper bound on its rows) fits.

    ``row_bound`` must come from a cheap count of a table that bounds the side,
    such as a metadata or lookup table.  Above the limit the join stays a
    shuffle join, and adaptive execution can still switch it at run time.
    """
    return F.broadcast(small) if row_bound <= max_rows else small
