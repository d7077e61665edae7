"""Join helpers: broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_broadcast_rows: int = 200_000, bound_by: DataFrame | None = None) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it only if it is proven small.

    The size is checked by counting ``bound_by`` (a table with at least as
    many rows as ``small``, usually its cheap source) or ``small`` itself.
    Above the bound the join is a plain shuffle join, and adaptive execution
    splits skewed keys of the big side.
    """
    n = (small if bound_by is None else bound_by).count()
    if n <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
