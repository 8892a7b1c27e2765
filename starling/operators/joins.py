"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``(df, True)`` marked for broadcast when it has at most ``max_rows`` rows.

    Otherwise ``(df, False)`` unchanged, leaving Spark a shuffle join (with
    adaptive skew splitting) instead.  The count runs one cheap job, so call
    this on small, stored or cached sides only.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False
