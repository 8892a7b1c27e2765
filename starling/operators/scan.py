"""Ordered running computations per key that stay parallel when one key is huge.

A window partitioned by a key sends every row of that key to one task.  A
movie or viewer holding a large share of all rows would then be sorted by a
single task.  :func:`ordered_running_totals` instead partitions the window by
(key, time bucket), where the bucket is derived from the leading order column
and is monotone in the order, so a hot key is spread over as many tasks as it
has buckets.  Per-bucket totals (one row per key and bucket) are combined with
a small second window into offsets, which a join on (key, bucket) adds back.
The join reuses the window's hash partitioning, so the big side is shuffled
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_running_totals(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    value: str | None = None,
    max_value: str | None = None,
) -> DataFrame:
    """Append ``seq``, ``prev_first`` and, with ``value``, ``running_sum`` per key in ``order``.

    ``seq`` is the 1-based position of the row within its key, ``prev_first``
    the previous row's value of ``order[0]`` (NULL for the first row) and
    ``running_sum`` the sum of ``value`` over that row and all earlier rows;
    with ``max_value``, ``running_max`` is the greatest non-null value of
    that column so far (a forward fill when the column only grows).
    ``bucket`` must be non-decreasing along ``order`` within a key, for
    example the day of a timestamp that leads the order.  Rows with NULL in
    ``order[0]`` must be filtered out by the caller.
    """
    lead_col = order[0]
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    cumulative = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = staged.select(
        "*",
        F.row_number().over(local).alias("_local_seq"),
        F.lag(lead_col).over(local).alias("_local_prev"),
        *([F.sum(value).over(cumulative).alias("_local_sum")] if value else []),
        *([F.max(max_value).over(cumulative).alias("_local_max")] if max_value else []),
    )
    totals = staged.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(lead_col).alias("_last"),
        *([F.sum(value).alias("_s")] if value else []),
        *([F.max(max_value).alias("_m")] if max_value else []),
    )
    earlier = Window.partitionBy(key).orderBy("_bucket")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.lag("_last").over(earlier).alias("_prev_last"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s")] if value else []),
        *([F.max("_m").over(before).alias("_off_m")] if max_value else []),
    )
    joined = with_local.join(offsets, [key, "_bucket"])
    out = joined.withColumn("seq", (F.col("_local_seq") + F.col("_off_n")).cast("bigint")).withColumn(
        "prev_first", F.coalesce(F.col("_local_prev"), F.col("_prev_last"))
    )
    if value:
        out = out.withColumn("running_sum", F.col("_local_sum") + F.col("_off_s"))
    if max_value:
        out = out.withColumn("running_max", F.greatest(F.col("_local_max"), F.col("_off_m")))
    return out.drop(
        "_bucket", "_local_seq", "_local_prev", "_local_sum", "_local_max", "_off_n", "_prev_last", "_off_s", "_off_m"
    )
