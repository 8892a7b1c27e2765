"""Small relational building blocks that the jobs compose.

Each is a thin, named use of one DataFrame call, kept so that scripts read
as the steps they perform (rename, project, filter, set difference, top-k).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the name count must match the column count."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns but {len(names)} names")
    return df.toDF(*names)


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select, reorder and alias columns."""
    return df.select(*columns)


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a literal column, such as the target viewer id on every candidate row."""
    return df.withColumn(name, F.lit(value))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a literal (pushed down to Parquet scans)."""
    return df.where(F.col(column) == value)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding NULL or NaN in any (or any listed) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (partial aggregation before the shuffle)."""
    return df.select(column).distinct()


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference by position: duplicates removed, NULLs equal (``EXCEPT DISTINCT``)."""
    return left.subtract(right)


def top_k(df: DataFrame, score: str, n: int, tie_break: str) -> DataFrame:
    """The n rows with the highest score, ties to the lower ``tie_break`` value.

    Plans as a per-partition top-n merged once, never a full sort.
    """
    return df.orderBy(F.desc(score), F.asc(tie_break)).limit(n)


def attach_titles(scored: DataFrame, items: DataFrame, key: str = "item_id") -> DataFrame:
    """Left join on the item key keeping the scored side's rows; unmatched rows get a NULL title."""
    return scored.join(items.select(key, "title"), key, "left")


def mapped_sum(df: DataFrame, column: str, f: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """One row with the sum of ``f(column)``; NULLs are skipped and no rows give 0."""
    return df.agg(F.coalesce(F.sum(f(F.col(column))), F.lit(0)).alias("sum"))


def series(spark: SparkSession, begin, end, step=1) -> DataFrame:
    """Ascending half-open series [begin, end) as one column ``value``.

    No rows when begin >= end; a non-positive step is rejected otherwise.
    Elements are ``begin + i * step`` (multiplied, not accumulated), so a
    fractional series does not drift.
    """
    if begin >= end:
        return spark.range(0).select(F.lit(begin).alias("value")).limit(0)
    if step <= 0:
        raise ValueError("step must be positive when begin < end")
    import math

    count = math.ceil((end - begin) / step)
    return spark.range(count).select((F.lit(begin) + F.col("id") * F.lit(step)).alias("value"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows as a table (sort first for a stable preview)."""
    return df.limit(n)
