"""Plain Parquet tables that jobs update where they lie.

A stored table is partitioned by ``bucket``, a hash of its key.  An update reads
and rewrites only the partitions that hold its keys, with Spark's dynamic
partition overwrite, so its cost follows the delivery and not the table.  Every
update here gives the same table when it is repeated, so a job that was stopped
midway is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.runtime import cut_lineage

BUCKETS = 64


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def update_stored(rows: DataFrame, path: str, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Bring ``rows`` into the table at ``path`` and return the stored table.

    ``combine(stored, rows)`` gives the new content of the touched partitions; it sees
    all stored rows with the keys of ``rows``, and some others, which it has to keep.
    """
    spark, bucket = rows.sparkSession, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    stored = read_stored(spark, path)
    if stored is not None:
        rows = cut_lineage(rows)
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # one small number for each bucket at most
        held = stored.where(F.col("bucket").isin(touched)).select(rows.columns)
        rows = cut_lineage(combine(held, rows))  # the rows may not come from the files that are overwritten
    placed = rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    written = read_stored(spark, path)
    return rows if written is None else written.select(rows.columns)


def replace_keys(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A ``combine`` that puts new rows in place of all stored rows with the same key."""
    return lambda stored, rows: stored.join(rows.select(key).distinct(), key, "left_anti").unionByName(rows)
