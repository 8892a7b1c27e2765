"""Exactly-once micro-batch outputs for ``foreachBatch``.

Spark re-runs a micro-batch with the same id and the same input after a
failure, so a sink is exactly-once when writing a batch twice leaves the
same files.  Each sink writes a batch into its own ``batch_id=<n>`` folder
with overwrite, and readers combine the folders:

* :class:`AppendLog` - the table is the union of all batch outputs.
* :class:`UpsertLog` - batches carry the full current value of every key they
  touched (update output mode); the table is, per key, the row of the latest
  batch.  Old batch folders can be compacted into a snapshot at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class AppendLog:
    def __init__(self, root: str, partition_by: tuple[str, ...] = ()):
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    def write(self, batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/batch_id={batch_id:012d}")

    def read(self, spark: SparkSession, schema: str, batches: list[int] | None = None) -> DataFrame:
        """All batch outputs, or only those of ``batches``, which no other folder is listed for.

        The ``batch_id`` folder column is kept only if ``schema`` names it.
        """
        paths = [self.root] if batches is None else [f"{self.root}/batch_id={b:012d}" for b in batches]
        try:
            rows = spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        except AnalysisException:
            return spark.createDataFrame([], schema)
        return rows if "batch_id" in schema else rows.drop("batch_id")


class UpsertLog(AppendLog):
    def __init__(self, root: str, keys: list[str], partition_by: tuple[str, ...] = ()):
        super().__init__(root, partition_by)
        self.keys = keys

    def read(self, spark: SparkSession, schema: str, where=None) -> DataFrame:
        """Latest row per key; ``where`` filters before the reduction (and prunes partitions)."""
        rows = super().read(spark, f"{schema}, batch_id bigint")
        if where is not None:
            rows = rows.where(where)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id" and c not in self.partition_by]
        latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
