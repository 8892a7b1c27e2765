"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that keep state between runs (stored summaries, applied-file logs,
stream progress) or that cut long lineages write below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting names shared storage;
the library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state, registered with the context.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  When neither is set, a ``_checkpoints`` folder below the
    session's warehouse directory is used: that is the table storage the
    cluster is configured with, so it is shared as well.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh (or named) folder for one job's outputs below the checkpoint root."""
    return f"{checkpoint_root(spark)}/starling/{job}/{run_id or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the re-read plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
