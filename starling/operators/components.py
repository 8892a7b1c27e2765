"""Connected components of the viewer-movie rating graph, at several dates in one run.

Every link has a step, from which on it exists.  A component is labelled by its smallest
viewer id, and a node has one label for each step.  Each round gives every movie, for
each step, the smallest label among its viewers then, and every viewer the smallest
label among its movies.  Labels only decrease, so the run ends with the first round that
leaves their sum as it was.

The links are partitioned by viewer once.  A round moves viewer labels and, combined
within each task, movie labels; there is one row for each movie, which is broadcast after a
count check.  The labels are checkpointed, so lineage does not grow with the rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.joins import bounded_broadcast
from starling.runtime import cut_lineage


def dated_components(links: DataFrame, steps: int) -> tuple[DataFrame, DataFrame]:
    """Labels of viewers and movies at every step from 0 to ``steps - 1``.

    ``links`` has ``user_id``, ``item_id`` and ``step``; of repeated links the first step
    counts.  Returns ``(user_id, labels, links)`` and ``(item_id, labels)``, with arrays that hold
    one value for each step: the label, null before the node's first link, and the
    viewer's number of links.
    """
    first = links.groupBy("user_id", "item_id").agg(F.min("step").alias("step"))
    first = first.repartition("user_id").persist(StorageLevel.MEMORY_AND_DISK)
    names = [f"label_{t}" for t in range(steps)]
    smallest = [F.min(F.when(F.col("step") <= t, F.col(name))).alias(name) for t, name in enumerate(names)]
    total = F.sum(sum((F.coalesce(name, F.lit(0)).cast("decimal(38,0)") for name in names), F.lit(0)))

    began = F.min("step").alias("began")
    viewers = first.groupBy("user_id").agg(began).select("user_id", *[F.when(F.col("began") <= t, F.col("user_id")).alias(name) for t, name in enumerate(names)])
    before = None
    while True:
        movies = cut_lineage(first.join(viewers, "user_id").groupBy("item_id").agg(*smallest))
        viewers = cut_lineage(first.join(bounded_broadcast(movies)[0], "item_id").groupBy("user_id").agg(*smallest))
        now = viewers.agg(total).first()[0]
        if now == before:
            break
        before = now
    counts = first.groupBy("user_id").agg(F.array(*[F.count(F.when(F.col("step") <= t, 1)) for t in range(steps)]).alias("links"))
    found = cut_lineage(viewers.select("user_id", F.array(*names).alias("labels")).join(counts, "user_id"))
    first.unpersist()
    return found, movies.select("item_id", F.array(*names).alias("labels"))


def component_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(viewer labels ``user_id, component_id, links``, movie labels ``item_id, component_id``)."""
    viewers, movies = dated_components(edges.select("user_id", "item_id", F.lit(0).alias("step")), 1)
    label = F.get("labels", 0).alias("component_id")
    return viewers.select("user_id", label, F.get("links", 0).alias("links")), movies.select("item_id", label)
