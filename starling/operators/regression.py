"""Distributed linear least squares by orthogonal triangles.

Squaring the data, as normal equations do, loses half of the digits, which fields that
nearly depend on each other cannot spare.  Here every task reduces its rows to a small
triangular matrix with the same squared errors for any weights.  Triangles stack like
rows, so they are reduced again until a fixed number is left for the last step.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

register_pickle_by_value(sys.modules[__name__])

MERGING_TASKS = 32


def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One triangle for all batches, a row of numbers for each of its rows."""
    triangle = None
    for batch in batches:
        values = batch.column("row").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        if len(values):
            triangle = np.linalg.qr(values if triangle is None else np.vstack((triangle, values)), mode="r")
    if triangle is not None:
        yield pa.record_batch([pa.array(triangle.tolist(), pa.list_(pa.float64()))], ["row"])


def fit_linear(rows: DataFrame, features: list[str], target: str) -> tuple[float, dict[str, float]] | None:
    """Intercept and weights that minimise the summed squared error of ``target``; None without rows.

    Where the features leave the weights open, these are the smallest ones on features
    scaled to equal size.  Columns must not hold nulls.
    """
    columns = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in [*features, target]]).alias("row")
    triangles = rows.select(columns).mapInArrow(reduce_rows, "row array<double>")
    last = triangles.repartition(MERGING_TASKS).mapInArrow(reduce_rows, "row array<double>").collect()
    if not last:
        return None
    stacked = np.array([r.row for r in last])
    given, wanted = stacked[:, :-1], stacked[:, -1]
    scale = np.linalg.norm(given, axis=0)
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(given / scale, wanted, rcond=None)[0] / scale
    return float(weights[0]), dict(zip(features, weights[1:].tolist()))
