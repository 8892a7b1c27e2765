"""Ridge equations of many small least-squares problems at once.

Given vectors ``z`` and targets ``r``, each group's ``w`` minimises the squared errors
of ``w.z`` plus ``reg * n * |w|^2``, ``n`` being its number of rows, so it solves
``(sum z z' + reg n I) w = sum r z``.  The sums are ordinary aggregates: Spark combines
them before the shuffle, so a group with a large share of the rows sends one partial row
from each task.  Only the solutions are computed in Python, for an Arrow batch at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

register_pickle_by_value(sys.modules[__name__])


def solve_sums(sums: np.ndarray, n: np.ndarray, size: int, reg: float) -> np.ndarray:
    """Solutions for groups of ``n`` rows, given the lower triangle of each ``sum z z'`` and then ``sum r z``."""
    lower = np.tril_indices(size)
    matrix = np.zeros((len(n), size, size))
    matrix[:, lower[0], lower[1]] = matrix[:, lower[1], lower[0]] = sums[:, : len(lower[0])]
    matrix += (reg * n)[:, None, None] * np.eye(size)
    return np.linalg.solve(matrix, sums[:, len(lower[0]) :, None])[:, :, 0].astype(np.float32)


def solve_groups(rows: DataFrame, keys: list[str], vector: Column, target: Column, size: int, reg: float) -> DataFrame:
    """``keys``, ``n bigint`` and ``solution array<float>`` for every group of ``rows``.

    ``vector`` is an array of ``size`` numbers; keys are bigint or date columns.
    """
    terms = rows.select(*keys, vector.alias("z"), target.cast("double").alias("r"))
    z = [F.get("z", i).cast("double") for i in range(size)]
    products = [F.sum(z[i] * z[j]) for i in range(size) for j in range(i + 1)]
    sums = terms.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(*products, *[F.sum(F.col("r") * v) for v in z]).alias("sums"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            given = batch.column("sums").flatten().to_numpy(zero_copy_only=False).reshape(len(n), -1)
            found = solve_sums(given, n, size, reg)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * size, pa.int32()), pa.array(found.ravel()))
            yield pa.record_batch([*(batch.column(k) for k in keys), batch.column("n"), column], [*keys, "n", "solution"])

    types = ", ".join(f"{name} {kind}" for name, kind in sums.select(*keys).dtypes)
    return sums.mapInArrow(run, f"{types}, n bigint, solution array<float>")
