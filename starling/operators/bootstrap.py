"""Confidence intervals of an error by a Poisson bootstrap in one pass.

A resample counts every row a random number of times.  With Poisson counts the rows are
independent, so each task can sum its own rows for all resamples at once, and only these
sums are shuffled.  A row's counts follow from a hash of its key, and errors are summed as
whole numbers, so neither a rerun nor another order of rows changes the interval.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 200
ROWS_AT_ONCE = 4096
# Squared errors are summed in units of 2^-20.
UNIT = 1 << 20
# Chances of a Poisson count with mean 1 to be below 1, 2, ..; beyond the last one they differ from 1 by less than 2^-32.
BELOW = np.array([round(2**32 * sum(math.exp(-1) / math.factorial(j) for j in range(k + 1))) for k in range(12)], np.uint64)
STEP, MIX_1, MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def poisson_counts(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each row (by its 64-bit key) counts in each resample: Poisson numbers with mean 1."""
    bits = keys.astype(np.uint64)[:, None] + STEP * np.arange(1, resamples + 1, dtype=np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * MIX_1
    bits = (bits ^ (bits >> np.uint64(27))) * MIX_2
    bits = (bits ^ (bits >> np.uint64(31))) >> np.uint64(32)
    counts = np.zeros(bits.shape, np.int8)
    for limit in BELOW:
        counts += bits >= limit
    return counts


def rmse_intervals(errors: DataFrame, group: str, keys: list[str], resamples: int = RESAMPLES, level: float = 0.95) -> DataFrame:
    """``group, rows, rmse, rmse_low, rmse_high`` from ``errors(group, keys.., squared)``, with squared errors.

    ``keys`` tell the rows of a group apart.  The bounds are percentiles of the
    resamples' errors; resamples without rows are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((2, resamples), np.int64))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                names = part.column("name").dictionary_encode()
                which, counts = names.indices.to_numpy(), poisson_counts(part.column("key").to_numpy(), resamples).astype(float)
                units = np.rint(part.column("squared").to_numpy() * UNIT)
                for i, name in enumerate(names.dictionary.to_pylist()):
                    own = which == i
                    sums[name] += np.vstack((own.astype(float), units * own)).dot(counts).astype(np.int64)
        for name, (n, total) in sums.items():
            yield pa.record_batch([pa.array([name] * resamples), pa.array(range(resamples), pa.int32()), pa.array(n), pa.array(total)], ["name", "resample", "n", "total"])

    rows = errors.select(F.col(group).alias("name"), F.xxhash64(*keys).alias("key"), "squared")
    sums = rows.mapInArrow(run, "name string, resample int, n bigint, total bigint").groupBy("name", "resample")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    drawn = sums.agg(F.sqrt(exact("total").cast("double") / exact("n").cast("double") / UNIT).alias("error"), exact("n").alias("n")).where("n > 0")
    bounds = drawn.groupBy("name").agg(
        F.percentile("error", (1 - level) / 2).alias("rmse_low"), F.percentile("error", (1 + level) / 2).alias("rmse_high")
    )
    whole = rows.groupBy("name").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg("squared")).alias("rmse"))
    return whole.join(bounds, "name", "left").select(F.col("name").alias(group), "rows", "rmse", "rmse_low", "rmse_high")
