"""Alternating least squares between many viewers and a catalogue of movies that fits in memory.

Each viewer's ratings lie together, so with the movies' solutions broadcast a task solves its
viewers on the spot and adds up the equations of the movies from them in the same pass.  Only
these sums are shuffled, one set from each task: what moves between machines follows the
catalogue, not the number of ratings, and no viewer's vector moves at all.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession

from starling.operators.equations import solve_sums
from starling.runtime import cut_lineage

register_pickle_by_value(sys.modules[__name__])

# Ratings looked at together; their vectors should stay in the processor's cache.
STEP = 20_000
# Movies whose sums travel in one piece.
PIECE = 2000


def by_viewer(ratings: DataFrame) -> DataFrame:
    """The rows with those of each viewer next to each other in one partition."""
    return ratings.repartition("user_id").sortWithinPartitions("user_id")


def few_tasks(rows: DataFrame) -> DataFrame:
    """The rows in a few tasks for each core, as every task sends one set of sums."""
    return rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)


def collect_solutions(solved: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending ids and solutions of the movies, one row each, from ``(item_id, solution)``."""
    found = solved.select("item_id", "solution").toPandas().sort_values("item_id")
    return found["item_id"].to_numpy(), np.array(found["solution"].tolist(), np.float32).reshape(-1, size)


def solution_table(spark: SparkSession, ids: np.ndarray, solved: np.ndarray) -> DataFrame:
    return spark.createDataFrame(list(zip(ids.tolist(), solved.tolist())), "id int, solution array<float>")


def _whole_viewers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Viewers, movies, ratings and the first row of each viewer, for about ``STEP`` rows at a time."""
    held, count = [], 0

    def parts(rows: pa.Table) -> tuple[np.ndarray, ...]:
        users, items, ratings = (rows[name].to_numpy() for name in ("user_id", "item_id", "rating"))
        return users, items, ratings, np.flatnonzero(np.r_[True, users[1:] != users[:-1]])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count >= STEP:
            rows = pa.Table.from_batches(held)
            last = int(parts(rows)[3][-1])  # the last viewer may go on in the next batch
            if last:
                yield parts(rows.slice(0, last))
            held, count = rows.slice(last).to_batches(), count - last
    if count:
        yield parts(pa.Table.from_batches(held))


def _known(solved: np.ndarray, mean: float | None) -> tuple[np.ndarray, np.ndarray | float]:
    """One side's vectors as seen by the other side, a component in each row, and what to take off the ratings."""
    vectors = solved.T.astype(np.float64)
    if mean is None:
        return vectors, 0.0
    offsets = mean + vectors[0]
    vectors[0] = 1.0
    return vectors, offsets


def _solved_viewers(batches: Iterator[pa.RecordBatch], ids: np.ndarray, items: np.ndarray, reg: float, mean: float | None):
    """Viewers, their solutions, and number of movie, rating and number of viewer for each row."""
    vectors, offsets = _known(items, mean)
    size = len(vectors)
    lower = np.tril_indices(size)
    for users, rated, ratings, starts in _whole_viewers(batches):
        number = np.searchsorted(ids, rated)
        z = vectors[:, number]
        target = ratings - (offsets if mean is None else offsets[number])
        sums = [np.add.reduceat(z[i] * z[j], starts) for i, j in zip(*lower)] + [np.add.reduceat(target * row, starts) for row in z]
        counts = np.diff(starts, append=len(users))
        yield users[starts], solve_sums(np.stack(sums, 1), counts, size, reg), number, ratings, np.repeat(np.arange(len(starts)), counts)


def alternate(rows: DataFrame, ids: np.ndarray, items: np.ndarray, rounds: int, reg: float, mean: float | None = None) -> tuple[DataFrame, np.ndarray]:
    """Solutions ``(id, solution)`` of the viewers and those of the movies after ``rounds`` more rounds.

    ``rows(user_id, item_id, rating)`` are laid out by :func:`by_viewer`; ``items`` are the
    movies' solutions to start from, in the order of ``ids``, which ascend.  A round solves the viewers and
    then the movies; the viewers are solved once more at the end.  With ``mean``, the first
    number of a solution is an offset to that mean rating and the others are the vector.
    """
    sc = rows.sparkSession.sparkContext
    size = items.shape[1]
    lower = np.tril_indices(size)
    tasks = few_tasks(rows.select("user_id", "item_id", "rating"))

    for _ in range(rounds):
        shared = sc.broadcast((ids, items))

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, items = shared.value
            total = np.zeros((1 + len(lower[0]) + size, len(ids)))
            for _, solved, number, ratings, viewer in _solved_viewers(batches, ids, items, reg, mean):
                vectors, offsets = _known(solved, mean)
                x = vectors[:, viewer]
                target = ratings - (offsets if mean is None else offsets[viewer])
                total[0] += np.bincount(number, minlength=len(ids))
                for k, (i, j) in enumerate(zip(*lower), 1):
                    total[k] += np.bincount(number, x[i] * x[j], len(ids))
                for k, row in enumerate(x, 1 + len(lower[0])):
                    total[k] += np.bincount(number, target * row, len(ids))
            if total[0].any():
                pieces = range(0, len(ids), PIECE)
                yield pa.record_batch([pa.array(pieces, pa.int32()), pa.array([total[:, p : p + PIECE].tobytes() for p in pieces], pa.binary())], ["piece", "data"])

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for piece, data in zip(batch.column("piece").to_pylist(), batch.column("data")):
                    sums[piece] = sums.get(piece, 0) + np.frombuffer(data.as_buffer(), np.float64)
            for piece, found in sums.items():
                found = found.reshape(1 + len(lower[0]) + size, -1)
                yield pa.record_batch([pa.array([piece], pa.int32()), pa.array([solve_sums(found[1:].T, found[0], size, reg).tobytes()], pa.binary())], ["piece", "data"])

        sent = tasks.mapInArrow(add, "piece int, data binary")
        solved = sent.repartition(-(-len(ids) // PIECE), "piece").mapInArrow(solve, "piece int, data binary").collect()  # a vector for each movie
        items = np.concatenate([np.frombuffer(data, np.float32).reshape(-1, size) for _, data in sorted(map(tuple, solved))])
        shared.unpersist()

    shared = sc.broadcast((ids, items))

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, solved, *_ in _solved_viewers(batches, *shared.value, reg, mean):
            yield pa.record_batch([pa.array(users, pa.int32()), pa.ListArray.from_arrays(pa.array(np.arange(len(users) + 1) * size, pa.int32()), pa.array(solved.ravel()))], ["id", "solution"])

    return cut_lineage(tasks.mapInArrow(last, "id int, solution array<float>")), items
