"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Vectors are normalised and turned by one random rotation; a vector's code keeps
the sign of each coordinate, 64 in a word, plus one correction scalar, the inner
product of the code's direction with the vector.  A query is turned the same way
and rounded to a few bit planes, so the inner product of code and query is a
sum of bit counts.  The corrected estimate comes with an error bound.  Only
vectors whose upper bound reaches the k-th best score so far are compared in
full, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources.tables import read_table

NEIGHBOURS = 5
QUERY_STEP = 50
QUERY_BLOCK = 2048
QUERY_BITS = 6
BOUND_WIDTH = 4.0
ROTATION_SEED = 7


def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every executor."""
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((width, width)))[0]


class OneBitCodes:
    """Codes and original vectors of one slice of the data."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.width = vectors.shape[1]
        self.turn = rotation(self.width)
        self.unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        turned = self.unit @ self.turn
        bits = np.packbits(turned > 0, axis=1)
        self.words = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)
        self.ones = np.bitwise_count(self.words).sum(1, dtype=np.int64)
        self.overlap = np.abs(turned).sum(1) / np.sqrt(self.width)  # <code direction, vector>
        self.error = BOUND_WIDTH * np.sqrt(np.maximum(0, 1 - self.overlap**2) / max(1, self.width - 1)) / self.overlap

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        """Estimated cosine of a unit query with every vector, and the error of rounding the query."""
        turned = query @ self.turn
        low, step = turned.min(), max(np.ptp(turned), 1e-12) / ((1 << QUERY_BITS) - 1)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        total = np.zeros(len(self.ids), np.int64)
        for k in range(QUERY_BITS):
            plane = np.packbits(levels >> k & 1)
            plane = np.pad(plane, (0, -len(plane) % 8)).view(np.uint64)
            total += np.bitwise_count(self.words & plane).sum(1, dtype=np.int64) << k
        inner = 2 * (step * total + low * self.ones) - (step * levels.sum(dtype=np.int64) + low * self.width)
        return inner / np.sqrt(self.width) / self.overlap, step

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors, without the query's own."""
        unit = query / np.linalg.norm(query)
        guess, step = self.estimate(unit)
        guess[self.ids == query_id] = -np.inf
        others = int((guess > -np.inf).sum())
        if not others:
            return self.ids[:0], guess[:0]
        first = np.argpartition(-guess, min(2 * k, others) - 1)[: min(2 * k, others)]
        floor = np.sort(self.unit[first] @ unit)[::-1][: min(k, others)][-1]
        rest = np.flatnonzero(guess + self.error + step / self.overlap >= floor - 1e-9)
        score = cosine(self.unit[rest], unit)
        best = np.lexsort((self.ids[rest], -score))[:k]
        return self.ids[rest][best], score[best]


def cosine(rows: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Inner products summed in the same order for every row, so equal vectors tie exactly."""
    return (rows * unit).sum(1)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding array<double>)`` of rows that have a direction: no null, infinite or all-zero vector."""
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), v.alias("embedding")).where(sound)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` for every query, by cosine.

    Both tables hold ``vec_id`` and ``embedding``.  Vectors that are null, zero or
    hold null or non-finite numbers take no part, nor does the query's own id.
    Vectors are only compared with those of equal length.  Ties go to the smaller
    vec_id.  Queries are searched in blocks of fixed size, each against all rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).dropDuplicates(["vec_id"])
    asked = usable(queries).dropDuplicates(["vec_id"])
    found, last = None, None
    while True:
        block = (asked if last is None else asked.where(F.col("vec_id") > last)).orderBy("vec_id").limit(QUERY_BLOCK).collect()
        if not block:
            break
        last = block[-1].vec_id
        shared = spark.sparkContext.broadcast([(r.vec_id, r.embedding) for r in block])  # at most QUERY_BLOCK vectors

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked_for: dict[int, list[tuple[int, np.ndarray]]] = {}
            for query_id, values in shared.value:
                asked_for.setdefault(len(values), []).append((query_id, np.array(values)))
            for batch in batches:
                lengths = batch.column("embedding").value_lengths().to_numpy()
                for width in np.unique(lengths).tolist():
                    own = batch.filter(pa.array(lengths == width))
                    codes = OneBitCodes(own.column("vec_id").to_numpy(), matrix(own.column("embedding")))
                    out = [(np.full(len(ids), q), ids, score) for q, v in asked_for.get(width, []) for ids, score in [codes.search(q, v, k)]]
                    if out:
                        yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

        part = rows.mapInArrow(run, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionAll(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every row whose vec_id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
