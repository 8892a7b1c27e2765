"""Exact top-k by dot product (or cosine) between two sets of latent vectors.

Scoring every (query, candidate) pair is the inherent cost of exact top-k, so
the operator keeps the pairs out of Spark rows entirely: one side is checked
to be small enough (it is bounded by the catalogue in every job here) and
shipped once per executor as a broadcast variable, and ``mapInPandas`` scores
the other side's Arrow batches against it with NumPy, keeping only the best k
per query.  Nothing is shuffled except the k results per query; no cross join
or all-pairs table is ever formed.

Two directions are supported:

* ``top_k_per_row``: for every row of the streamed side, the best k of the
  broadcast side (recommendations per viewer, neighbours per movie).
* ``top_k_per_broadcast``: for every row of the broadcast side, the best k of
  the streamed side (best viewers per movie).  Each task keeps a running
  top-k per broadcast row and a final window merges at most k rows per task.

Ties are broken towards the lower candidate id, and scores can be computed
in float32 with sequential accumulation (bit-for-bit the arithmetic of
Spark's ALS predictions) or in float64.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.joins import DEFAULT_BROADCAST_ROWS

# Python workers run this module's functions.  Pickling them by value ships
# them with each task, so executors need NumPy and pandas but not this package.
register_pickle_by_value(sys.modules[__name__])

# Score-matrix cells held by one task at a time (about 8 MB of float64, to stay near the processor's cache).
SCORE_CELLS = 1_000_000
# Columns of a score matrix of which only the best is looked at first.
GROUP_COLUMNS = 16
CANDIDATE_CHUNK = 4096


class BroadcastSideTooLarge(ValueError):
    pass


def _chunks(small: DataFrame, max_rows: int) -> list[DataFrame] | None:
    """None when ``small`` fits the broadcast bound, else hash slices that each fit it (probably)."""
    n = small.count()
    if n <= max_rows:
        return None
    pieces = -(-n // max_rows) * 2
    slot = F.pmod(F.xxhash64("id"), F.lit(pieces))
    return [small.where(slot == i) for i in range(pieces)]


def _collect_side(df: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    n = df.count()
    if n > max_rows:
        raise BroadcastSideTooLarge(f"{n} rows exceed the broadcast bound of {max_rows}")
    pdf = df.select("id", "features").toPandas()
    ids = pdf["id"].to_numpy(dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    mat = np.array(pdf["features"].tolist(), dtype=np.float64).reshape(len(pdf), -1)
    return ids[order], mat[order]


def _scores(q: np.ndarray, c: np.ndarray, dtype) -> np.ndarray:
    """Dot products of every query row with every candidate row.

    float32 accumulates component by component, which is bit-for-bit the
    arithmetic of ALS predictions; float64 uses a BLAS matrix product.
    """
    if dtype == np.float64:
        return np.asarray(q, dtype=np.float64) @ np.asarray(c, dtype=np.float64).T
    q = q.astype(dtype, copy=False)
    c = np.asarray(c, dtype=dtype, order="F")  # a component lies together
    acc = np.multiply.outer(q[:, 0], c[:, 0])
    product = np.empty_like(acc)
    for i in range(1, q.shape[1]):
        acc += np.multiply.outer(q[:, i], c[:, i], out=product)
    return acc


def _best_k_sorted_ids(scores: np.ndarray, kk: int) -> tuple[np.ndarray, np.ndarray]:
    """``_best_k`` when candidate ids ascend with the column index, fully vectorised.

    The columns are dealt to groups.  At least k scores reach the k-th largest of the
    groups' best ones, so only groups that reach it are searched, and only their entries at
    or above it are sorted, by (row, score descending, column); the first k of each row are kept.
    """
    rows, n = scores.shape
    groups = max(kk, n // GROUP_COLUMNS)
    best = scores[:, :groups].copy()
    for start in range(groups, n, groups):
        part = scores[:, start : start + groups]
        np.maximum(best[:, : part.shape[1]], part, out=best[:, : part.shape[1]])
    bound = -np.partition(-best, kk - 1, axis=1)[:, kk - 1]
    r, c = np.nonzero(best >= bound[:, None])
    r, c = np.repeat(r, -(-n // groups)), (c[:, None] + np.arange(0, n, groups)).ravel()
    r, c = r[c < n], c[c < n]
    high = scores[r, c] >= bound[r]
    r, c = r[high], c[high]
    order = np.lexsort((c, -scores[r, c], r))
    r, c = r[order], c[order]
    pos = np.arange(len(r)) - np.searchsorted(r, np.arange(rows))[r]
    chosen = c[pos < kk].reshape(rows, kk)
    return chosen, np.isfinite(np.take_along_axis(scores, chosen, axis=1))


def _best_k(scores: np.ndarray, cand_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Column indices of the k best scores per row, ties to the lower id, and a finite mask.

    ``cand_ids`` is either one id per column or a matrix shaped like
    ``scores``.  A partial partition narrows each row to k + slack entries
    before the exact (score desc, id asc) sort; rows whose boundary score is
    tied beyond the slack are re-sorted in full, so the result is exact.
    """
    rows, n = scores.shape
    kk = min(k, n)
    if kk == 0 or rows == 0:
        return np.zeros((rows, 0), dtype=np.int64), np.zeros((rows, 0), dtype=bool)
    if cand_ids.ndim == 1:
        return _best_k_sorted_ids(scores, kk)
    ids2d = cand_ids
    m = min(n, kk + 8)
    if m < n:
        part = np.argpartition(-scores, m - 1, axis=1)[:, :m]
    else:
        part = np.broadcast_to(np.arange(n), (rows, n)).copy()
    ps = np.take_along_axis(scores, part, axis=1)
    pc = np.take_along_axis(ids2d, part, axis=1)
    o1 = np.argsort(pc, axis=1, kind="stable")
    part, ps = np.take_along_axis(part, o1, axis=1), np.take_along_axis(ps, o1, axis=1)
    o2 = np.argsort(-ps, axis=1, kind="stable")
    chosen = np.take_along_axis(part, o2, axis=1)[:, :kk]
    if m < n:
        boundary = np.take_along_axis(scores, chosen[:, -1:], axis=1)
        redo = np.nonzero((scores >= boundary).sum(axis=1) > m)[0]
        for r in redo:
            chosen[r] = np.lexsort((ids2d[r], -scores[r]))[:kk]
    valid = np.isfinite(np.take_along_axis(scores, chosen, axis=1))
    return chosen, valid


def _keep_best(best_s: np.ndarray, best_c: np.ndarray, scores: np.ndarray, cand_ids: np.ndarray) -> None:
    """Bring new candidates into the best k of every row, which lie in order (score desc, id asc).

    Nearly all scores fall short of their row's k-th best one, so a comparison is all they cost.
    """
    k = best_s.shape[1]
    r, c = np.nonzero(scores >= best_s[:, -1:].astype(scores.dtype)) if k else ((), ())
    if not len(r):
        return
    touched = np.unique(r)
    rows = np.concatenate([np.repeat(touched, k), r])
    found = np.concatenate([best_s[touched].ravel(), np.where(np.isfinite(scores[r, c]), scores[r, c], -np.inf)])
    ids = np.concatenate([best_c[touched].ravel(), cand_ids[c]])
    order = np.lexsort((ids, -found, rows))
    rows = rows[order]
    first = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    best_s[touched], best_c[touched] = found[first].reshape(-1, k), ids[first].reshape(-1, k)


def _spread(df: DataFrame) -> DataFrame:
    """Spread the streamed vectors over every core.

    Vector rows are small but each one is scored against the whole broadcast
    side, so byte-based partition sizing (and adaptive coalescing) would put
    far too much work in one task; an explicit partition count is kept by
    adaptive execution.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)


def _merge_ranked(parts: list[DataFrame], k: int) -> DataFrame:
    """Best k per query over several partial top-k results (ties to the lower candidate id)."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("cand_id"))
    return (
        merged.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "cand_id", "score")
    )


def top_k_per_row(
    stream: DataFrame,
    small: DataFrame,
    k: int,
    *,
    metric: str = "dot",
    dtype: str = "float32",
    exclude_col: str | None = None,
    exclude_self: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """For each ``stream`` row (``id``, ``features``[, exclude list]) the best k ``small`` ids.

    Returns ``query_id bigint, rank int, cand_id bigint, score double``; rows
    with fewer than k eligible candidates get fewer rows.  When ``small`` is
    over the broadcast bound it is cut into hash slices that each fit; every
    slice yields its own top k per query and a window over (query) keeps the
    best k of those, which is still exact.
    """
    slices = _chunks(small, max_broadcast_rows)
    if slices is not None:
        parts = [
            top_k_per_row(
                stream, piece, k, metric=metric, dtype=dtype, exclude_col=exclude_col,
                exclude_self=exclude_self, max_broadcast_rows=max_broadcast_rows,
            )
            for piece in slices
        ]
        return _merge_ranked(parts, k)
    spark = stream.sparkSession
    cand_ids, cand_mat = _collect_side(small, max_broadcast_rows)
    np_dtype = np.float32 if dtype == "float32" else np.float64
    if metric == "cosine":
        norms = np.linalg.norm(cand_mat, axis=1)
        keep = norms > 0
        cand_ids, cand_mat = cand_ids[keep], cand_mat[keep] / norms[keep][:, None]
    shared = spark.sparkContext.broadcast((cand_ids, cand_mat))
    cols = ["id", "features"] + ([exclude_col] if exclude_col else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c_ids, c_mat = shared.value
        for pdf in batches:
            if metric == "cosine":
                pdf = pdf[[f is not None and np.linalg.norm(np.asarray(f, dtype=np.float64)) > 0 for f in pdf["features"]]]
            step = max(1, SCORE_CELLS // max(len(c_ids), 1))
            for start in range(0, len(pdf), step):
                chunk = pdf.iloc[start : start + step]
                if chunk.empty:
                    continue
                q = np.array(chunk["features"].tolist(), dtype=np.float64).reshape(len(chunk), -1)
                if metric == "cosine":
                    q = q / np.linalg.norm(q, axis=1)[:, None]
                s = _scores(q, c_mat, np_dtype)
                qids = chunk["id"].to_numpy(dtype=np.int64)
                if exclude_self:
                    pos = np.searchsorted(c_ids, qids)
                    hit = (pos < len(c_ids)) & (c_ids[np.minimum(pos, len(c_ids) - 1)] == qids)
                    s[np.nonzero(hit)[0], pos[hit]] = -np.inf
                if exclude_col:
                    for r, ex in enumerate(chunk[exclude_col]):
                        if ex is not None and len(ex):
                            ex = np.asarray(ex, dtype=np.int64)
                            pos = np.searchsorted(c_ids, ex)
                            ok = (pos < len(c_ids)) & (c_ids[np.minimum(pos, len(c_ids) - 1)] == ex)
                            s[r, pos[ok]] = -np.inf
                idx, valid = _best_k(s, c_ids, k)
                rr, cc = np.nonzero(valid)
                yield pd.DataFrame(
                    {
                        "query_id": qids[rr],
                        "rank": (cc + 1).astype(np.int32),
                        "cand_id": c_ids[idx[rr, cc]],
                        "score": s[rr, idx[rr, cc]].astype(np.float64),
                    }
                )

    schema = "query_id bigint, rank int, cand_id bigint, score double"
    return _spread(stream.select(*cols)).mapInPandas(run, schema)


def top_k_per_broadcast(
    stream: DataFrame,
    small: DataFrame,
    k: int,
    *,
    dtype: str = "float32",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """For each ``small`` row the best k ``stream`` ids by dot product.

    Each task keeps a running top-k per small row over its batches and emits
    at most k rows per small row; a window over (small id) then merges at
    most k * tasks rows per id.  Returns ``query_id, rank, cand_id, score``
    where ``query_id`` is the small side's id.  A small side over the
    broadcast bound is handled slice by slice; slices hold disjoint queries,
    so their results are simply combined.
    """
    slices = _chunks(small, max_broadcast_rows)
    if slices is not None:
        parts = [top_k_per_broadcast(stream, piece, k, dtype=dtype, max_broadcast_rows=max_broadcast_rows) for piece in slices]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    spark = stream.sparkSession
    q_ids, q_mat = _collect_side(small, max_broadcast_rows)
    np_dtype = np.float32 if dtype == "float32" else np.float64
    shared = spark.sparkContext.broadcast((q_ids, q_mat))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, mat = shared.value
        best_s, best_c = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
        for pdf in batches:
            pdf = pdf[pdf["features"].notna()]
            if pdf.empty:
                continue
            c_ids = pdf["id"].to_numpy(dtype=np.int64)
            c_mat = np.array(pdf["features"].tolist(), dtype=np.float64).reshape(len(pdf), -1)
            step = max(1, min(CANDIDATE_CHUNK, SCORE_CELLS // max(len(ids), 1)))
            for start in range(0, len(c_ids), step):
                _keep_best(best_s, best_c, _scores(mat, c_mat[start : start + step], np_dtype), c_ids[start : start + step])
        rr, cc = np.nonzero(np.isfinite(best_s))
        yield pd.DataFrame({"query_id": ids[rr], "cand_id": best_c[rr, cc], "score": best_s[rr, cc]})

    partial = _spread(stream.select("id", "features")).mapInPandas(run, "query_id bigint, cand_id bigint, score double")
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("cand_id"))
    return (
        partial.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "cand_id", "score")
    )
