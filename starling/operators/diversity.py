"""The best candidates of every query that are not all of the same kind.

Candidates are chosen one by one: the next one has the greatest score less ``penalty``
times its greatest similarity to those chosen before.  Similarity depends on the
candidates' sets of labels only.  So of all candidates with the same set only the best one
left can be next, and each step compares sets instead of candidates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame

from starling.operators.joins import DEFAULT_BROADCAST_ROWS
from starling.operators.topk import SCORE_CELLS, BroadcastSideTooLarge, _scores, _spread

register_pickle_by_value(sys.modules[__name__])

NOBODY = np.iinfo(np.int64).max


def overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels in both sets by labels in either, for sets given as bits; 0 for two empty sets."""
    return np.bitwise_count(a & b) / np.maximum(np.bitwise_count(a | b), 1)


def choose_diverse(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int, penalty: float) -> Iterator[tuple[np.ndarray, ...]]:
    """For each rank: rows of ``scores`` with a candidate left, its id, score and similarity.

    Columns are ordered by label set, then id; scores of candidates that may not be chosen
    are minus infinity.  ``scores`` is changed.
    """
    starts = np.flatnonzero(np.diff(labels, prepend=labels[0] - 1))
    ends, kinds = np.append(starts[1:], len(labels)), labels[starts]
    best = np.maximum.reduceat(scores, starts, axis=1)
    first = np.minimum.reduceat(np.where(scores == np.repeat(best, ends - starts, axis=1), np.arange(len(ids)), NOBODY), starts, axis=1)
    near = np.zeros(best.shape)
    rows = np.arange(len(scores))
    for _ in range(k):
        value = best - penalty * near
        top = value.max(1)
        tied = np.where(value == top[:, None], ids[first], NOBODY)  # ties go to the lower id
        kind = tied.argmin(1)
        left = np.isfinite(top)
        column = first[rows, kind]
        yield rows[left], ids[column[left]], best[rows, kind][left], near[rows, kind][left]
        scores[rows, column] = -np.inf
        for row, g in zip(rows[left].tolist(), kind[left].tolist()):
            at = starts[g] + scores[row, starts[g] : ends[g]].argmax()
            first[row, g], best[row, g] = at, scores[row, at]
        near = np.maximum(near, overlap(kinds[kind][:, None], kinds[None, :]))


def diverse_top_k(queries: DataFrame, candidates: DataFrame, k: int, penalty: float, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``query_id, rank, cand_id, score, similarity`` of up to k candidates for each query.

    ``queries`` has ``id``, ``features`` and ``exclude`` (ids that may not be chosen), ``candidates`` has ``id``,
    ``features`` and ``labels`` (a set of up to 63 labels, as the bits of a bigint).  The
    candidates are broadcast, so there may be no more than ``max_broadcast_rows``.
    """
    found = candidates.limit(max_broadcast_rows + 1).toPandas()
    if len(found) > max_broadcast_rows:
        raise BroadcastSideTooLarge(f"more than {max_broadcast_rows} candidates")
    found = found.sort_values(["labels", "id"])
    vectors = np.array(found["features"].tolist(), np.float32).reshape(len(found), -1)
    shared = queries.sparkSession.sparkContext.broadcast((found["id"].to_numpy(np.int64), vectors, found["labels"].to_numpy(np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors, labels = shared.value
        order = np.argsort(ids)
        for batch in batches:
            step = max(1, SCORE_CELLS // max(len(ids), 1))
            for start in range(0, len(batch) if len(ids) else 0, step):
                part = batch.iloc[start : start + step]
                scores = _scores(np.array(part["features"].tolist(), np.float32), vectors, np.float32)
                for row, excluded in enumerate(part["exclude"]):
                    if excluded is not None:
                        at = order[np.minimum(np.searchsorted(ids, excluded, sorter=order), len(ids) - 1)]
                        scores[row, at[ids[at] == excluded]] = -np.inf
                queried = part["id"].to_numpy(np.int64)
                for rank, (rows, chosen, score, near) in enumerate(choose_diverse(scores, ids, labels, k, penalty), 1):
                    yield pd.DataFrame({"query_id": queried[rows], "rank": np.int32(rank), "cand_id": chosen, "score": score, "similarity": near})

    return _spread(queries.select("id", "features", "exclude")).mapInPandas(run, "query_id bigint, rank int, cand_id bigint, score float, similarity double")
