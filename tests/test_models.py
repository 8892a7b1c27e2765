"""Invariants of the factor-model jobs (ALS has no SQL statement of its result)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.plans import modelling
from starling.plans.common import clean_ratings
from starling.operators.ratings import model_ratings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _vectors(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


def test_user_vectors_solve_their_normal_equations(spark, data_dir):
    factors = modelling.fit_factor_model(spark, data_dir)
    users = _vectors(factors.where(F.col("side") == "user"))
    items = _vectors(factors.where(F.col("side") == "item"))
    ratings = model_ratings(clean_ratings(spark, data_dir)).collect()
    assert len(users) == len({r.user_id for r in ratings}) and len(items) == len({r.item_id for r in ratings})
    by_user = {}
    for r in ratings:
        by_user.setdefault(r.user_id, []).append((r.item_id, r.rating))
    worst = 0.0
    for u, rows in by_user.items():
        Y = np.stack([items[i] for i, _ in rows])
        r = np.array([x for _, x in rows])
        A = Y.T @ Y + 0.1 * len(rows) * np.eye(Y.shape[1])
        x = np.linalg.solve(A, Y.T @ r)
        worst = max(worst, np.linalg.norm(x - users[u]) / max(np.linalg.norm(x), 1e-9))
    assert worst < 1e-3


def test_fit_is_deterministic(spark, data_dir):
    from starling.operators.factors import fit_factors

    data = model_ratings(clean_ratings(spark, data_dir))
    a = _vectors(fit_factors(data).userFactors.select("id", "features"))
    b = _vectors(fit_factors(data.repartition(3)).userFactors.select("id", "features"))
    assert a.keys() == b.keys() and all(np.allclose(a[k], b[k], atol=1e-6) for k in a)


def test_scores_and_holdout_counts(spark, data_dir):
    scored = modelling.score_pairs(spark, data_dir).collect()
    summary = modelling.holdout_rmse(spark, data_dir).first()
    nan_rows = sum(1 for r in scored if math.isnan(r.prediction))
    assert summary.test_rows == len(scored) and summary.dropped_rows == nan_rows
    assert summary.scored_rows == len(scored) - nan_rows
    assert (nan_rows > 0) == math.isnan(summary.rmse_raw)
    cold = modelling.cold_start_holdout_rmse(spark, data_dir).first()
    assert cold.test_rows == summary.test_rows and cold.dropped_rows >= summary.dropped_rows


def test_recommend_items_excludes_rated_and_is_ordered(spark, data_dir):
    recs = modelling.recommend_items_for_user(spark, data_dir, user_id=1, n=50).collect()
    rated = {r.item_id for r in clean_ratings(spark, data_dir).where("user_id = 1").collect()}
    assert 0 < len(recs) <= 50
    assert not rated & {r.item_id for r in recs}
    preds = [r.prediction for r in recs]
    assert preds == sorted(preds, reverse=True) and not any(math.isnan(p) for p in preds)
    assert modelling.recommend_items_for_user(spark, data_dir, user_id=-5).count() == 0


def _brute_top(queries, cands, k, exclude=None, cosine=False, skip_self=False):
    out = {}
    c_ids = sorted(cands)
    C = np.stack([cands[i] for i in c_ids]).astype(np.float32)
    for q, v in queries.items():
        if cosine:
            s = (C.astype(np.float64) @ v) / (np.linalg.norm(C.astype(np.float64), axis=1) * np.linalg.norm(v))
        else:
            s = np.zeros(len(c_ids), dtype=np.float32)
            for j in range(len(v)):
                s += np.float32(v[j]) * C[:, j]
        order = sorted(
            (i for i in range(len(c_ids)) if not (exclude and c_ids[i] in exclude.get(q, ())) and not (skip_self and c_ids[i] == q)),
            key=lambda i: (-s[i], c_ids[i]),
        )[:k]
        out[q] = [c_ids[i] for i in order]
    return out


def test_all_user_recommendations_match_brute_force(spark, data_dir):
    model = modelling.factor_model(spark, data_dir, "all")
    users = _vectors(model.userFactors.select("id", "features"))
    items = _vectors(model.itemFactors.select("id", "features"))
    got = {r.user_id: [e.item_id for e in r.recommendations] for r in modelling.recommend_all_users(spark, data_dir).collect()}
    assert got == _brute_top(users, items, 10)

    rated = {}
    for r in model_ratings(clean_ratings(spark, data_dir)).collect():
        rated.setdefault(r.user_id, set()).add(r.item_id)
    unrated = {}
    for r in modelling.recommend_unrated_all_users(spark, data_dir).orderBy("user_id", "rank").collect():
        unrated.setdefault(r.user_id, []).append(r.item_id)
    expected = {u: v for u, v in _brute_top(users, items, 10, exclude=rated).items() if v}
    assert unrated == expected

    per_movie = {}
    for r in modelling.recommend_all_movies(spark, data_dir).orderBy("item_id", "rank").collect():
        per_movie.setdefault(r.item_id, []).append(r.user_id)
    assert per_movie == _brute_top(items, users, 10)

    similar = {}
    for r in modelling.similar_movies_from_factors(spark, data_dir).orderBy("item_id", "rank").collect():
        assert -1 - 1e-9 <= r.cosine <= 1 + 1e-9
        similar.setdefault(r.item_id, []).append(r.similar_item_id)
    assert similar == _brute_top(items, items, 10, cosine=True, skip_self=True)


def test_sweep_and_selection(spark, data_dir):
    sweep = modelling.param_sweep(spark, data_dir).collect()
    assert sorted((r.rank, r.reg) for r in sweep) == sorted((a, b) for a in (10, 5, 1) for b in (1.0, 0.1, 0.01))
    best = modelling.select_best_params(spark, data_dir).first()
    assert best.test_rmse == min(r.test_rmse for r in sweep)


def test_ranking_metrics_are_fractions(spark, data_dir):
    m = modelling.ranking_metrics_holdout(spark, data_dir).first()
    assert m.users > 0 and 0 <= m.precision_at_10 <= 1 and 0 <= m.recall_at_10 <= 1


def test_top_k_slices_agree_with_single_broadcast(spark, data_dir):
    from starling.operators.factors import factor_table
    from starling.operators.topk import top_k_per_broadcast, top_k_per_row

    model = modelling.factor_model(spark, data_dir, "all")
    users, items = factor_table(model, "user"), factor_table(model, "item")

    def rows(df):
        return sorted((r.query_id, r.rank, r.cand_id) for r in df.collect())

    assert rows(top_k_per_row(users, items, 10, max_broadcast_rows=23)) == rows(top_k_per_row(users, items, 10))
    assert rows(top_k_per_broadcast(users, items, 10, max_broadcast_rows=23)) == rows(top_k_per_broadcast(users, items, 10))


def test_new_ratings_give_a_new_model(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/movie_ratings.parquet")
    path = str(tmp_path / "movie_ratings.parquet")
    rows.where("user_id % 2 = 0").write.parquet(path)
    before = modelling.fit_default_model(spark, str(tmp_path)).count()
    assert modelling.factor_model(spark, str(tmp_path), "all") is modelling.factor_model(spark, str(tmp_path), "all")
    rows.where("user_id % 2 = 1").write.mode("append").parquet(path)
    assert modelling.fit_default_model(spark, str(tmp_path)).count() > before


def test_fit_equals_the_blocked_solver(spark, data_dir, monkeypatch):
    from starling.operators import alternating
    from starling.operators.factors import fit_factors

    monkeypatch.setattr(alternating, "STEP", 40)  # viewers go on from one batch to the next
    monkeypatch.setattr(alternating, "PIECE", 7)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        data = model_ratings(clean_ratings(spark, data_dir))
        found, blocked = fit_factors(data), fit_factors(data, most_sums=0)
        for side in ("userFactors", "itemFactors"):
            a, b = (_vectors(getattr(m, side)) for m in (found, blocked))
            assert a.keys() == b.keys() and all(np.allclose(a[k], b[k], atol=1e-3) for k in a)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_sweep_reads_each_part_once_for_all_settings(spark, data_dir):
    plan = modelling.param_sweep(spark, data_dir, ranks=(2, 1), regs=(0.1, 1.0))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("split#" in line and "InMemoryRelation" in line for line in plan.splitlines()) == 2


@pytest.fixture
def large_joins(spark):
    """Joins as Spark plans them for tables too large to broadcast on its own."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _laid_out(spark):
    from starling.operators.alternating import by_viewer

    rows = spark.range(600).selectExpr("cast(id % 40 as int) user_id", "cast(id % 31 as int) item_id", "cast(1 + id % 5 as float) rating")
    return by_viewer(rows).persist()


def _moved(df):
    """Shuffles in the plan that ran which Spark added for a join or a group."""
    df.collect()
    return [line for line in df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines() if "ENSURE_REQUIREMENTS" in line]


def test_scoring_leaves_ratings_where_they_lie(spark, large_joins):
    from starling.operators.factors import FactorModel, score_with_models

    sides = [spark.range(n).selectExpr("cast(id as int) id", "array(cast(id as float), 1f) features") for n in (39, 31)]
    rows = _laid_out(spark)
    scored = score_with_models(rows, [FactorModel(*sides)] * 2)
    assert not [line for line in _moved(scored) if "user_id" in line]
    for r in scored.collect():
        expected = r.user_id * r.item_id + 1 if r.user_id < 39 else math.nan
        assert np.array_equal(r.predictions, [expected] * 2, equal_nan=True)
    rows.unpersist()


def test_movies_of_a_viewer_are_gathered_in_place(spark, large_joins):
    rows = _laid_out(spark)
    gathered = modelling.relevant_and_seen(rows.where("item_id % 5 > 0"), rows.where("item_id % 5 = 0"), 4)
    assert not _moved(gathered)
    expected = {}
    for r in rows.collect():
        if r.item_id % 5 or r.rating >= 4:
            expected.setdefault(r.user_id, ([], []))[r.item_id % 5 > 0].append(r.item_id)
    found = {r.user_id: (sorted(r.relevant), sorted(r.seen)) for r in gathered.collect()}
    assert found == {u: (sorted(a), sorted(b)) for u, (a, b) in expected.items() if a and b}
    rows.unpersist()
