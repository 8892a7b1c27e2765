"""Fold-in recommendations and monthly movie vectors against plain NumPy."""

import datetime
import uuid
from collections import defaultdict

import numpy as np
import pytest

from starling.operators.factors import factor_table, write_factors
from starling.operators.storage import read_stored
from starling.plans import deliveries, modelling, updates
from starling.plans.common import clean_ratings
from starling.runtime import checkpoint_root
from starling.sources import tables
from tests import oracle


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(data_root, request):
    return oracle.dataset(data_root, request.param)


def vectors(spark, data_dir, side):
    return {r.id: np.array(r.features, float) for r in factor_table(modelling.factor_model(spark, data_dir, "all"), side).collect()}


def solve(pairs, reg=0.1):
    """Ridge solution for (vector, rating) pairs."""
    z, r = np.array([v for v, _ in pairs]), np.array([x for _, x in pairs], float)
    return np.linalg.solve(z.T @ z + reg * len(pairs) * np.eye(z.shape[1]), z.T @ r)


def test_recommendations_after_delivery(spark, data_dir):
    movies = vectors(spark, data_dir, "item")
    titles = {r.item_id: r.title for r in tables.movies(spark, data_dir).collect()}
    targets = {r.user_id for r in deliveries.ingest_rating_lines(spark, data_dir).collect() if r.reason is None}
    current = defaultdict(dict)
    for r in deliveries.merge_rating_deliveries(spark, data_dir).collect():
        current[r.user_id][r.item_id] = r.rating
    found = defaultdict(list)
    for r in updates.recommend_after_delivery(spark, data_dir).orderBy("user_id", "rank").collect():
        found[r.user_id].append(r)
    ids = sorted(movies)
    matrix = np.stack([movies[i] for i in ids])
    expected = {u for u in targets if any(i in movies for i in current[u])}
    assert set(found) == {u for u in expected if set(ids) - set(current[u])} and len(found) > 10
    for user, recs in found.items():
        x = solve([(movies[i], r) for i, r in current[user].items() if i in movies])
        score = dict(zip(ids, matrix @ x))
        best = sorted((-s for i, s in score.items() if i not in current[user]))[:10]
        assert [r.rank for r in recs] == list(range(1, len(best) + 1))
        assert not {r.item_id for r in recs} & set(current[user])
        assert all(abs(r.prediction + s) < 1e-3 and abs(r.prediction - score[r.item_id]) < 1e-3 for r, s in zip(recs, best))
        assert all(r.title == titles.get(r.item_id) for r in recs)


def test_delivered_text_is_parsed_once(spark, data_dir):
    plan = updates.recommend_after_delivery(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan


def test_stored_vectors_and_recommendations(spark, data_dir):
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    write_factors(modelling.factor_model(spark, data_dir, "all"), f"{root}/factors")
    fresh = sorted(map(tuple, updates.recommend_after_delivery(spark, data_dir).collect()), key=str)
    for _ in range(2):
        kept = updates.recommend_after_delivery(spark, data_dir, factors=f"{root}/factors", out=f"{root}/recommendations")
        assert sorted(map(tuple, kept.collect()), key=str) == fresh
    assert read_stored(spark, f"{root}/recommendations").count() == len(fresh)


def test_monthly_vectors_and_drift(spark, data_dir):
    viewers, months = vectors(spark, data_dir, "user"), defaultdict(list)
    for r in clean_ratings(spark, data_dir).collect():
        if r.user_id in viewers and 0 <= r.item_id < 2**31 and r.rated_at is not None and updates.CALENDAR[0] <= r.rated_at <= updates.CALENDAR[1]:
            day = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=r.rated_at)
            months[r.item_id, day.year * 12 + day.month - 1].append((viewers[r.user_id], r.rating))
    rows = updates.movie_factor_drift(spark, data_dir, max_drift=0.01, min_ratings=3).collect()
    found = {(r.item_id, r.month.year * 12 + r.month.month - 1): r for r in rows}
    assert set(found) == {(i, m) for i, m in months if (i, m - 1) in months} and len(rows) == len(found) > 10
    for (item, month), r in found.items():
        now, then = months[item, month], months[item, month - 1]
        a, b = solve(now), solve(then)
        assert (r.ratings, r.previous_ratings) == (len(now), len(then))
        assert np.allclose(r.features, a, atol=1e-3) and np.allclose(r.previous_features, b, atol=1e-3)
        drift = 1 - a @ b / np.linalg.norm(a) / np.linalg.norm(b)
        assert abs(r.drift - drift) < 1e-3 and r.changed == (r.drift > 0.01 and min(len(now), len(then)) >= 3)
    assert any(r.changed for r in rows)
