"""Jobs on the fitted model against brute force: viewers for a movie, the default model, single sweep fits and the random split."""

import math
from collections import defaultdict

import numpy as np
import pytest

from starling.operators.factors import FactorSettings, factor_table, score_with_factors
from starling.plans import candidates, modelling
from starling.plans.common import clean_ratings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def vectors(model, side):
    return {r.id: np.array(r.features, float) for r in factor_table(model, side).collect()}


def test_best_new_viewers_for_a_movie(spark, data_dir):
    model = modelling.factor_model(spark, data_dir, "all")
    users, movie = vectors(model, "user"), vectors(model, "item")[42]
    raters = {r.user_id for r in clean_ratings(spark, data_dir).where("item_id = 42").collect()}
    scores = {u: float(x @ movie) for u, x in users.items() if u not in raters}
    found = modelling.recommend_users_for_item(spark, data_dir, item_id=42, n=10).collect()
    assert len(found) == min(10, len(scores)) > 0 and not raters & {r.user_id for r in found}
    for r, best in zip(found, sorted(scores.values(), reverse=True)):
        assert abs(r.prediction - best) < 1e-4 and abs(r.prediction - scores[r.user_id]) < 1e-4


def test_default_model_solves_its_equations(spark, data_dir):
    found = {r.id: np.array(r.features, float) for r in modelling.fit_default_model(spark, data_dir).collect()}
    movies = vectors(modelling.factor_model(spark, data_dir, "train", FactorSettings(rank=10)), "item")
    own = defaultdict(list)
    for r in modelling.train_and_test(spark, data_dir)[0].collect():
        own[r.user_id].append((movies[r.item_id], r.rating))
    assert set(found) == set(own)
    for user, rows in own.items():
        y, r = np.array([v for v, _ in rows]), np.array([x for _, x in rows])
        x = np.linalg.solve(y.T @ y + 0.1 * len(rows) * np.eye(10), y.T @ r)
        assert np.linalg.norm(x - found[user]) < 1e-3 * max(1, np.linalg.norm(x))


def test_sweep_errors_equal_single_fits(spark, data_dir):
    parts = modelling.train_and_test(spark, data_dir)
    for row in modelling.param_sweep(spark, data_dir, ranks=(5, 1), regs=(0.1,)).collect():
        model = modelling.factor_model(spark, data_dir, "train", FactorSettings(rank=row["rank"], reg=row.reg))
        for rows, error in zip(parts, (row.train_rmse, row.test_rmse)):
            squares = [(r.rating - r.prediction) ** 2 for r in score_with_factors(rows, model).collect() if not math.isnan(r.prediction)]
            assert math.isclose(error, math.sqrt(sum(squares) / len(squares)), rel_tol=1e-6)


def test_random_split_is_a_partition_of_about_80_to_20(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = candidates.random_split_80_20(spark, folder).collect()
    clean = {(r.user_id, r.item_id, r.rating) for r in clean_ratings(spark, folder).collect()}
    assert len(rows) == len(clean) and {tuple(r)[:3] for r in rows} == clean
    share = sum(r.split == "train" for r in rows) / len(rows)
    assert abs(share - 0.8) < 5 * math.sqrt(0.16 / len(rows))
