"""Error intervals, varied lists and the model with offsets against plain versions."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.operators import bootstrap
from starling.operators.factors import factor_table, score_with_factors
from starling.operators.ratings import model_ratings
from starling.plans import modelling, quality
from starling.plans.common import clean_ratings
from starling.sources import tables

MASK = 2**64 - 1


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def plain_count(key, resample):
    """Poisson number of one row in one resample, with plain integers."""
    x = (key + 0x9E3779B97F4A7C15 * (resample + 1)) & MASK
    x = ((x ^ x >> 30) * 0xBF58476D1CE4E5B9) & MASK
    x = ((x ^ x >> 27) * 0x94D049BB133111EB) & MASK
    x = (x ^ x >> 31) >> 32
    total, count = math.exp(-1), 0
    while x >= round(2**32 * total) and count < 12:
        count += 1
        total += math.exp(-1) / math.factorial(count)
    return count


def test_intervals_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(1)
    rows = [(name, i, float(e)) for name, n in (("a", 1500), ("b", 40), ("c", 1)) for i, e in enumerate(rng.normal(0, 2, n) ** 2)]
    errors = spark.createDataFrame(rows, "part string, k long, squared double")
    keys = {r.k: r.h for r in errors.select("k", F.xxhash64("k").alias("h")).distinct().collect()}
    counts = {k: [plain_count(h & MASK, b) for b in range(200)] for k, h in keys.items()}
    found = {r.part: r for r in bootstrap.rmse_intervals(errors, "part", ["k"]).collect()}
    shuffled = {r.part: r for r in bootstrap.rmse_intervals(errors.repartition(5), "part", ["k"]).collect()}
    for name in "abc":
        own = [(k, e) for p, k, e in rows if p == name]
        drawn = [(sum(counts[k][b] for k, _ in own), sum(counts[k][b] * e for k, e in own)) for b in range(200)]
        low, high = np.percentile([math.sqrt(e / n) for n, e in drawn if n], [2.5, 97.5])
        r = found[name]
        assert r.rows == len(own) and math.isclose(r.rmse, math.sqrt(sum(e for _, e in own) / len(own)))
        assert math.isclose(r.rmse_low, low, rel_tol=1e-5) and math.isclose(r.rmse_high, high, rel_tol=1e-5)
        assert (r.rmse_low, r.rmse_high) == (shuffled[name].rmse_low, shuffled[name].rmse_high)


def test_holdout_intervals(spark, data_dir):
    found = {r.split: r for r in quality.holdout_rmse_intervals(spark, data_dir).collect()}
    summary = modelling.holdout_rmse(spark, data_dir).first()
    assert found["test"].rows == summary.scored_rows and math.isclose(found["test"].rmse, summary.rmse_clean)
    scored = score_with_factors(modelling.train_and_test(spark, data_dir)[0], modelling.factor_model(spark, data_dir, "train"))
    squares = np.array([(r.rating - r.prediction) ** 2 for r in scored.collect()])
    train = found["train"]
    spread = squares.std() / (2 * train.rmse * math.sqrt(len(squares)))
    assert train.rows == len(squares) > 1000
    assert abs(train.rmse_low - train.rmse + 1.96 * spread) < 0.8 * spread and abs(train.rmse_high - train.rmse - 1.96 * spread) < 0.8 * spread


def test_varied_lists_equal_a_plain_greedy_choice(spark, data_dir):
    model = modelling.factor_model(spark, data_dir, "all")
    users, movies = ({r.id: np.array(r.features, np.float32) for r in factor_table(model, side).collect()} for side in ("user", "item"))
    genres = {r.item_id: {k for k in range(1, 19) if r[f"genre_{k:02d}"] == 1} for r in tables.movies(spark, data_dir).collect()}
    rated = defaultdict(set)
    for r in model_ratings(clean_ratings(spark, data_dir)).collect():
        rated[r.user_id].add(r.item_id)
    ids = sorted(movies)
    matrix = np.stack([movies[i] for i in ids])
    similarity = lambda a, b: len(a & b) / len(a | b) if a | b else 0.0
    found = defaultdict(list)
    for r in quality.diverse_recommendations(spark, data_dir).orderBy("user_id", "rank").collect():
        found[r.user_id].append(r)
    assert set(found) == {u for u in users if set(ids) - rated[u]}
    plain = {(r.user_id, r.item_id) for r in modelling.recommend_unrated_all_users(spark, data_dir).where("rank = 1").collect()}
    assert {(u, rows[0].item_id) for u, rows in found.items()} == plain
    for user in sorted(found)[:60]:
        score = np.zeros(len(ids), np.float32)
        for j, x in enumerate(users[user]):
            score += x * matrix[:, j]
        left = {i: float(s) for i, s in zip(ids, score) if i not in rated[user]}
        near = dict.fromkeys(left, 0.0)
        for r in found[user]:
            best = min(left, key=lambda i: (-(left[i] - 0.5 * near[i]), i))
            assert (r.item_id, r.prediction, r.similarity) == (best, left[best], near[best])
            del left[best]
            for i in left:
                near[i] = max(near[i], similarity(genres.get(i, set()), genres.get(best, set())))
        assert [r.rank for r in found[user]] == list(range(1, len(found[user]) + 1)) and (len(found[user]) == 10 or not left)


def test_offsets_and_vectors_solve_their_equations(spark, data_dir, tmp_path):
    sides = {"user": {}, "item": {}}
    for r in quality.fit_biased_model(spark, data_dir, out=str(tmp_path / "model")).collect():
        sides[r.side][r.id] = np.array([r.bias, *r.features], float)
    ratings = model_ratings(clean_ratings(spark, data_dir)).collect()
    mean = np.mean([r.rating for r in ratings])
    own = defaultdict(list)
    for r in ratings:
        own[r.user_id].append(r)
    assert set(sides["user"]) == set(own) and set(sides["item"]) == {r.item_id for r in ratings}
    for user, rows in own.items():
        movies = np.array([sides["item"][r.item_id] for r in rows])
        z = np.column_stack((np.ones(len(rows)), movies[:, 1:]))
        target = np.array([r.rating for r in rows]) - mean - movies[:, 0]
        w = np.linalg.solve(z.T @ z + 0.1 * len(rows) * np.eye(6), z.T @ target)
        assert np.linalg.norm(w - sides["user"][user]) < 1e-3 * max(np.linalg.norm(w), 1e-2)
    stored = spark.read.parquet(str(tmp_path / "model"))
    assert stored.count() == len(sides["user"]) + len(sides["item"]) and math.isclose(stored.first().mean, mean)


def test_both_errors_are_reported(spark, data_dir):
    found = {r.model: r for r in quality.biased_holdout_rmse(spark, data_dir).collect()}
    assert set(found) == {"plain", "biased"} and found["biased"].test_rows == found["plain"].test_rows
    assert found["biased"].dropped_rows == found["plain"].dropped_rows
