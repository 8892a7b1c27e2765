"""Approximate and sampled jobs stay within their stated error against exact counts."""

import math

import duckdb
import pytest

from starling.plans import approx, housing
from tests import oracle


@pytest.fixture(scope="module")
def data_dir(data_root):
    return oracle.dataset(data_root, "odd")


def _exact(data_dir, sql):
    return dict(duckdb.sql(sql.format(t=f"'{data_dir}/movie_ratings.parquet'")).fetchall())


def test_distinct_raters_bounds(spark, data_dir):
    est = {r.item_id: r.viewers_est for r in approx.approx_distinct_raters_per_movie(spark, data_dir).collect()}
    exact = _exact(data_dir, "SELECT item_id, count(DISTINCT user_id) FROM {t} WHERE rating BETWEEN 1 AND 5 GROUP BY 1")
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - c) <= 0.25 * c + 1 for k, c in exact.items())
    assert sum(abs(est[k] - c) <= 0.1 * c + 1 for k, c in exact.items()) >= 0.99 * len(exact)


def test_daily_active_bounds(spark, data_dir):
    est = {r.day: r.viewers_est for r in approx.approx_daily_active_raters(spark, data_dir).collect()}
    exact = _exact(
        data_dir,
        "SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER), count(DISTINCT user_id) FROM {t} "
        "WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL GROUP BY 1",
    )
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - c) <= 0.15 * c + 1 for k, c in exact.items())


def test_heavy_hitters(spark, data_dir):
    got = {r.item_id: r.rows_est for r in approx.approx_heavy_hitter_movies(spark, data_dir).collect()}
    exact = _exact(data_dir, "SELECT item_id, count(*) FROM {t} WHERE rating BETWEEN 1 AND 5 GROUP BY 1")
    n = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.008 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_stratified_sample(spark, data_dir):
    sample = approx.sample_ratings_by_value(spark, data_dir)
    counts = {r.rating: r["count"] for r in sample.groupBy("rating").count().collect()}
    exact = _exact(data_dir, "SELECT rating, count(*) FROM {t} WHERE rating BETWEEN 1 AND 5 GROUP BY 1")
    for star, n in exact.items():
        p = approx.SAMPLE_FRACTIONS[star]
        assert abs(counts.get(star, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert sample.subtract(spark.read.parquet(f"{data_dir}/movie_ratings.parquet")).count() == 0


def test_housing_quartiles_rank_error(spark, data_dir):
    parsed = housing.parse_housing_lines(spark, data_dir).toPandas()
    for r in housing.approx_housing_quantiles(spark, data_dir).collect():
        vals = sorted(v for v in parsed[r.field].tolist() if v == v and v is not None)
        n = len(vals)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ok and min(abs(p - target) for p in ok) <= 0.01 * n + 1
