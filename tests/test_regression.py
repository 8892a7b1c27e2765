"""Distributed least squares and the housing value model against NumPy."""

import hashlib
import math

import numpy as np
import pytest

from starling.operators.regression import fit_linear
from starling.plans import housing
from starling.sources.housing import HOUSING_FIELDS
from tests import oracle

FIELDS = [f for f in HOUSING_FIELDS if f != "medv"]


def test_nearly_dependent_fields(spark):
    rng = np.random.default_rng(1)
    a, noise = rng.normal(1000, 1, 4000), rng.normal(0, 1, 4000)
    rows = np.column_stack((a, a + 1e-6 * noise, 3 * a + noise, np.zeros(4000), 2 * a))
    target = 5 + a - 2e5 * (rows[:, 1] - a) + rng.normal(0, 0.1, 4000)
    data = spark.createDataFrame(np.column_stack((rows, target)).tolist(), "a double, b double, c double, zero double, twice double, y double").repartition(7)
    intercept, weights = fit_linear(data, ["a", "b", "c", "zero", "twice"], "y")
    errors = target - intercept - rows @ np.array(list(weights.values()))
    best = np.linalg.lstsq(np.column_stack((np.ones(4000), rows - rows.mean(0))), target, rcond=None)[0]
    least = target - np.column_stack((np.ones(4000), rows - rows.mean(0))) @ best
    assert abs(errors.sum()) < 1e-3 and errors @ errors < 1.0001 * (least @ least)
    assert fit_linear(data.limit(0), ["a"], "y") is None


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_housing_predictions(spark, data_root, dataset, tmp_path):
    data_dir = oracle.dataset(data_root, dataset)
    con = oracle.duck(data_dir)
    names = ", ".join(HOUSING_FIELDS)
    records = {(r[0], r[1]): r[2:] for r in con.sql(f"SELECT file_name, line_no, value, {names} FROM ({housing._HOUSING_REASON_SQL}) t WHERE reason IS NULL").fetchall()}
    train = {k: int(hashlib.md5(b"1:" + v[0].encode()).hexdigest()[:8], 16) % 100 < 80 for k, v in records.items()}
    matrix = lambda keys: np.array([[1, *records[k][1:-1]] for k in keys], float)
    known = [k for k in records if train[k]]
    weights = np.linalg.lstsq(matrix(known), np.array([records[k][-1] for k in known]), rcond=None)[0]
    expected = dict(zip(records, matrix(records) @ weights))
    found = {(r.file_name, r.line_no): r for r in housing.predict_housing_values(spark, data_dir, model=str(tmp_path / "model")).collect()}
    assert set(found) == set(records) and len(found) > 50
    for key, r in found.items():
        assert r.split == ("train" if train[key] else "test") and math.isclose(r.prediction, expected[key], rel_tol=1e-6, abs_tol=1e-6)
    assert abs(sum(r.prediction - r.medv for r in found.values() if r.split == "train")) < 1e-5
    assert {r.term for r in spark.read.parquet(str(tmp_path / "model")).collect()} == {"intercept", *FIELDS}
    errors = {r.split: r for r in housing.housing_value_errors(spark, data_dir).collect()}
    for split in ("train", "test"):
        part = [(r.prediction - r.medv) ** 2 for r in found.values() if r.split == split]
        assert errors[split].records == len(part) and math.isclose(errors[split].rmse, math.sqrt(sum(part) / len(part)), rel_tol=1e-9)
