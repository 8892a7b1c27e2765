"""Stored tables: repeated, stopped and split deliveries give the same table."""

import uuid

import pytest
from pyspark.sql import functions as F

from starling.operators.ratings import valid_star
from starling.operators.storage import read_stored, replace_keys, update_stored
from starling.plans import deliveries
from starling.runtime import checkpoint_root
from starling.sources import tables
from tests import oracle


@pytest.fixture
def root(spark):
    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_rerun_is_idempotent(spark, data_root, root):
    data_dir = oracle.dataset(data_root, "odd")
    first = rows(deliveries.merge_rating_deliveries(spark, data_dir, state_root=root))
    assert first == rows(deliveries.merge_rating_deliveries(spark, data_dir, state_root=root))


def test_files_merged_one_by_one_give_the_same_table(spark, data_root, root):
    data_dir = oracle.dataset(data_root, "odd")
    target = tables.movie_ratings(spark, data_dir).where(valid_star()).select("user_id", "item_id", "rating", "rated_at")
    lines = tables.rating_lines(spark, data_dir)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    assert len(names) > 1
    deliveries.merge_deliveries(target, lines.where(F.col("file_name") <= names[0]), root)
    # A merge that stopped before it recorded its files is repeated.
    update_stored(deliveries.latest_per_pair(deliveries.good_ratings(lines)), f"{root}/ratings", "user_id", lambda a, b: deliveries.latest_per_pair(a.unionByName(b)))
    merged = deliveries.merge_deliveries(target.limit(0), lines, root)
    assert rows(merged) == rows(deliveries.merge_rating_deliveries(spark, data_dir))
    assert rows(read_stored(spark, f"{root}/files")) == [(n,) for n in names]


def test_incremental_totals_skip_applied_files(spark, data_root, root):
    data_dir = oracle.dataset(data_root, "odd")
    first = rows(deliveries.incremental_movie_stats(spark, data_dir, state_root=root))
    stored = read_stored(spark, f"{root}/totals").count()
    assert first == rows(deliveries.incremental_movie_stats(spark, data_dir, state_root=root))
    assert stored == read_stored(spark, f"{root}/totals").count()


def test_update_replaces_only_its_keys(spark, root):
    table = lambda pairs: spark.createDataFrame(pairs, "k long, v string")
    assert read_stored(spark, root) is None
    update_stored(table([(i, "old") for i in range(200)] + [(5, "older")]), root, "k", replace_keys("k"))
    for _ in range(2):
        found = update_stored(table([(5, "new"), (300, "new"), (300, "twice")]), root, "k", replace_keys("k"))
        assert rows(found) == sorted([(i, "old") for i in range(200) if i != 5] + [(5, "new"), (300, "new"), (300, "twice")], key=str)
    assert rows(update_stored(table([]), root, "k", replace_keys("k"))) == rows(found)
