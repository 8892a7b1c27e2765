"""Profiles in force at a rating's time, and films under several ids, on small hand-built rows."""

import datetime

from starling.plans.audience import attach_profiles
from starling.plans.catalogue import film_ids, merge_duplicate_movies
from starling.sources.viewers import profile_history
from tests import oracle

PROFILE = "user_id long, age int, gender string, occupation string, zip_code string, updated_at timestamp"


def at(seconds, micros=0):
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc) + datetime.timedelta(microseconds=micros)


def test_version_in_force(spark):
    records = [(1, 30, "M", None, "01234", at(1000)), (1, 31, "M", "writer", "01234", at(2000, 1)), (1, 40, None, "b", None, at(9000)), (1, 41, None, "a", None, at(9000)), (2, 5, "F", "x", "y", at(0))]
    ratings = [(1, i, 3, t) for i, t in enumerate([999, 1000, 2000, 2001, 8999, 9000, 10**12, None, 0])] + [(2, 1, 4, 5), (3, 1, 4, 5000)]
    found = attach_profiles(spark.createDataFrame(ratings, "user_id long, item_id long, rating int, rated_at long"), profile_history(spark.createDataFrame(records, PROFILE)))
    assert found.columns == ["user_id", "item_id", "rating", "rated_at", "seq", "age", "gender", "occupation", "zip_code"]
    rows = {(r.user_id, r.item_id): r for r in found.collect()}
    assert len(rows) == len(ratings)
    assert [rows[1, i].age for i in range(9)] == [None, 30, 30, 31, 31, 41, 41, None, None]
    assert [rows[1, i].seq for i in range(9)] == [None, 1, 1, 2, 2, 4, 4, None, None]
    assert rows[1, 1].occupation is None and rows[1, 1].zip_code == "01234"
    assert rows[2, 1].age == 5 and rows[3, 1].seq is None


def test_titles_that_name_one_film(spark):
    titles = ["Heat (1995)", " heat\t(1995)", "HEAT (1995) ", "Heat (1996)", "Heat  ( 1995)", "É", "é", "e", None, "", "  ", None]
    movies = spark.createDataFrame([(i + 1, t) for i, t in enumerate(titles)], "item_id long, title string")
    assert {r.item_id: r.film_id for r in film_ids(movies).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12}


def test_stored_film_table(spark, data_root, tmp_path):
    data_dir = oracle.dataset(data_root, "odd")
    merged = merge_duplicate_movies(spark, data_dir, films=str(tmp_path / "films"))
    assert merged.count() == merge_duplicate_movies(spark, data_dir).count()
    assert spark.read.parquet(str(tmp_path / "films")).count() == spark.read.parquet(f"{data_dir}/movies.parquet").count()
