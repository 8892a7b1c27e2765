"""Every job step that stores a table writes something readable with the expected rows."""

import os

from starling.operators.factors import write_factors
from starling.operators.ratings import write_clean_ratings
from starling.plans import cleaning, deliveries, housing, modelling
from starling.sources import tables
from starling.sources.housing import write_housing
from starling.sources.movies import write_movies
from starling.sources.rating_lines import parse_rating_lines, write_ingested
from starling.sources.viewers import write_current_profiles, write_viewers
from tests import oracle


def test_writers_round_trip(spark, data_root, tmp_path):
    data_dir = oracle.dataset(data_root, "odd")
    out = str(tmp_path)

    clean = cleaning.dedup_latest_ratings(spark, data_dir)
    write_clean_ratings(clean, os.path.join(out, "clean"))
    assert spark.read.parquet(os.path.join(out, "clean")).count() == clean.count()

    viewers = cleaning.load_viewers(spark, data_dir)
    write_viewers(viewers, os.path.join(out, "viewers"))
    assert spark.read.parquet(os.path.join(out, "viewers")).count() == tables.viewers(spark, data_dir).count()

    movies = cleaning.load_movies(spark, data_dir)
    write_movies(movies, os.path.join(out, "movies"))
    assert spark.read.parquet(os.path.join(out, "movies")).schema.simpleString() == movies.schema.simpleString()

    parsed = housing.parse_housing_lines(spark, data_dir)
    write_housing(parsed, os.path.join(out, "housing"))
    assert spark.read.parquet(os.path.join(out, "housing")).count() == parsed.count()

    bad = housing.housing_bad_lines(spark, data_dir)
    housing.write_housing_quarantine(bad, os.path.join(out, "housing_quarantine"))
    assert spark.read.parquet(os.path.join(out, "housing_quarantine")).count() == bad.count()

    lines = tables.rating_lines(spark, data_dir)
    write_ingested(parse_rating_lines(lines, keep_value=True), os.path.join(out, "good"), os.path.join(out, "bad"))
    good = spark.read.parquet(os.path.join(out, "good")).count()
    quarantined = spark.read.parquet(os.path.join(out, "bad"))
    assert good + quarantined.count() == lines.count()
    assert quarantined.where("reason IS NULL OR value IS NULL").count() == 0

    passing, failing = cleaning.split_validated(spark, data_dir)
    cleaning.write_validated(passing, failing, os.path.join(out, "passing"), os.path.join(out, "rating_quarantine"))
    stored_pass = spark.read.parquet(os.path.join(out, "passing")).count()
    stored_fail = spark.read.parquet(os.path.join(out, "rating_quarantine")).count()
    assert stored_pass + stored_fail == tables.movie_ratings(spark, data_dir).count()

    profiles = cleaning.latest_viewer_profiles(spark, data_dir)
    write_current_profiles(profiles, os.path.join(out, "profiles"))
    assert spark.read.parquet(os.path.join(out, "profiles")).count() == profiles.count()

    recs = modelling.recommend_unrated_all_users(spark, f"{data_root}/sf0.001")
    modelling.write_recommendations(recs, os.path.join(out, "recs"))
    assert spark.read.parquet(os.path.join(out, "recs")).count() == recs.count()

    write_factors(modelling.factor_model(spark, f"{data_root}/sf0.001", "all"), os.path.join(out, "factors"))
    stored = spark.read.parquet(os.path.join(out, "factors"))
    assert {r.side for r in stored.select("side").distinct().collect()} == {"user", "item"}
    assert deliveries.rating_line_defects(spark, data_dir).count() >= 1


def test_jobs_read_a_stored_clean_table(spark, data_root, tmp_path):
    import shutil

    from starling.plans import stats
    from starling.plans.common import clean_ratings

    folder = tmp_path / "data"
    folder.mkdir()
    for name in ("movie_ratings", "movies"):
        shutil.copy(f"{oracle.dataset(data_root, 'odd')}/{name}.parquet", folder / f"{name}.parquet")
    derived = sorted(map(tuple, stats.movie_rating_stats(spark, str(folder)).collect()))
    write_clean_ratings(cleaning.dedup_latest_ratings(spark, str(folder)), str(folder / "clean_ratings.parquet"))
    stored = clean_ratings(spark, str(folder), stored=str(folder / "clean_ratings.parquet"))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, clean_ratings(spark, str(folder)).collect()), key=str)
    # A stored table that nobody names changes nothing.
    assert sorted(map(tuple, stats.movie_rating_stats(spark, str(folder)).collect())) == derived
