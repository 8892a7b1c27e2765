"""Summary statistics of the clean ratings by movie, viewer, genre and audience segment.

Aggregations reduce the clean ratings to one row per movie or per viewer
before any join, so joins with the catalogue or with profiles move reduced
rows rather than every rating, and a movie that holds a large share of all
ratings is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.columns import cubed, square
from starling.operators.joins import bounded_broadcast
from starling.plans.common import (
    CLEAN_RATINGS_SQL,
    LATEST_PROFILES_SQL,
    MOVIE_GENRES_SQL,
    clean_ratings,
    current_profiles,
)
from starling.sources import tables
from starling.sources.movies import load_movies, movie_genres
from starling.sources.tables import GENRE_COLUMNS


def _per_movie(clean: DataFrame) -> DataFrame:
    return clean.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").cast("bigint").alias("rating_sum")
    )


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged in one task,
    so only k rows per partition move; the numbering window then sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation and range of each movie's clean ratings, with title."""
    stats = clean_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("stddev"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    titles = tables.movies(spark, data_dir).select("item_id", "title")
    return stats.join(titles, "item_id", "left")


MOVIE_RATING_STATS_SQL = f"""
SELECT c.item_id, count(*) AS ratings, avg(c.rating) AS mean, stddev_samp(c.rating) AS stddev,
       min(c.rating) AS min_rating, max(c.rating) AS max_rating, any_value(m.title) AS title
FROM ({CLEAN_RATINGS_SQL}) c LEFT JOIN movies m ON m.item_id = c.item_id
GROUP BY c.item_id
"""


def viewer_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of each viewer's clean ratings and their first and last rating times."""
    return clean_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


VIEWER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS ratings, avg(rating) AS mean,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY user_id
"""


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per movie with the number of clean 1..5 star ratings."""
    counts = [F.count(F.when(F.col("rating") == k, 1)).alias(f"stars_{k}") for k in range(1, 6)]
    return clean_ratings(spark, data_dir).groupBy("item_id").agg(*counts)


RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT item_id, {", ".join(f"count(*) FILTER (WHERE rating = {k}) AS stars_{k}" for k in range(1, 6))}
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY item_id
"""


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k movies with the most clean ratings (ties to the lower id), with titles."""
    per_movie = _per_movie(clean_ratings(spark, data_dir)).select("item_id", "ratings")
    top = _ranked(per_movie, [F.desc("ratings"), F.asc("item_id")], k)
    titles = tables.movies(spark, data_dir).select("item_id", "title")
    return top.join(titles, "item_id", "left").select("rank", "item_id", "ratings", "title")


MOST_RATED_MOVIES_SQL = f"""
WITH per AS (SELECT item_id, count(*) AS ratings FROM ({CLEAN_RATINGS_SQL}) c GROUP BY item_id),
top AS (SELECT CAST(row_number() OVER (ORDER BY ratings DESC, item_id) AS INTEGER) AS rank, item_id, ratings FROM per)
SELECT t.rank, t.item_id, t.ratings, m.title FROM top t LEFT JOIN movies m ON m.item_id = t.item_id
WHERE t.rank <= 20
"""


def top_movies_by_mean(spark: SparkSession, data_dir: str, k: int = 20, min_ratings: int = 50) -> DataFrame:
    """Best mean clean rating among movies with at least ``min_ratings`` ratings."""
    per_movie = clean_ratings(spark, data_dir).groupBy("item_id").agg(
        F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("ratings")
    )
    eligible = per_movie.where(F.col("ratings") >= min_ratings)
    top = _ranked(eligible, [F.desc("mean"), F.desc("ratings"), F.asc("item_id")], k)
    return top.select("rank", "item_id", "mean", "ratings")


TOP_MOVIES_BY_MEAN_SQL = f"""
WITH per AS (SELECT item_id, avg(rating) AS mean, count(*) AS ratings
             FROM ({CLEAN_RATINGS_SQL}) c GROUP BY item_id HAVING count(*) >= 50),
top AS (SELECT CAST(row_number() OVER (ORDER BY mean DESC, ratings DESC, item_id) AS INTEGER) AS rank, * FROM per)
SELECT rank, item_id, mean, ratings FROM top WHERE rank <= 20
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, rated movies and mean rating per genre (a rating counts for each genre of its movie)."""
    per_movie = _per_movie(clean_ratings(spark, data_dir))
    by_genre = (
        per_movie.join(movie_genres(tables.movies(spark, data_dir)), "item_id")
        .groupBy("genre_id")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.count(F.lit(1)).alias("movies"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("mean"),
        )
    )
    names = F.broadcast(tables.genres(spark, data_dir))
    return by_genre.join(names, "genre_id", "left").select("genre_id", "name", "ratings", "movies", "mean")


GENRE_RATING_STATS_SQL = f"""
SELECT g.genre_id, n.name, count(*) AS ratings, count(DISTINCT c.item_id) AS movies, avg(c.rating) AS mean
FROM ({CLEAN_RATINGS_SQL}) c JOIN ({MOVIE_GENRES_SQL}) g ON g.item_id = c.item_id
LEFT JOIN genres n ON n.genre_id = g.genre_id
GROUP BY g.genre_id, n.name
"""


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies carrying each pair of genres together.

    All 171 genre pairs are counted in one aggregate pass over the catalogue
    (one partial row per task), then unpivoted; no self-join is needed.
    """
    pairs = list(combinations(range(len(GENRE_COLUMNS)), 2))
    m = tables.movies(spark, data_dir)
    sums = m.agg(
        *[
            F.count(F.when((F.col(GENRE_COLUMNS[a]) == 1) & (F.col(GENRE_COLUMNS[b]) == 1), 1)).alias(f"p_{a}_{b}")
            for a, b in pairs
        ]
    )
    stacked = ", ".join(f"{a}, {b}, p_{a}_{b}" for a, b in pairs)
    return sums.select(F.expr(f"stack({len(pairs)}, {stacked}) AS (genre_a, genre_b, movies)")).where(
        F.col("movies") > 0
    ).select(F.col("genre_a").cast("int"), F.col("genre_b").cast("int"), F.col("movies").cast("bigint"))


GENRE_COOCCURRENCE_SQL = f"""
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS movies
FROM ({MOVIE_GENRES_SQL}) a JOIN ({MOVIE_GENRES_SQL}) b ON a.item_id = b.item_id AND a.genre_id < b.genre_id
GROUP BY 1, 2
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most-rated movies of each genre, ties to the lower id.

    The window sees one row per (genre, rated movie), a set bounded by the
    catalogue, never the ratings themselves.
    """
    per_movie = _per_movie(clean_ratings(spark, data_dir)).select("item_id", "ratings")
    per_genre = per_movie.join(movie_genres(tables.movies(spark, data_dir)), "item_id")
    w = Window.partitionBy("genre_id").orderBy(F.desc("ratings"), F.asc("item_id"))
    return (
        per_genre.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("genre_id", "rank", "item_id", "ratings")
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH per AS (SELECT item_id, count(*) AS ratings FROM ({CLEAN_RATINGS_SQL}) c GROUP BY item_id),
r AS (SELECT g.genre_id, CAST(row_number() OVER (PARTITION BY g.genre_id ORDER BY p.ratings DESC, p.item_id) AS INTEGER) AS rank,
             p.item_id, p.ratings
      FROM per p JOIN ({MOVIE_GENRES_SQL}) g ON g.item_id = p.item_id)
SELECT * FROM r WHERE rank <= 5
"""


def rating_power_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: count and exact sums of ratings, squares and cubes as decimal(38,0)."""
    r = F.col("rating")
    return clean_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum(r.cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum_rating"),
        F.sum(square(r)).cast("decimal(38,0)").alias("sum_squares"),
        F.sum(cubed(r)).cast("decimal(38,0)").alias("sum_cubes"),
    )


RATING_POWER_SUMS_SQL = f"""
SELECT item_id, count(*) AS ratings,
       CAST(sum(CAST(rating AS HUGEINT)) AS DECIMAL(38,0)) AS sum_rating,
       CAST(sum(CAST(rating AS HUGEINT) * rating) AS DECIMAL(38,0)) AS sum_squares,
       CAST(sum(CAST(rating AS HUGEINT) * rating * rating) AS DECIMAL(38,0)) AS sum_cubes
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY item_id
"""


def _per_viewer_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings reduced to (user_id, genre_id): count and rating sum."""
    clean = clean_ratings(spark, data_dir)
    # One row per (movie, genre): bounded by the catalogue, so it is broadcast
    # after a count check and the most-rated movie never loads one join task.
    genre_rows, _ = bounded_broadcast(movie_genres(tables.movies(spark, data_dir)))
    return (
        clean.join(genre_rows, "item_id")
        .groupBy("user_id", "genre_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
    )


def occupation_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct viewers and mean rating per (occupation, genre) from current profiles."""
    profiles = current_profiles(spark, data_dir).where(F.col("occupation").isNotNull()).select("user_id", "occupation")
    return (
        _per_viewer_genre(spark, data_dir)
        .join(profiles, "user_id")
        .groupBy("occupation", "genre_id")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.count(F.lit(1)).alias("viewers"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("mean"),
        )
    )


OCCUPATION_GENRE_RATINGS_SQL = f"""
SELECT p.occupation, g.genre_id, count(*) AS ratings, count(DISTINCT c.user_id) AS viewers, avg(c.rating) AS mean
FROM ({CLEAN_RATINGS_SQL}) c
JOIN ({LATEST_PROFILES_SQL}) p ON p.user_id = c.user_id
JOIN ({MOVIE_GENRES_SQL}) g ON g.item_id = c.item_id
WHERE p.occupation IS NOT NULL
GROUP BY 1, 2
"""


def _per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")
    )


def age_gender_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean by age band and gender with band, gender and overall subtotals."""
    profiles = current_profiles(spark, data_dir).select(
        "user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "gender"
    )
    cubed_groups = (
        _per_viewer(spark, data_dir)
        .join(profiles, "user_id")
        .cube("age_band", "gender")
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("ratings").alias("ratings"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("mean"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, "band_gender")
        .when(F.col("gid") == 1, "band")
        .when(F.col("gid") == 2, "gender")
        .otherwise("total")
    )
    return cubed_groups.select(level.alias("level"), "age_band", "gender", "ratings", "mean")


AGE_GENDER_ROLLUP_SQL = f"""
WITH j AS (SELECT CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band, p.gender, c.rating
           FROM ({CLEAN_RATINGS_SQL}) c JOIN ({LATEST_PROFILES_SQL}) p ON p.user_id = c.user_id)
SELECT CASE grouping(age_band, gender) WHEN 0 THEN 'band_gender' WHEN 1 THEN 'band'
            WHEN 2 THEN 'gender' ELSE 'total' END AS level,
       age_band, gender, count(*) AS ratings, avg(rating) AS mean
FROM j GROUP BY CUBE (age_band, gender)
"""


def zip_region_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, ratings and mean rating by the leading digit of the postal code."""
    z = F.col("zip_code")
    region = F.when(z.isNull(), "unknown").when(z.rlike("^[0-9]"), F.substring(z, 1, 1)).otherwise("other")
    profiles = current_profiles(spark, data_dir).select("user_id", region.alias("region"))
    return (
        _per_viewer(spark, data_dir)
        .join(profiles, "user_id")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.sum("ratings").alias("ratings"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("mean"),
        )
    )


ZIP_REGION_RATING_STATS_SQL = f"""
WITH p AS (SELECT user_id, CASE WHEN zip_code IS NULL THEN 'unknown'
                               WHEN regexp_matches(zip_code, '^[0-9]') THEN substr(zip_code, 1, 1)
                               ELSE 'other' END AS region
           FROM ({LATEST_PROFILES_SQL}) x)
SELECT p.region, count(DISTINCT c.user_id) AS viewers, count(*) AS ratings, avg(c.rating) AS mean
FROM ({CLEAN_RATINGS_SQL}) c JOIN p ON p.user_id = c.user_id GROUP BY p.region
"""


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies, rated movies, ratings and mean rating per release year."""
    catalogue = load_movies(tables.movies(spark, data_dir)).where(F.col("release_date").isNotNull())
    dated = catalogue.select("item_id", F.year("release_date").alias("year"))
    per_movie = _per_movie(clean_ratings(spark, data_dir))
    return (
        dated.join(per_movie, "item_id", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.count("ratings").alias("rated_movies"),
            F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("mean"),
        )
    )


def _release_year_sql() -> str:
    from starling.plans.cleaning import RELEASE_DATE_SQL

    return f"""
WITH d AS (SELECT item_id, CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year FROM movies),
per AS (SELECT item_id, count(*) AS ratings, sum(rating) AS rating_sum FROM ({CLEAN_RATINGS_SQL}) c GROUP BY item_id)
SELECT d.year, count(*) AS movies, count(per.ratings) AS rated_movies,
       CAST(coalesce(sum(per.ratings), 0) AS BIGINT) AS ratings, sum(per.rating_sum) / sum(per.ratings) AS mean
FROM d LEFT JOIN per ON per.item_id = d.item_id WHERE d.year IS NOT NULL GROUP BY d.year
"""


RELEASE_YEAR_STATS_SQL = _release_year_sql()


def viewer_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's share of ratings and mean rating per genre, over ratings of catalogue movies."""
    clean = clean_ratings(spark, data_dir)
    catalogue_ids = tables.movies(spark, data_dir).select("item_id")
    counted = clean.join(catalogue_ids, "item_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        _per_viewer_genre(spark, data_dir)
        .join(counted, "user_id")
        .select(
            "user_id",
            "genre_id",
            "ratings",
            (F.col("ratings") / F.col("n")).alias("share"),
            (F.col("rating_sum") / F.col("ratings")).alias("mean"),
        )
    )


VIEWER_GENRE_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_RATINGS_SQL}) x WHERE item_id IN (SELECT item_id FROM movies)),
n AS (SELECT user_id, count(*) AS n FROM c GROUP BY user_id)
SELECT c.user_id, g.genre_id, count(*) AS ratings, count(*) / any_value(n.n) AS share, avg(c.rating) AS mean
FROM c JOIN ({MOVIE_GENRES_SQL}) g ON g.item_id = c.item_id JOIN n ON n.user_id = c.user_id
GROUP BY 1, 2
"""
