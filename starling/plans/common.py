"""Inputs shared by many jobs, and the SQL that defines them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators.ratings import dedup_latest_ratings, valid_star
from starling.sources import tables
from starling.sources.tables import RATING_COLUMNS
from starling.sources.viewers import latest_viewer_profiles, type_viewers


def clean_ratings(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The clean rating table: one current valid rating per (viewer, movie).

    Derived from the raw rows, so new ratings always count.  A caller that keeps
    a clean table up to date (see :func:`starling.operators.ratings.write_clean_ratings`)
    names it in ``stored`` and saves the per-pair shuffle.
    """
    if stored:
        return spark.read.parquet(stored).select(*RATING_COLUMNS)
    return dedup_latest_ratings(tables.movie_ratings(spark, data_dir))


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows with a valid star value.

    Every (viewer, movie) pair with such a row has exactly one row in the
    clean table, so distinct viewers, movies or one viewer's movies can be
    read from these rows with a cheap distinct instead of the per-pair
    de-duplication shuffle.
    """
    return tables.movie_ratings(spark, data_dir).where(valid_star())


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_viewer_profiles(type_viewers(tables.viewers(spark, data_dir)))


# One current rating per (viewer, movie); precedence: rated_at (NULL last), received_at, rating.
CLEAN_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
      ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC) AS rn
  FROM movie_ratings WHERE rating BETWEEN 1 AND 5) t
WHERE rn = 1
"""

# Typed viewer records (see starling.sources.viewers.type_viewers).
TYPED_VIEWERS_SQL = r"""
SELECT user_id,
  CASE WHEN regexp_matches(a, '^[0-9]{1,3}$') AND CAST(a AS INTEGER) BETWEEN 1 AND 120
       THEN CAST(a AS INTEGER) END AS age,
  CASE WHEN upper(g) IN ('M', 'F') THEN upper(g) END AS gender,
  CASE WHEN o <> '' THEN lower(o) END AS occupation,
  CASE WHEN z <> '' THEN z END AS zip_code,
  updated_at
FROM (SELECT user_id, updated_at,
  regexp_replace(age, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS a,
  regexp_replace(gender, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS g,
  regexp_replace(occupation, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS o,
  regexp_replace(zip_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS z
  FROM viewers) v
"""

# Current profile per viewer plus the number of distinct records.
LATEST_PROFILES_SQL = f"""
WITH typed AS ({TYPED_VIEWERS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
      occupation ASC NULLS LAST, zip_code ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST) AS rn
  FROM typed),
versions AS (
  SELECT user_id, count(*) AS versions FROM (SELECT DISTINCT * FROM typed) d GROUP BY user_id)
SELECT r.user_id, r.age, r.gender, r.occupation, r.zip_code, r.updated_at, v.versions
FROM ranked r JOIN versions v USING (user_id) WHERE r.rn = 1
"""

# Genre membership of catalogue movies: one row per (item_id, genre_id) with flag 1.
MOVIE_GENRES_SQL = "\nUNION ALL\n".join(
    f"SELECT item_id, CAST({k} AS INTEGER) AS genre_id FROM movies WHERE genre_{k:02d} = 1" for k in range(19)
)
