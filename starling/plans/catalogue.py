"""Films that the catalogue lists more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.joins import bounded_broadcast
from starling.operators.ratings import dedup_latest_ratings
from starling.sources import tables

# Unicode's white space.
WHITE_SPACE = r"\p{IsWhite_Space}+"


def film_ids(movies: DataFrame) -> DataFrame:
    """``(item_id, film_id)`` for the whole catalogue.

    Movies are one film when their titles are equal apart from case and white space; its
    id is the smallest ``item_id``.  Null and blank titles match no other.
    """
    plain = F.lower(F.trim(F.regexp_replace("title", WHITE_SPACE, " ")))
    named = movies.select("item_id", F.when(plain != "", plain).alias("name"))
    first = F.min("item_id").over(Window.partitionBy("name"))
    films = named.where("name IS NOT NULL").select("item_id", first.alias("film_id"))
    return films.unionByName(named.where("name IS NULL").select("item_id", F.col("item_id").alias("film_id")))


def movie_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which film each movie of the catalogue belongs to."""
    return film_ids(tables.movies(spark, data_dir))


MOVIE_FILMS_SQL = r"""
WITH named AS (
  SELECT item_id, nullif(lower(trim(regexp_replace(title,
    '[\t\n\v\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')), '') AS name
  FROM movies)
SELECT item_id, CASE WHEN name IS NULL THEN item_id ELSE min(item_id) OVER (PARTITION BY name) END AS film_id FROM named
"""


def merge_duplicate_movies(spark: SparkSession, data_dir: str, films: str | None = None) -> DataFrame:
    """One current rating per viewer and film, whichever of the film's ids it was given for.

    Ratings take the id of their film before they are reduced, so re-ratings under another
    id count as such.  With ``films``, the table from item_id to film_id is stored there.
    """
    found = movie_films(spark, data_dir)
    if films:
        found.write.mode("overwrite").parquet(films)
        found = spark.read.parquet(films)
    # Catalogue-sized, and broadcast after a count check, so a movie with many ratings does not load one task.
    known, _ = bounded_broadcast(found)
    keyed = tables.movie_ratings(spark, data_dir).join(known, "item_id", "left").withColumn("item_id", F.coalesce("film_id", "item_id"))
    return dedup_latest_ratings(keyed).withColumnRenamed("item_id", "film_id")


MERGE_DUPLICATE_MOVIES_SQL = f"""
SELECT user_id, film_id, rating, rated_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, film_id ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC) AS rn
  FROM (SELECT r.user_id, coalesce(f.film_id, r.item_id) AS film_id, r.rating, r.rated_at, r.received_at
        FROM movie_ratings r LEFT JOIN ({MOVIE_FILMS_SQL}) f ON f.item_id = r.item_id WHERE r.rating BETWEEN 1 AND 5) k) t
WHERE rn = 1
"""
