"""Loading, typing, validating and de-duplicating the raw rating, viewer and movie tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators import ratings as R
from starling.operators.relational import distinct_keys, filter_equals, preview
from starling.plans.common import (
    CLEAN_RATINGS_SQL,
    LATEST_PROFILES_SQL,
    MOVIE_GENRES_SQL,
    TYPED_VIEWERS_SQL,
    clean_ratings,
)
from starling.sources import tables
from starling.sources.movies import load_movies as type_movies
from starling.sources.movies import movie_genres
from starling.sources.viewers import latest_viewer_profiles as current_profile
from starling.sources.viewers import profile_history, type_viewers
from starling.sources.tables import RATING_COLUMNS


def dedup_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rating table most other jobs read, always derived from the raw rows.

    Store it with :func:`starling.operators.ratings.write_clean_ratings` and
    name it in :func:`starling.plans.common.clean_ratings` to read it instead.
    """
    return R.dedup_latest_ratings(tables.movie_ratings(spark, data_dir))


DEDUP_LATEST_RATINGS_SQL = CLEAN_RATINGS_SQL


def validate_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row that fails validation, with its first failed check (for quarantine)."""
    checked = R.with_validation(
        tables.movie_ratings(spark, data_dir), tables.viewers(spark, data_dir), tables.movies(spark, data_dir)
    )
    return checked.where(F.col("reason").isNotNull())


def split_validated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with reason) for a quarantine write."""
    checked = R.with_validation(
        tables.movie_ratings(spark, data_dir), tables.viewers(spark, data_dir), tables.movies(spark, data_dir)
    )
    return checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS), checked.where(F.col("reason").isNotNull())


def write_validated(passing: DataFrame, failing: DataFrame, passing_path: str, quarantine_path: str) -> None:
    """Pass valid rows on unchanged and append failing rows, with reason, to the quarantine table."""
    passing.write.mode("overwrite").parquet(passing_path)
    failing.write.mode("append").partitionBy("reason").parquet(quarantine_path)


_VALIDATION_CASE_SQL = """
  CASE WHEN r.rating IS NULL THEN 'rating_null'
       WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_range'
       WHEN r.rated_at IS NULL THEN 'rated_at_null'
       WHEN r.rated_at < 946684800
         OR CAST(r.rated_at AS HUGEINT) * 1000000 > epoch_us(r.received_at) + CAST(86400000000 AS HUGEINT)
         THEN 'rated_at_range'
       WHEN v.user_id IS NULL THEN 'unknown_viewer'
       WHEN m.item_id IS NULL THEN 'unknown_movie'
  END"""

_VALIDATED_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, r.rated_at, r.received_at, {_VALIDATION_CASE_SQL} AS reason
FROM movie_ratings r
LEFT JOIN (SELECT DISTINCT user_id FROM viewers) v ON v.user_id = r.user_id
LEFT JOIN (SELECT DISTINCT item_id FROM movies) m ON m.item_id = r.item_id
"""

VALIDATE_MOVIE_RATINGS_SQL = f"SELECT * FROM ({_VALIDATED_SQL}) t WHERE reason IS NOT NULL"


def rating_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per validation outcome ('ok' for passing rows) and their share of all rows."""
    checked = R.with_validation(
        tables.movie_ratings(spark, data_dir), tables.viewers(spark, data_dir), tables.movies(spark, data_dir)
    )
    counts = checked.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
    # The grouped result has at most seven rows, so a global window over it is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("reason", "rows", (F.col("rows") / total).alias("share"))


RATING_DEFECT_COUNTS_SQL = f"""
SELECT coalesce(reason, 'ok') AS reason, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM ({_VALIDATED_SQL}) t GROUP BY 1
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rating rows in arrival order (a top-n, not a full sort)."""
    order = [F.col(c).asc_nulls_first() for c in ("received_at", "user_id", "item_id", "rating", "rated_at")]
    return preview(tables.movie_ratings(spark, data_dir).orderBy(*order), n)


PREVIEW_ROWS_SQL = """
SELECT * FROM movie_ratings
ORDER BY received_at ASC NULLS FIRST, user_id ASC NULLS FIRST, item_id ASC NULLS FIRST,
         rating ASC NULLS FIRST, rated_at ASC NULLS FIRST
LIMIT 5
"""


def distinct_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item_id that occurs in the rating table, valid rating or not."""
    return distinct_keys(tables.movie_ratings(spark, data_dir), "item_id")


DISTINCT_RATED_MOVIES_SQL = "SELECT DISTINCT item_id FROM movie_ratings"


def user_rated_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Distinct movies a viewer gave a valid rating: their history, not a recommendation.

    The equality filter reaches the Parquet scan as a pushed filter.
    """
    own = filter_equals(tables.movie_ratings(spark, data_dir), "user_id", user_id)
    return distinct_keys(own.where(R.valid_star()), "item_id")


USER_RATED_HISTORY_SQL = "SELECT DISTINCT item_id FROM movie_ratings WHERE user_id = 1 AND rating BETWEEN 1 AND 5"


def load_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewer records typed from text; postal codes keep their leading zeros."""
    return type_viewers(tables.viewers(spark, data_dir))


LOAD_VIEWERS_SQL = TYPED_VIEWERS_SQL


def latest_viewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile per viewer and how many distinct records it had."""
    return current_profile(type_viewers(tables.viewers(spark, data_dir)))


LATEST_VIEWER_PROFILES_SQL = LATEST_PROFILES_SQL


def viewer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct profile version with valid_from / valid_to and the current flag."""
    return profile_history(type_viewers(tables.viewers(spark, data_dir)))


VIEWER_PROFILE_HISTORY_SQL = f"""
WITH typed AS (SELECT DISTINCT * FROM ({TYPED_VIEWERS_SQL}) t),
w AS (
  SELECT *, row_number() OVER o AS seq, lead(updated_at) OVER o AS valid_to
  FROM typed
  WINDOW o AS (PARTITION BY user_id ORDER BY updated_at ASC, occupation DESC NULLS FIRST,
               zip_code DESC NULLS FIRST, age DESC NULLS FIRST, gender DESC NULLS FIRST))
SELECT user_id, CAST(seq AS INTEGER) AS seq, age, gender, occupation, zip_code,
       updated_at AS valid_from, valid_to,
       seq = max(seq) OVER (PARTITION BY user_id) AS is_current
FROM w
"""


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue as item_id, title, release_date and the ordered 19-flag genre array."""
    return type_movies(tables.movies(spark, data_dir))


_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
RELEASE_DATE_SQL = (
    f"CASE WHEN regexp_full_match(release_date, '[0-9]{{2}}-({_MONTHS})-[0-9]{{4}}') "
    "THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END"
)

LOAD_MOVIES_SQL = f"""
SELECT item_id, title, {RELEASE_DATE_SQL} AS release_date,
       [{", ".join(f"CAST(genre_{k:02d} AS INTEGER)" for k in range(19))}] AS genre_array
FROM movies
"""


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre it carries, with the genre name."""
    g = tables.genres(spark, data_dir)
    # The genre list has 19 rows and never grows, so broadcasting it is bounded.
    return movie_genres(tables.movies(spark, data_dir)).join(F.broadcast(g), "genre_id", "left").select(
        "item_id", "genre_id", "name"
    )


MOVIE_GENRE_PAIRS_SQL = f"""
SELECT p.item_id, p.genre_id, g.name
FROM ({MOVIE_GENRES_SQL}) p LEFT JOIN genres g ON g.genre_id = p.genre_id
"""
