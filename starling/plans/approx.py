"""Approximate and sampled summaries of the rating rows.

Distinct counts use Spark's HyperLogLog++ aggregate, which merges fixed-size
sketches map-side, so memory per group does not grow with the data.  Heavy
hitters are counted exactly: a hash aggregate over the bounded catalogue
combines map-side and is cheaper than a sketch collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import day_of_epoch_seconds
from starling.operators.ratings import valid_star
from starling.sources import tables

# Relative standard deviation of the distinct-count sketches.  About 99% of
# estimates fall within 2.6 standard deviations, so these keep 99% of groups
# within 10% (per movie) and 5% (per day).  A smaller rsd costs memory per
# group: the per-movie sketch is kept small because there is one per movie in
# every task's partial aggregate, while there are only a few thousand days.
MOVIE_DISTINCT_RSD = 0.03
DAY_DISTINCT_RSD = 0.01

# Stratified sampling fractions by star value: rare low ratings are kept.
SAMPLE_FRACTIONS = {1: 1.0, 2: 0.5, 3: 0.1, 4: 0.1, 5: 0.1}


def _valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.movie_ratings(spark, data_dir).where(valid_star())


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str, rsd: float = MOVIE_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct viewers per movie among valid rating rows."""
    return _valid_rows(spark, data_dir).groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("viewers_est")
    )


def approx_daily_active_raters(spark: SparkSession, data_dir: str, rsd: float = DAY_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct viewers per UTC day of rated_at among valid, timed rows."""
    rows = _valid_rows(spark, data_dir).where(F.col("rated_at").isNotNull())
    return rows.groupBy(day_of_epoch_seconds("rated_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("viewers_est")
    )


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of valid rating rows (repeats included), with counts."""
    per_movie = _valid_rows(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("rows_est"))
    total = _valid_rows(spark, data_dir).select(F.count(F.lit(1))).scalar()
    return per_movie.where(F.col("rows_est") >= F.lit(share) * total)


def sample_ratings_by_value(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Seeded stratified Bernoulli sample of valid rows: every 1-star row, half the 2s, a tenth of the rest."""
    return _valid_rows(spark, data_dir).sampleBy("rating", SAMPLE_FRACTIONS, seed)


# Counts are exact, so the result is fully determined: movies with at least 1% of valid rows.
APPROX_HEAVY_HITTER_MOVIES_SQL = """
SELECT item_id, count(*) AS rows_est FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM movie_ratings WHERE rating BETWEEN 1 AND 5)
"""
