"""Candidate sets and train/test splits that the recommendation and evaluation jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import holdout_bucket
from starling.plans.common import CLEAN_RATINGS_SQL, clean_ratings, valid_ratings

TRAIN_PERCENT = 80


def unrated_items(clean: DataFrame, user_id: int) -> DataFrame:
    """(user_id, item_id) for every rated movie the viewer has no clean rating for.

    ``clean`` may be the clean table or the valid raw rows, which have the
    same (viewer, movie) pairs.  A left anti join against the viewer's own
    movies; the viewer filter reaches the scan, so that side stays small.
    """
    rated = clean.where(F.col("user_id") == user_id).select("item_id")
    return (
        clean.select("item_id")
        .distinct()
        .join(rated, "item_id", "left_anti")
        .select(F.lit(user_id).cast("bigint").alias("user_id"), "item_id")
    )


def non_raters(clean: DataFrame, item_id: int) -> DataFrame:
    """(item_id, user_id) for every viewer with clean ratings but none of this movie."""
    raters = clean.where(F.col("item_id") == item_id).select("user_id")
    return (
        clean.select("user_id")
        .distinct()
        .join(raters, "user_id", "left_anti")
        .select(F.lit(item_id).cast("bigint").alias("item_id"), "user_id")
    )


def rated_items(clean: DataFrame) -> DataFrame:
    """``(id, rated)``: the distinct movies of every viewer, from the clean table or the valid raw rows."""
    return clean.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("rated"))  # bounded by the catalogue


def unrated_movies_for_user(spark: SparkSession, data_dir: str, user_id: int = 688) -> DataFrame:
    """Every rated movie the viewer has not rated, paired with the viewer: the recommendation candidates."""
    return unrated_items(valid_ratings(spark, data_dir), user_id)


UNRATED_MOVIES_FOR_USER_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL})
SELECT CAST(688 AS BIGINT) AS user_id, item_id FROM (SELECT DISTINCT item_id FROM c) a
WHERE item_id NOT IN (SELECT item_id FROM c WHERE user_id = 688)
"""


def non_raters_for_movie(spark: SparkSession, data_dir: str, item_id: int = 64) -> DataFrame:
    """Every viewer who rated something but not this movie, paired with the movie."""
    return non_raters(valid_ratings(spark, data_dir), item_id)


NON_RATERS_FOR_MOVIE_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL})
SELECT CAST(64 AS BIGINT) AS item_id, user_id FROM (SELECT DISTINCT user_id FROM c) a
WHERE user_id NOT IN (SELECT user_id FROM c WHERE item_id = 64)
"""


def with_holdout_split(clean: DataFrame, seed: int = 1, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``split`` ('train' / 'test') from a hash of the ids: reproducible under any partitioning."""
    bucket = holdout_bucket("user_id", "item_id", seed)
    return clean.withColumn("split", F.when(bucket < train_percent, "train").otherwise("test"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings split about 80/20 by a hash of (seed, user, item)."""
    return with_holdout_split(clean_ratings(spark, data_dir)).select("user_id", "item_id", "rating", "split")


HOLDOUT_SPLIT_SQL = f"""
SELECT user_id, item_id, rating,
  CASE WHEN CAST(('0x' || substr(md5('1:' || user_id || ':' || item_id), 1, 8)) AS UBIGINT) % 100 < 80
       THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_RATINGS_SQL}) c
"""


def random_split_80_20(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 1) -> DataFrame:
    """Clean ratings split at random with ``randomSplit`` (sizes approximate; rows vary with partitioning)."""
    rows = clean_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    train, test = rows.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def baseline_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the global-mean and per-movie-mean predictors on the holdout split.

    The global mean is a scalar subquery and the per-movie means are one row
    per movie; the test rows are scanned once.
    """
    split = with_holdout_split(clean_ratings(spark, data_dir))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").select("item_id", "rating")
    g = train.select(F.avg("rating")).scalar()
    per_movie = train.groupBy("item_id").agg(F.avg("rating").alias("m"))
    scored = test.join(per_movie, "item_id", "left").select(
        (F.col("rating") - g).alias("e_global"), (F.col("rating") - F.coalesce(F.col("m"), g)).alias("e_movie")
    )
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.col("e_global") * F.col("e_global"))).alias("global_rmse"),
        F.sqrt(F.avg(F.col("e_movie") * F.col("e_movie"))).alias("movie_rmse"),
    )


BASELINE_MEAN_RMSE_SQL = f"""
WITH s AS ({HOLDOUT_SPLIT_SQL}),
g AS (SELECT avg(rating) AS g FROM s WHERE split = 'train'),
m AS (SELECT item_id, avg(rating) AS m FROM s WHERE split = 'train' GROUP BY item_id)
SELECT count(*) AS test_rows,
       sqrt(avg((t.rating - g.g) * (t.rating - g.g))) AS global_rmse,
       sqrt(avg((t.rating - coalesce(m.m, g.g)) * (t.rating - coalesce(m.m, g.g)))) AS movie_rmse
FROM s t CROSS JOIN g LEFT JOIN m ON m.item_id = t.item_id WHERE t.split = 'test'
"""
