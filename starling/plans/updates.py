"""What new ratings change between two fits of the model.

A fitted side of the factor model stays useful while ratings arrive: with the movie
vectors held fixed, a viewer's vector solves a small linear system of that viewer's
ratings alone, and the other way round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.columns import month_of_epoch_seconds
from starling.operators.equations import solve_groups
from starling.operators.factors import DEFAULT_SETTINGS, factor_table, read_factors
from starling.operators.joins import bounded_broadcast
from starling.operators.ratings import INT32_MAX
from starling.operators.relational import attach_titles
from starling.operators.storage import replace_keys, update_stored
from starling.operators.topk import top_k_per_row
from starling.plans.common import clean_ratings, valid_ratings
from starling.plans.deliveries import good_ratings, latest_per_pair
from starling.plans.modelling import factor_model
from starling.runtime import cut_lineage
from starling.sources import tables

# Epoch seconds of the years 1 to 9999.
CALENDAR = (-62_135_596_800, 253_402_300_799)


def fold_in_viewers(ratings: DataFrame, movies: DataFrame, reg: float = DEFAULT_SETTINGS.reg, rank: int = DEFAULT_SETTINGS.rank) -> DataFrame:
    """``(id, features)`` of every viewer in ``ratings`` who rated a movie with a vector.

    Ratings of other movies do not count.  The movie vectors are broadcast after a
    count check, so that a movie with many ratings does not load one task.
    """
    vectors, _ = bounded_broadcast(movies.select(F.col("id").alias("item_id"), "features"))
    rows = ratings.join(vectors, "item_id")
    return solve_groups(rows, ["user_id"], F.col("features"), F.col("rating"), rank, reg).select(F.col("user_id").alias("id"), F.col("solution").alias("features"))


def recommend_after_delivery(spark: SparkSession, data_dir: str, k: int = 10, factors: str | None = None, out: str | None = None) -> DataFrame:
    """The k best unrated movies for every viewer with a good line in the deliveries, new viewers included.

    The movie vectors are those of the model fitted before the deliveries came, read from
    ``factors`` where a table stored by :func:`starling.operators.factors.write_factors` is
    named.  Only the ratings of these viewers are read again, and only their vectors are
    solved.  With ``out``, the recommendations replace earlier ones of the same viewers there.
    """
    movies = read_factors(spark, factors, "item") if factors else factor_table(factor_model(spark, data_dir, "all"), "item")
    delivered = cut_lineage(good_ratings(tables.rating_lines(spark, data_dir)))  # the text is parsed once
    before = valid_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at")
    pool = before.join(delivered.select("user_id").distinct(), "user_id", "left_semi").unionByName(delivered)
    # With a viewer's rows in one place, neither their latest ratings nor the sums over them are shuffled again.
    current = latest_per_pair(pool.repartition("user_id"))
    rated = current.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("rated"))  # bounded by the catalogue
    top = top_k_per_row(fold_in_viewers(current, movies).join(rated, "id"), movies, k, exclude_col="rated")
    found = top.select(F.col("query_id").alias("user_id"), "rank", F.col("cand_id").alias("item_id"), F.col("score").cast("float").alias("prediction"))
    titled = attach_titles(found, tables.movies(spark, data_dir)).select("user_id", "rank", "item_id", "prediction", "title")
    return update_stored(titled, out, "user_id", replace_keys("user_id")) if out else titled


def movie_factor_drift(spark: SparkSession, data_dir: str, max_drift: float = 0.2, min_ratings: int = 20) -> DataFrame:
    """How far each movie's vector moved between consecutive months of clean ratings.

    Viewer vectors are the same for all months, so the months can be compared.  A movie's
    audience has ``changed`` when drift exceeds ``max_drift`` and both months have at least
    ``min_ratings`` ratings.  Drift is null where a vector is zero.
    """
    viewers = factor_table(factor_model(spark, data_dir, "all"), "user").select(F.col("id").alias("user_id"), "features")
    dated = clean_ratings(spark, data_dir).where(F.col("rated_at").between(*CALENDAR) & F.col("item_id").between(0, INT32_MAX))
    rows = dated.select("user_id", "item_id", "rating", month_of_epoch_seconds("rated_at").alias("month")).join(viewers, "user_id")
    monthly = solve_groups(rows, ["item_id", "month"], F.col("features"), F.col("rating"), DEFAULT_SETTINGS.rank, DEFAULT_SETTINGS.reg)
    before = Window.partitionBy("item_id").orderBy("month")
    pairs = monthly.select(
        "item_id",
        "month",
        F.lag("month").over(before).alias("previous_month"),
        F.lag("n").over(before).alias("previous_ratings"),
        F.col("n").alias("ratings"),
        F.lag("solution").over(before).alias("previous_features"),
        F.col("solution").alias("features"),
    ).where(F.add_months("previous_month", 1) == F.col("month"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(dot("features", "features") * dot("previous_features", "previous_features"))
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot("features", "previous_features") / size))
    drift = F.when(size > 0, 1 - cosine)
    enough = (F.col("previous_ratings") >= min_ratings) & (F.col("ratings") >= min_ratings)
    return pairs.drop("previous_month").withColumn("drift", drift).withColumn("changed", F.coalesce((F.col("drift") > max_drift) & enough, F.lit(False)))
