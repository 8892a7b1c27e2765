"""Recommendation and evaluation with fixed stand-in vectors derived from ids.

Every component is a multiple of 1/16, so dot products are exact in double
precision and the ranking, exclusion and title-lookup logic of the model
jobs has an exact expected answer.  Because a vector is a formula of its id,
scoring needs only to know whether the id exists in the viewer or movie
table: the jobs join distinct id lists, never vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.joins import bounded_broadcast
from starling.operators.metrics import rmse_summary
from starling.operators.relational import attach_titles, top_k
from starling.operators.topk import top_k_per_row
from starling.plans.candidates import HOLDOUT_SPLIT_SQL, non_raters, unrated_items, with_holdout_split
from starling.plans.common import CLEAN_RATINGS_SQL, clean_ratings, valid_ratings
from starling.sources import tables


def _mod(c: Column, m: int, mult: int = 1) -> Column:
    # (c % m) * mult % m equals c * mult % m and cannot overflow a bigint.
    return ((c % m) * mult) % m


def viewer_vector(u: Column) -> list[Column]:
    """Stand-in viewer vector ((24 + u%7)/16, (u*7%29 - 14)/16, (u*5%31 - 15)/16)."""
    return [(24 + _mod(u, 7)) / 16.0, (_mod(u, 29, 7) - 14) / 16.0, (_mod(u, 31, 5) - 15) / 16.0]


def movie_vector(i: Column) -> list[Column]:
    """Stand-in movie vector ((24 + i%11)/16, (i*3%37 - 18)/16, (i*13%41 - 20)/16)."""
    return [(24 + _mod(i, 11)) / 16.0, (_mod(i, 37, 3) - 18) / 16.0, (_mod(i, 41, 13) - 20) / 16.0]


def stand_in_score(user_id: Column, item_id: Column) -> Column:
    u, v = viewer_vector(user_id), movie_vector(item_id)
    return u[0] * v[0] + u[1] * v[1] + u[2] * v[2]


def _known(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``_uk`` / ``_ik``: whether the row's viewer and movie have stand-in vectors."""
    viewer_ids = tables.viewers(spark, data_dir).select("user_id").distinct().withColumn("_uk", F.lit(True))
    movie_ids, _ = bounded_broadcast(tables.movies(spark, data_dir).select("item_id").distinct().withColumn("_ik", F.lit(True)))
    return df.join(viewer_ids, "user_id", "left").join(movie_ids, "item_id", "left")


def _scored(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    both = F.col("_uk").isNotNull() & F.col("_ik").isNotNull()
    pred = F.when(both, stand_in_score(F.col("user_id"), F.col("item_id"))).otherwise(F.lit(float("nan")))
    return _known(df, spark, data_dir).withColumn("prediction", pred).drop("_uk", "_ik")


_U_SQL = ["(24 + {u} % 7) / 16", "({u} * 7 % 29 - 14) / 16", "({u} * 5 % 31 - 15) / 16"]
_I_SQL = ["(24 + {i} % 11) / 16", "({i} * 3 % 37 - 18) / 16", "({i} * 13 % 41 - 20) / 16"]


def _score_sql(u: str, i: str) -> str:
    return " + ".join(f"({a.format(u=u)}) * ({b.format(i=i)})" for a, b in zip(_U_SQL, _I_SQL))


_SCORED_SQL = f"""
SELECT c.user_id, c.item_id, c.rating,
  CASE WHEN v.user_id IS NOT NULL AND m.item_id IS NOT NULL
       THEN CAST({_score_sql("c.user_id", "c.item_id")} AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END AS prediction
FROM ({{rows}}) c
LEFT JOIN (SELECT DISTINCT user_id FROM viewers) v ON v.user_id = c.user_id
LEFT JOIN (SELECT DISTINCT item_id FROM movies) m ON m.item_id = c.item_id
"""


def score_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with its exact stand-in score (NaN when a vector is missing)."""
    rows = clean_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    return _scored(rows, spark, data_dir).select("user_id", "item_id", "rating", "prediction")


SCORE_FIXED_FACTORS_SQL = _SCORED_SQL.format(rows=CLEAN_RATINGS_SQL)


def rmse_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout test error of the stand-in scores, raw and over scorable rows."""
    test = with_holdout_split(clean_ratings(spark, data_dir)).where(F.col("split") == "test")
    return rmse_summary(_scored(test.select("user_id", "item_id", "rating"), spark, data_dir))


RMSE_FIXED_FACTORS_SQL = f"""
WITH s AS ({_SCORED_SQL.format(rows=f"SELECT * FROM ({HOLDOUT_SPLIT_SQL}) h WHERE split = 'test'")})
SELECT count(*) AS test_rows, count(*) FILTER (WHERE isnan(prediction)) AS dropped_rows,
  CASE WHEN count(*) FILTER (WHERE isnan(prediction)) > 0 THEN CAST('NaN' AS DOUBLE)
       ELSE sqrt(avg((rating - prediction) * (rating - prediction))) END AS rmse_raw,
  sqrt(avg((rating - prediction) * (rating - prediction)) FILTER (WHERE NOT isnan(prediction))) AS rmse_clean
FROM s
"""


def recommend_items_fixed_factors(spark: SparkSession, data_dir: str, user_id: int = 688, n: int = 50) -> DataFrame:
    """The flagship unrated-movie recommendation with stand-in vectors, ordered by score then id."""
    candidates = unrated_items(valid_ratings(spark, data_dir), user_id)
    scored = _scored(candidates, spark, data_dir).where(~F.isnan("prediction"))
    top = top_k(scored, "prediction", n, "item_id")
    return (
        attach_titles(top, tables.movies(spark, data_dir))
        .select("item_id", "prediction", "title")
        .orderBy(F.desc("prediction"), F.asc("item_id"))
    )


RECOMMEND_ITEMS_FIXED_FACTORS_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
cand AS (SELECT 688 AS user_id, item_id FROM (SELECT DISTINCT item_id FROM c) a
         WHERE item_id NOT IN (SELECT item_id FROM c WHERE user_id = 688)),
s AS ({_SCORED_SQL.format(rows="SELECT user_id, item_id, NULL AS rating FROM cand")}),
top AS (SELECT item_id, prediction FROM s WHERE NOT isnan(prediction) ORDER BY prediction DESC, item_id LIMIT 50)
SELECT t.item_id, t.prediction, m.title FROM top t LEFT JOIN movies m ON m.item_id = t.item_id
"""


def recommend_users_fixed_factors(spark: SparkSession, data_dir: str, item_id: int = 64, n: int = 10) -> DataFrame:
    """Best new viewers for a movie with stand-in vectors, ordered by score then id."""
    candidates = non_raters(valid_ratings(spark, data_dir), item_id)
    scored = _scored(candidates, spark, data_dir).where(~F.isnan("prediction"))
    return top_k(scored, "prediction", n, "user_id").select("user_id", "prediction")


RECOMMEND_USERS_FIXED_FACTORS_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
cand AS (SELECT user_id, 64 AS item_id FROM (SELECT DISTINCT user_id FROM c) a
         WHERE user_id NOT IN (SELECT user_id FROM c WHERE item_id = 64)),
s AS ({_SCORED_SQL.format(rows="SELECT user_id, item_id, NULL AS rating FROM cand")})
SELECT user_id, prediction FROM s WHERE NOT isnan(prediction) ORDER BY prediction DESC, user_id LIMIT 10
"""


def _vectors(ids: DataFrame, id_col: str, vector) -> DataFrame:
    return ids.select(F.col(id_col).alias("id"), F.array(*vector(F.col(id_col))).alias("features"))


def all_users_top_fixed_factors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k movies per viewer by stand-in score, rated movies included.

    Viewers stream through ``mapInPandas``; the movie vectors (one per rated
    catalogue movie, bounded by the catalogue) are the broadcast side.
    """
    # The clean table's viewers and movies are those of the valid raw rows; a
    # distinct over those avoids the per-pair de-duplication shuffle.
    clean = valid_ratings(spark, data_dir)
    viewer_ids = clean.select("user_id").distinct().join(
        tables.viewers(spark, data_dir).select("user_id").distinct(), "user_id", "left_semi"
    )
    movie_ids = clean.select("item_id").distinct().join(
        tables.movies(spark, data_dir).select("item_id"), "item_id", "left_semi"
    )
    top = top_k_per_row(
        _vectors(viewer_ids, "user_id", viewer_vector), _vectors(movie_ids, "item_id", movie_vector), k, dtype="float64"
    )
    return top.select(
        F.col("query_id").alias("user_id"), "rank", F.col("cand_id").alias("item_id"), F.col("score").alias("prediction")
    )


ALL_USERS_TOP_FIXED_FACTORS_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
u AS (SELECT DISTINCT user_id FROM c WHERE user_id IN (SELECT user_id FROM viewers)),
i AS (SELECT DISTINCT item_id FROM c WHERE item_id IN (SELECT item_id FROM movies)),
s AS (SELECT u.user_id, i.item_id, CAST({_score_sql("u.user_id", "i.item_id")} AS DOUBLE) AS prediction FROM u, i),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS INTEGER) AS rank,
             item_id, prediction FROM s)
SELECT * FROM r WHERE rank <= 10
"""
