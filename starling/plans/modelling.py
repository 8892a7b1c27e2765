"""Jobs built on the fitted factor model: evaluation, parameter search and recommendations.

Training data is the clean rating table restricted to ids that fit 32 bits.
The holdout split is the reproducible hash split of
:func:`starling.plans.candidates.with_holdout_split`.  Models are memoised
per session, so the jobs below that share data and settings share one fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.alternating import by_viewer
from starling.operators.factors import (
    DEFAULT_SETTINGS,
    LIBRARY_DEFAULT_SETTINGS,
    FactorSettings,
    cached_fit,
    factor_table,
    float_dot,
    score_with_factors,
    score_with_models,
)
from starling.operators.metrics import rmse_clean, rmse_summary
from starling.operators.ratings import INT32_MAX, model_ratings
from starling.operators.relational import attach_titles, top_k
from starling.operators.topk import top_k_per_broadcast, top_k_per_row
from starling.plans.candidates import non_raters, rated_items, unrated_items, with_holdout_split
from starling.plans.common import clean_ratings, valid_ratings
from starling.sources import tables

SWEEP_RANKS = (10, 5, 1)
SWEEP_REGS = (1.0, 0.1, 0.01)
SWEEP_PARALLELISM = 3
# Movies whose id is a multiple of this are withheld from training in the cold-start check.
COLD_START_MODULUS = 50

_SPLITS: dict[tuple, tuple[tuple, DataFrame]] = {}


def _version(spark: SparkSession, data_dir: str) -> tuple:
    """Row count and last change of the rating files; reads no column."""
    files = tables.movie_ratings(spark, data_dir)
    return tuple(files.agg(F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first())


def train_and_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) model-ready rows, laid out by viewer and persisted once per session and state of the data folder."""
    key, version = (spark.sparkContext.applicationId, data_dir), _version(spark, data_dir)
    known, rows = _SPLITS.get(key, (None, None))
    if known != version:
        if rows is not None:
            rows.unpersist()
        # The hash reads the ids as decimal text, which the int cast does not change.
        rows = by_viewer(with_holdout_split(model_ratings(clean_ratings(spark, data_dir)))).persist()
        _SPLITS[key] = version, rows
    train, test = (rows.where(F.col("split") == name).drop("split") for name in ("train", "test"))
    return train, test


def _all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ratings(clean_ratings(spark, data_dir))


def factor_model(spark: SparkSession, data_dir: str, training: str, settings: FactorSettings = DEFAULT_SETTINGS):
    if training == "all":
        data = _all_ratings(spark, data_dir)
    elif training == "train":
        data = train_and_test(spark, data_dir)[0]
    elif training == "train_cold":
        data = train_and_test(spark, data_dir)[0].where(F.col("item_id") % COLD_START_MODULUS != 0)
    else:
        raise ValueError(training)
    return cached_fit((data_dir, training), _version(spark, data_dir), data, settings, grouped=training != "all")


def _typed_scores(scored: DataFrame) -> DataFrame:
    return scored.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("rating").cast("int").alias("rating"),
        F.col("prediction").cast("float").alias("prediction"),
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test rating scored by the train-split model; NaN for unseen viewers or movies."""
    test = train_and_test(spark, data_dir)[1]
    return _typed_scores(score_with_factors(test, factor_model(spark, data_dir, "train")))


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, scored and dropped rows, and RMSE over all test rows and over scored rows."""
    test = train_and_test(spark, data_dir)[1]
    scored = score_with_factors(test, factor_model(spark, data_dir, "train"))
    s = rmse_summary(scored)
    return s.select(
        "test_rows",
        (F.col("test_rows") - F.col("dropped_rows")).alias("scored_rows"),
        "dropped_rows",
        "rmse_raw",
        "rmse_clean",
    )


def cold_start_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error when every movie with id % 50 == 0 is withheld from training."""
    test = train_and_test(spark, data_dir)[1]
    scored = score_with_factors(test, factor_model(spark, data_dir, "train_cold"))
    return rmse_summary(scored)


def param_sweep(
    spark: SparkSession, data_dir: str, ranks=SWEEP_RANKS, regs=SWEEP_REGS
) -> DataFrame:
    """Train and test RMSE (over scorable rows) for every rank x regularisation setting.

    Each part is read once and scored by all models together.
    """
    train, test = train_and_test(spark, data_dir)
    grid = [FactorSettings(rank=rank, reg=reg) for rank, reg in product(ranks, regs)]
    # Each fit is a chain of small jobs; fitting a few at once keeps every core busy.
    with ThreadPoolExecutor(max_workers=SWEEP_PARALLELISM) as pool:
        models = list(pool.map(lambda st: factor_model(spark, data_dir, "train", st), grid))

    def errors(rows: DataFrame, name: str) -> DataFrame:
        scored = score_with_models(rows, models)
        each = [rmse_clean(prediction=f"p{k}") for k in range(len(grid))]
        scores = scored.select("rating", *[F.get("predictions", k).alias(f"p{k}") for k in range(len(grid))])
        return scores.agg(F.array(*each).alias(name))

    settings = F.array(*[F.struct(F.lit(s.rank).alias("rank"), F.lit(float(s.reg)).alias("reg")) for s in grid])
    both = errors(train, "train_rmse").crossJoin(errors(test, "test_rmse"))  # one row each
    rows = both.select(F.explode(F.arrays_zip(settings.alias("s"), "train_rmse", "test_rmse")).alias("e"))
    return rows.select(F.col("e.s.rank").cast("int").alias("rank"), F.col("e.s.reg").cast("double").alias("reg"), "e.train_rmse", "e.test_rmse")


def select_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep setting with the lowest test RMSE; ties to the smaller rank, then the larger reg."""
    sweep = param_sweep(spark, data_dir)
    return sweep.orderBy(F.asc("test_rmse"), F.asc("rank"), F.desc("reg")).limit(1).select("rank", "reg", "test_rmse")


def fit_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewer vectors of a model fitted with the library's default rank (10) on the train split."""
    return factor_table(factor_model(spark, data_dir, "train", LIBRARY_DEFAULT_SETTINGS), "user")


def fit_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewer and movie vectors of the model fitted on all clean ratings (side, id, features)."""
    model = factor_model(spark, data_dir, "all")
    return (
        factor_table(model, "user").select(F.lit("user").alias("side"), "id", "features")
        .unionByName(factor_table(model, "item").select(F.lit("item").alias("side"), "id", "features"))
    )


def _in_int_range(col: str):
    return F.col(col).between(0, INT32_MAX)


def recommend_items_for_user(spark: SparkSession, data_dir: str, user_id: int = 688, n: int = 50) -> DataFrame:
    """The n best-scored movies the viewer has not rated, with titles (the flagship job).

    The viewer's vector is at most one row (ids are unique in the factor
    table), so it is broadcast and joined on the viewer id that every
    candidate carries; candidates join the movie vectors on item_id.
    """
    model = factor_model(spark, data_dir, "all")
    candidates = unrated_items(valid_ratings(spark, data_dir), user_id).where(_in_int_range("item_id"))
    user_vec = factor_table(model, "user").where(F.col("id") == user_id).select(
        F.col("id").alias("user_id"), F.col("features").alias("uf")
    )
    item_vecs = factor_table(model, "item").select(F.col("id").alias("item_id"), F.col("features").alias("vf"))
    scored = (
        candidates.join(F.broadcast(user_vec), "user_id")
        .join(item_vecs, "item_id")
        .select("item_id", float_dot(F.col("uf"), F.col("vf")).alias("prediction"))
        .where(~F.isnan("prediction"))
    )
    top = top_k(scored, "prediction", n, "item_id")
    titled = attach_titles(top, tables.movies(spark, data_dir))
    return titled.select("item_id", "prediction", "title").orderBy(F.desc("prediction"), F.asc("item_id"))


def recommend_users_for_item(spark: SparkSession, data_dir: str, item_id: int = 64, n: int = 10) -> DataFrame:
    """The n viewers without a rating of this movie who score it highest."""
    model = factor_model(spark, data_dir, "all")
    candidates = non_raters(valid_ratings(spark, data_dir), item_id).where(_in_int_range("user_id"))
    item_vec = factor_table(model, "item").where(F.col("id") == item_id).select(
        F.col("id").alias("item_id"), F.col("features").alias("vf")
    )
    user_vecs = factor_table(model, "user").select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    scored = (
        candidates.join(F.broadcast(item_vec), "item_id")
        .join(user_vecs, "user_id")
        .select("user_id", float_dot(F.col("uf"), F.col("vf")).alias("prediction"))
        .where(~F.isnan("prediction"))
    )
    return top_k(scored, "prediction", n, "user_id")


def _long_recs(top: DataFrame, query: str, cand: str) -> DataFrame:
    return top.select(
        F.col("query_id").alias(query), "rank", F.col("cand_id").alias(cand), F.col("score").cast("float").alias("prediction")
    )


def recommend_all_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k movies for every viewer in the training data, rated movies included, as an array."""
    model = factor_model(spark, data_dir, "all")
    top = _long_recs(top_k_per_row(factor_table(model, "user"), factor_table(model, "item"), k), "user_id", "item_id")
    ordered = F.array_sort(F.collect_list(F.struct("rank", "item_id", "prediction")))
    return top.groupBy("user_id").agg(
        F.transform(ordered, lambda e: F.struct(e["item_id"].alias("item_id"), e["prediction"].alias("rating"))).alias(
            "recommendations"
        )
    )


def write_recommendations(recs: DataFrame, path: str) -> None:
    """Store a recommendation table clustered by its first column (the viewer or movie id)."""
    recs.repartition(recs.columns[0]).write.mode("overwrite").parquet(path)


def recommend_unrated_all_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k not-yet-rated movies for every viewer in the training data."""
    model = factor_model(spark, data_dir, "all")
    viewers = factor_table(model, "user").join(rated_items(valid_ratings(spark, data_dir)), "id", "left")
    top = top_k_per_row(viewers, factor_table(model, "item"), k, exclude_col="rated")
    return _long_recs(top, "user_id", "item_id")


def recommend_all_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k viewers for every movie in the training data, raters included."""
    model = factor_model(spark, data_dir, "all")
    top = top_k_per_broadcast(factor_table(model, "user"), factor_table(model, "item"), k)
    return _long_recs(top, "item_id", "user_id")


def similar_movies_from_factors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every movie, the k other movies whose vectors have the largest cosine similarity."""
    items = factor_table(factor_model(spark, data_dir, "all"), "item")
    top = top_k_per_row(items, items, k, metric="cosine", dtype="float64", exclude_self=True)
    return top.select(
        F.col("query_id").alias("item_id"), "rank", F.col("cand_id").alias("similar_item_id"), F.col("score").alias("cosine")
    )


def relevant_and_seen(train: DataFrame, test: DataFrame, relevant_min: int) -> DataFrame:
    """``(user_id, relevant, seen)``: highly rated test movies and training movies of every viewer with both.

    Ids keep the type by which both parts are laid out, so the ratings of a viewer are gathered in place.
    """
    relevant = test.where(F.col("rating") >= relevant_min).groupBy("user_id").agg(F.collect_list("item_id").alias("relevant"))
    return relevant.join(train.groupBy("user_id").agg(F.collect_list("item_id").alias("seen")), "user_id")


def ranking_metrics_holdout(spark: SparkSession, data_dir: str, k: int = 10, relevant_min: int = 4) -> DataFrame:
    """Precision and recall at k of train-split recommendations against highly rated test movies."""
    train, test = train_and_test(spark, data_dir)
    model = factor_model(spark, data_dir, "train")
    vectors = factor_table(model, "user").select(F.col("id").cast("int").alias("user_id"), "features")
    viewers = relevant_and_seen(train, test, relevant_min).join(vectors, "user_id")
    recs = top_k_per_row(viewers.withColumnRenamed("user_id", "id"), factor_table(model, "item"), k, exclude_col="seen")
    found = recs.groupBy(F.col("query_id").cast("int").alias("user_id")).agg(F.collect_list(F.col("cand_id").cast("int")).alias("found"))
    per_user = viewers.select("user_id", "relevant").join(found, "user_id", "left").select(
        F.when(F.col("found").isNull(), 0).otherwise(F.size(F.array_intersect("relevant", "found"))).alias("hits"), F.size("relevant").alias("relevant")
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("hits") / k).alias("precision_at_10"),
        F.avg(F.col("hits") / F.col("relevant")).alias("recall_at_10"),
    )
