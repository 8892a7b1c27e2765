"""Explicit-feedback matrix factorisation by alternating least squares, and scoring helpers.

The model minimises sum (r - x_u.y_i)^2 + reg * (sum n_u |x_u|^2 + sum n_i |y_i|^2)
by alternating least squares, updating users last.  It starts from the vectors of
``pyspark.ml``'s ALS.  The ratings are laid out by viewer once and the movie vectors are
broadcast (see :mod:`starling.operators.alternating`); a catalogue too large for that is
fitted by ``pyspark.ml``'s ALS as a whole, which sends vectors between blocks instead.

Fitted models are memoised per (session, data, training set, settings), so
jobs in one session that need the same model fit it once, as long as the data stays the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.alternating import alternate, by_viewer, collect_solutions, few_tasks, solution_table
from starling.operators.equations import solve_groups
from starling.operators.joins import bounded_broadcast
from starling.runtime import checkpoint_root

# Numbers in the equations of all movies, of which every task holds one set: 160 MB.
MOST_SUMS = 20_000_000


@dataclass(frozen=True)
class FactorSettings:
    """Model settings.  The block counts shape the solver's sums, so they are fixed
    numbers: the same data and settings give the same vectors on any cluster.
    Raise them for inputs whose blocks would not fit in an executor's memory."""

    rank: int = 5
    reg: float = 0.1
    max_iter: int = 10
    seed: int = 1
    user_blocks: int = 10
    item_blocks: int = 10


DEFAULT_SETTINGS = FactorSettings()
# Spark's own defaults, as used by a plain ALS() call.
LIBRARY_DEFAULT_SETTINGS = FactorSettings(rank=10)

@dataclass(frozen=True)
class FactorModel:
    """``(id int, features array<float>)`` of the viewers and of the movies."""

    userFactors: DataFrame
    itemFactors: DataFrame


_MODELS: dict[tuple, tuple[tuple, FactorModel | ALSModel]] = {}


def _als(settings: FactorSettings, rounds: int) -> ALS:
    return ALS(
        rank=settings.rank,
        regParam=settings.reg,
        maxIter=rounds,
        seed=settings.seed,
        numUserBlocks=settings.user_blocks,
        numItemBlocks=settings.item_blocks,
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="nan",
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )


def fit_factors(ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS, grouped: bool = False, most_sums: int = MOST_SUMS) -> FactorModel | ALSModel:
    """Fit the model on (user_id int, item_id int, rating float).

    ``grouped`` says that the rows are laid out by :func:`by_viewer` and cheap to read again.
    """
    checkpoint_root(ratings.sparkSession)
    rows = ratings if grouped else by_viewer(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.select("item_id").distinct().count() * (settings.rank + 1) * (settings.rank + 2) // 2 > most_sums or settings.max_iter < 1:
            return _als(settings, settings.max_iter).fit(rows)
        # The first vector of a viewer depends on the viewers' ids only, so one row for each is enough.
        viewers = rows.select("user_id").distinct().select("user_id", F.lit(0).alias("item_id"), F.lit(1.0).cast("float").alias("rating"))
        start = _als(settings, 0).fit(viewers).userFactors
        # The rows stay where the layout has them; only the first vectors move.
        first = solve_groups(few_tasks(rows.join(start, F.col("user_id") == F.col("id"))), ["item_id"], F.col("features"), F.col("rating"), settings.rank, settings.reg)
        ids, items = collect_solutions(first, settings.rank)
        users, items = alternate(rows, ids, items, settings.max_iter - 1, settings.reg)
    finally:
        if not grouped:
            rows.unpersist()
    return FactorModel(*(side.withColumnRenamed("solution", "features") for side in (users, solution_table(ratings.sparkSession, ids, items))))


def cached_fit(key: tuple, version: tuple, ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS, grouped: bool = False) -> FactorModel | ALSModel:
    """Fit once per session and key (which names the data and training set), and again when ``version`` of the data changes."""
    full_key = (ratings.sparkSession.sparkContext.applicationId, key, settings)
    known, model = _MODELS.get(full_key, (None, None))
    if known != version:
        model = fit_factors(ratings, settings, grouped)
        _MODELS[full_key] = version, model
    return model


def factor_table(model: FactorModel | ALSModel, side: str) -> DataFrame:
    """``id bigint, features array<float>`` for side 'user' or 'item'."""
    f = model.userFactors if side == "user" else model.itemFactors
    return f.select(F.col("id").cast("bigint").alias("id"), F.col("features"))


def write_factors(model: FactorModel | ALSModel, path: str) -> None:
    """Store both factor tables as one Parquet table partitioned by side, for scoring jobs."""
    both = factor_table(model, "user").withColumn("side", F.lit("user")).unionByName(
        factor_table(model, "item").withColumn("side", F.lit("item"))
    )
    both.write.mode("overwrite").partitionBy("side").parquet(path)


def read_factors(spark: SparkSession, path: str, side: str) -> DataFrame:
    """One side of a table stored by :func:`write_factors`, as :func:`factor_table` gives it."""
    return spark.read.parquet(path).where(F.col("side") == side).select("id", "features")


def float_dot(a: Column, b: Column) -> Column:
    """Dot product accumulated in float32 element by element, as ALS predictions are."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("float"), lambda acc, x: acc + x)


def score_with_models(pairs: DataFrame, models: list[FactorModel | ALSModel]) -> DataFrame:
    """Append ``predictions``, one of each model, to (user_id, item_id) pairs; NaN when either id is unseen.

    Viewers' vectors are joined one model after the other by ids of the pairs' own type: pairs laid out by
    viewer stay in place and others are shuffled once, without vectors, for any number of models.
    Movie vectors are broadcast after a count check, so that a movie with many pairs does not load one task.
    """
    items = factor_table(models[0], "item").withColumnRenamed("features", "_item0")
    for k, model in enumerate(models[1:], 1):
        items = items.join(factor_table(model, "item").withColumnRenamed("features", f"_item{k}"), "id", "full")
    joined = pairs
    for k, model in enumerate(models):
        users = factor_table(model, "user").select(F.col("id").cast(pairs.schema["user_id"].dataType).alias(f"_viewer{k}"), F.col("features").alias(f"_user{k}"))
        joined = joined.join(users, F.col("user_id") == F.col(f"_viewer{k}"), "left").drop(f"_viewer{k}")
    joined = joined.join(bounded_broadcast(items.withColumnRenamed("id", "_item"))[0], F.col("item_id") == F.col("_item"), "left")
    scores = [F.coalesce(float_dot(F.col(f"_user{k}"), F.col(f"_item{k}")), F.lit(float("nan")).cast("float")) for k in range(len(models))]
    return joined.select(*pairs.columns, F.array(*scores).alias("predictions"))


def score_with_factors(pairs: DataFrame, model: FactorModel | ALSModel) -> DataFrame:
    """Append ``prediction`` (float) to (user_id, item_id) pairs; NaN when either id is unseen."""
    return score_with_models(pairs, [model]).select(*pairs.columns, F.get("predictions", 0).alias("prediction"))
