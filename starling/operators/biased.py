"""Matrix factorisation with a mean and an offset for every viewer and movie.

Alternating least squares: with one side held fixed, the offset and vector of each node on
the other side solve one small linear system together.  Ratings are partitioned by
viewer once and the movies' solutions are broadcast (see :mod:`starling.operators.alternating`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.alternating import alternate, by_viewer, collect_solutions, few_tasks, solution_table
from starling.operators.equations import solve_groups
from starling.operators.factors import DEFAULT_SETTINGS, FactorSettings, float_dot


@dataclass(frozen=True)
class BiasedModel:
    """Mean rating, and ``(id, bias, features)`` of viewers and movies."""

    mean: float
    users: DataFrame
    items: DataFrame


def _start(column: str, settings: FactorSettings) -> Column:
    """Small numbers from a hash of the id, so that a rerun starts from the same vectors."""
    numbers = [F.xxhash64(F.lit(settings.seed), F.lit(i), F.col(column)) / F.lit(2.0**63 * settings.rank**0.5) for i in range(settings.rank)]
    return F.array(*[n.cast("float") for n in numbers])


def fit_biased(ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS) -> BiasedModel | None:
    """Fit ``mean + b_u + c_i + x_u.y_i`` to ``ratings(user_id, item_id, rating)``; None without ratings.

    Minimises the squared errors plus ``reg`` times each node's squared offset and vector,
    weighted by its number of ratings.  Every iteration solves the movies, then the viewers.
    """
    rows = by_viewer(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    mean = rows.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    size = settings.rank + 1
    start = rows.select(F.col("user_id").alias("id")).distinct().select("id", _start("id", settings).alias("features"))
    vector = F.concat(F.array(F.lit(1.0).cast("float")), F.col("features"))
    first = solve_groups(few_tasks(rows).join(start, F.col("user_id") == F.col("id")), ["item_id"], vector, F.col("rating") - F.lit(mean), size, settings.reg)
    ids, items = collect_solutions(first, size)
    users, items = alternate(rows, ids, items, settings.max_iter - 1, settings.reg, mean)
    rows.unpersist()

    def side(found: DataFrame) -> DataFrame:
        return found.select(F.col("id").cast("bigint").alias("id"), F.get("solution", 0).alias("bias"), F.slice("solution", 2, settings.rank).alias("features"))

    return BiasedModel(mean, side(users), side(solution_table(ratings.sparkSession, ids, items)))


def score_biased(pairs: DataFrame, model: BiasedModel) -> DataFrame:
    """Append ``prediction`` to (user_id, item_id) pairs; NaN where the viewer or movie is unknown to the model."""
    users = model.users.select(F.col("id").alias("user_id"), F.col("bias").alias("_b"), F.col("features").alias("_x"))
    items = model.items.select(F.col("id").alias("item_id"), F.col("bias").alias("_c"), F.col("features").alias("_y"))
    score = F.lit(model.mean) + F.col("_b") + F.col("_c") + float_dot(F.col("_x"), F.col("_y"))
    joined = pairs.join(users, "user_id", "left").join(items, "item_id", "left")
    return joined.withColumn("prediction", F.coalesce(score, F.lit(float("nan"))).cast("float")).select(*pairs.columns, "prediction")
