"""How good predictions are and how they get better: error intervals, offsets, and lists with variety."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.biased import fit_biased, score_biased
from starling.operators.bootstrap import rmse_intervals
from starling.operators.diversity import diverse_top_k
from starling.operators.factors import factor_table, score_with_factors
from starling.operators.metrics import rmse_summary, squared_error
from starling.operators.ratings import model_ratings
from starling.operators.storage import read_stored
from starling.plans.candidates import rated_items
from starling.plans.common import clean_ratings, valid_ratings
from starling.plans.modelling import factor_model, train_and_test
from starling.sources import tables


def holdout_rmse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error of the model fitted on the train split, with 95 percent intervals.

    Rows count that the model can score, which are those whose viewer and movie both have
    train rows.
    """
    model = factor_model(spark, data_dir, "train")
    parts = [score_with_factors(rows, model).withColumn("split", F.lit(name)) for name, rows in zip(("train", "test"), train_and_test(spark, data_dir))]
    scored = parts[0].unionByName(parts[1]).where(~F.isnan("prediction"))
    return rmse_intervals(scored.withColumn("squared", squared_error()), "split", ["user_id", "item_id"])


def genre_bits(movies: DataFrame) -> DataFrame:
    """``(id, labels)``: the known genres of each movie as bits; genre 0 means that none is known."""
    bits = [F.when(F.col(name) == 1, F.lit(1 << k)).otherwise(0) for k, name in enumerate(tables.GENRE_COLUMNS) if k]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return movies.select(F.col("item_id").alias("id"), total.cast("bigint").alias("labels"))


def diverse_recommendations(spark: SparkSession, data_dir: str, k: int = 10, penalty: float = 0.5, out: str | None = None) -> DataFrame:
    """k unrated movies for every viewer that score well without being all of the same kind.

    Each next movie has the greatest prediction less ``penalty`` times its greatest genre
    overlap with the movies before it in the list.  With ``out``, the table is stored there.
    """
    model = factor_model(spark, data_dir, "all")
    rated = rated_items(valid_ratings(spark, data_dir)).withColumnRenamed("rated", "exclude")
    movies = factor_table(model, "item").join(genre_bits(tables.movies(spark, data_dir)), "id", "left").fillna(0, ["labels"])
    chosen = diverse_top_k(factor_table(model, "user").join(rated, "id", "left"), movies, k, penalty)
    found = chosen.select(F.col("query_id").alias("user_id"), "rank", F.col("cand_id").alias("item_id"), F.col("score").alias("prediction"), "similarity")
    if not out:
        return found
    found.write.mode("overwrite").parquet(out)
    stored = read_stored(spark, out)
    return found.limit(0) if stored is None else stored


def fit_biased_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Offset and vector of every viewer and movie in the model with offsets, fitted on all clean ratings.

    With ``out``, they are stored there together with the mean rating, as scoring needs all three.
    """
    model = fit_biased(model_ratings(clean_ratings(spark, data_dir)))
    if model is None:
        return spark.createDataFrame([], "side string, id bigint, bias float, features array<float>")
    sides = [side.select(F.lit(name).alias("side"), "id", "bias", "features") for name, side in (("user", model.users), ("item", model.items))]
    found = sides[0].unionByName(sides[1])
    if out:
        found.withColumn("mean", F.lit(model.mean)).write.mode("overwrite").partitionBy("side").parquet(out)
    return found


def biased_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the model with offsets beside that of the model without, both fitted on the train split."""
    train, test = train_and_test(spark, data_dir)
    plain = score_with_factors(test, factor_model(spark, data_dir, "train"))
    biased = fit_biased(train)
    scored = [("plain", plain)] + ([("biased", score_biased(test, biased))] if biased else [])
    rows = [rmse_summary(s).select(F.lit(name).alias("model"), "test_rows", "dropped_rows", "rmse_clean") for name, s in scored]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
