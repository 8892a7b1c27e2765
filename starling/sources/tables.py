"""Access to the named Parquet tables of a data folder.

Every job reads its inputs through :func:`read_table`, so only the columns a
job selects reach the Parquet scan (column pruning) and its filters are pushed
into the reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at", "received_at")

# The 19 genre flag columns of the movie catalogue, genre_00 .. genre_18.
GENRE_COUNT = 19
GENRE_COLUMNS = tuple(f"genre_{k:02d}" for k in range(GENRE_COUNT))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewers")


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genres")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def housing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_lines")
