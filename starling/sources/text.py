"""Delimited and fixed-width text files: ratings, viewers, movies and raw lines.

All readers declare their schema instead of inferring it: inference costs an
extra pass over the input and would turn a postal code like ``01234`` into a
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import pack_array
from starling.sources.tables import GENRE_COUNT

RATINGS_TEXT_SCHEMA = "user_id bigint, item_id bigint, rating int, rated_at bigint"
USERS_TEXT_SCHEMA = "user_id string, age string, gender string, occupation string, zip_code string"
ITEM_FIELDS = 5 + GENRE_COUNT


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ratings: user, item, rating, epoch seconds."""
    return spark.read.csv(path, sep="\t", header=False, schema=RATINGS_TEXT_SCHEMA, mode="PERMISSIVE")


def read_users_text(spark: SparkSession, path: str, typed: bool = False) -> DataFrame:
    """Headerless pipe-separated viewers as five strings, or typed with ``typed=True``."""
    raw = spark.read.csv(path, sep="|", header=False, schema=USERS_TEXT_SCHEMA)
    if not typed:
        return raw
    age = F.trim("age")
    return raw.select(
        F.col("user_id").try_cast("int").alias("user_id"),
        F.when(age.rlike(r"^[0-9]{1,3}\z"), age.try_cast("int")).alias("age"),
        "gender",
        "occupation",
        "zip_code",
    )


def read_items_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Headerless pipe-separated movies: id, title, three skipped fields and 19 genre flags."""
    fields = ", ".join(f"_c{i} string" for i in range(ITEM_FIELDS))
    raw = spark.read.csv(path, sep="|", header=False, schema=fields, encoding=encoding)
    return raw.select(
        F.col("_c0").try_cast("int").alias("item_id"),
        F.col("_c1").alias("title"),
        pack_array(F.col(f"_c{i}").try_cast("int") for i in range(5, ITEM_FIELDS)).alias("genre_array"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of text."""
    return spark.read.text(path)
