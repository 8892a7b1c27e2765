"""Rating hygiene: star validity, the clean rating table and row validation.

The clean table keeps one current rating per (viewer, movie).  It is built
with a single hash aggregate whose ``max(struct(...))`` picks the winning row,
so Spark combines rows map-side before the shuffle on the pair key.  The
pair key spreads even a movie that holds a large share of all rows over
every reducer, so the hot movie does not create a straggler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.joins import bounded_broadcast
from starling.sources.tables import RATING_COLUMNS

# 2000-01-01T00:00:00Z: ratings stamped earlier than this are junk times.
EARLIEST_RATED_AT = 946684800
# A rating may be stamped at most one day after it arrived.
MAX_FUTURE_SECONDS = 86400
INT32_MAX = 2147483647

# Validation outcomes in the order they are checked.
VALIDATION_REASONS = (
    "rating_null",
    "rating_range",
    "rated_at_null",
    "rated_at_range",
    "unknown_viewer",
    "unknown_movie",
)


def valid_star(rating: str | Column = "rating") -> Column:
    """True for a star value 1..5 (NULL is not valid)."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return c.isNotNull() & c.between(1, 5)


def dedup_latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, item_id).

    Rows with a NULL or out-of-range rating are dropped first.  The winner has
    the greatest ``rated_at`` (NULL loses to any value), then the greatest
    ``received_at``, then the greatest rating; exact repeats collapse.  The
    result does not depend on row order.
    """
    winner = F.max(
        F.struct(
            F.col("rated_at").isNotNull().alias("timed"),
            F.col("rated_at"),
            F.col("received_at"),
            F.col("rating"),
        )
    ).alias("w")
    return (
        ratings.where(valid_star())
        .groupBy("user_id", "item_id")
        .agg(winner)
        .select("user_id", "item_id", "w.rating", "w.rated_at", "w.received_at")
    )


def write_clean_ratings(clean: DataFrame, path: str) -> None:
    """Store the clean table, clustered by viewer so per-viewer reads skip row groups."""
    (
        clean.repartition("user_id")
        .sortWithinPartitions("user_id", "item_id")
        .write.mode("overwrite")
        .parquet(path)
    )


def model_ratings(clean: DataFrame) -> DataFrame:
    """Clean ratings whose ids fit the 32-bit ids a factor model needs, cast to int.

    Ids outside 0..2147483647 are left out rather than hashed, because a hash
    could merge two viewers.
    """
    in_range = F.col("user_id").between(0, INT32_MAX) & F.col("item_id").between(0, INT32_MAX)
    return clean.where(in_range).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rating").cast("float").alias("rating"),
    )


def validation_reason(viewer_known: Column, movie_known: Column) -> Column:
    """First failed check of a rating row, NULL when the row passes."""
    rating, rated_at = F.col("rating"), F.col("rated_at")
    received_micros = F.unix_micros(F.col("received_at"))
    too_early = rated_at < EARLIEST_RATED_AT
    too_late = rated_at.cast("decimal(38,0)") * 1_000_000 > (received_micros + MAX_FUTURE_SECONDS * 1_000_000).cast(
        "decimal(38,0)"
    )
    return (
        F.when(rating.isNull(), "rating_null")
        .when(~rating.between(1, 5), "rating_range")
        .when(rated_at.isNull(), "rated_at_null")
        .when(too_early | too_late, "rated_at_range")
        .when(~viewer_known, "unknown_viewer")
        .when(~movie_known, "unknown_movie")
    )


def with_validation(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Append ``reason`` (NULL for passing rows) to every rating row.

    The known-id lookups are left joins against the distinct ids of each
    table, so rows never multiply.  The viewer list grows with the data and
    is joined as Spark sees fit (adaptive execution splits skewed partitions
    of a sort-merge join); the movie list is broadcast after a size check.
    """
    viewer_ids = viewers.select("user_id").distinct().withColumn("_viewer_known", F.lit(True))
    # The movie list is bounded by the catalogue: broadcasting it (after a
    # count check) keeps the most-rated movie from loading one join task.
    movie_ids, _ = bounded_broadcast(movies.select("item_id").distinct().withColumn("_movie_known", F.lit(True)))
    joined = ratings.join(viewer_ids, "user_id", "left").join(movie_ids, "item_id", "left")
    reason = validation_reason(
        F.coalesce(F.col("_viewer_known"), F.lit(False)),
        F.coalesce(F.col("_movie_known"), F.lit(False)),
    )
    return joined.select(*RATING_COLUMNS, reason.alias("reason"))
