"""Clean ratings with the viewer profile of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.scan import ordered_running_totals
from starling.plans.cleaning import VIEWER_PROFILE_HISTORY_SQL
from starling.plans.common import CLEAN_RATINGS_SQL, clean_ratings
from starling.sources import tables
from starling.sources.viewers import PROFILE_FIELDS, profile_history, type_viewers

# Ratings of one viewer within this many seconds (90 days) are scanned by one task.
SCAN_SECONDS = 90 * 86400
RATING_FIELDS = ("item_id", "rating", "rated_at")


def attach_profiles(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Each row of ``ratings`` with the version from ``history`` that was in force at ``rated_at``.

    Ratings and versions are put in one order of time for each viewer, and every rating
    takes the last version before it.  The order is scanned in pieces of
    ``SCAN_SECONDS``, so a viewer with very many ratings is spread over tasks.
    A version that ends when it begins never wins, as its successor has the greater ``seq``.
    """
    profile = F.struct("seq", *PROFILE_FIELDS)
    # A rating at second t sees the versions recorded at t exactly or before.
    recorded = F.ceil(F.unix_micros("valid_from") / F.lit(1_000_000).cast("decimal(7,0)")).cast("bigint")
    versions = history.select("user_id", recorded.alias("at"), F.lit(0).alias("is_rating"), profile.alias("profile"))
    timed = ratings.where(F.col("rated_at").isNotNull()).select("user_id", F.col("rated_at").alias("at"), F.lit(1).alias("is_rating"), *RATING_FIELDS)
    line = versions.unionByName(timed, allowMissingColumns=True)
    scanned = ordered_running_totals(line, "user_id", ["at", "is_rating", "item_id"], F.floor(F.col("at") / SCAN_SECONDS), max_value="profile")
    dated = scanned.where("is_rating = 1").select("user_id", *RATING_FIELDS, F.col("running_max").alias("profile"))
    untimed = ratings.where(F.col("rated_at").isNull()).select("user_id", *RATING_FIELDS)
    return dated.unionByName(untimed, allowMissingColumns=True).select("user_id", *RATING_FIELDS, "profile.*")


def ratings_with_profile_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with the version of its viewer's profile in force when the movie was rated.

    The profile is null for ratings without a time or before the first version, and for
    viewers without a profile.
    """
    return attach_profiles(clean_ratings(spark, data_dir), profile_history(type_viewers(tables.viewers(spark, data_dir))))


RATINGS_WITH_PROFILE_AT_TIME_SQL = f"""
SELECT c.user_id, c.item_id, c.rating, c.rated_at, h.seq, h.age, h.gender, h.occupation, h.zip_code
FROM ({CLEAN_RATINGS_SQL}) c LEFT JOIN ({VIEWER_PROFILE_HISTORY_SQL}) h
  ON h.user_id = c.user_id AND CAST(c.rated_at AS HUGEINT) * 1000000 >= epoch_us(h.valid_from)
  AND (h.valid_to IS NULL OR CAST(c.rated_at AS HUGEINT) * 1000000 < epoch_us(h.valid_to))
"""
