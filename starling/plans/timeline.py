"""Ratings over time: monthly volume, cohorts, per-movie trends and per-viewer sequences.

Calendar months and days are computed from epoch seconds with date
arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.columns import SECONDS_PER_DAY, month_of_epoch_seconds
from starling.operators.scan import ordered_running_totals
from starling.plans.common import CLEAN_RATINGS_SQL, clean_ratings

# DuckDB: first day of the UTC month of epoch seconds, independent of the session time zone.
MONTH_SQL = "CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS DATE)"


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(spark, data_dir).where(F.col("rated_at").isNotNull())


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct viewers, distinct movies and mean rating per calendar month."""
    return (
        _timed(spark, data_dir)
        .groupBy(month_of_epoch_seconds("rated_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_distinct("item_id").alias("movies"),
            F.avg("rating").alias("mean"),
        )
    )


MONTHLY_RATING_VOLUME_SQL = f"""
SELECT {MONTH_SQL} AS month, count(*) AS ratings, count(DISTINCT user_id) AS viewers,
       count(DISTINCT item_id) AS movies, avg(rating) AS mean
FROM ({CLEAN_RATINGS_SQL}) c WHERE rated_at IS NOT NULL GROUP BY 1
"""


def _first_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timed(spark, data_dir).groupBy("user_id").agg(month_of_epoch_seconds(F.min("rated_at")).alias("first_month"))


def new_raters_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers by month of first clean rating, with the running total of viewers seen.

    The running total is a window over one row per month, a set bounded by
    the time span, so its single partition stays small.
    """
    per_month = _first_months(spark, data_dir).groupBy(F.col("first_month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_viewers")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("month", "new_viewers", F.sum("new_viewers").over(running).alias("total_viewers"))


NEW_RATERS_PER_MONTH_SQL = f"""
WITH f AS (SELECT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(min(rated_at) / 86400) AS INTEGER)) AS DATE) AS month
           FROM ({CLEAN_RATINGS_SQL}) c WHERE rated_at IS NOT NULL GROUP BY user_id),
m AS (SELECT month, count(*) AS new_viewers FROM f GROUP BY month)
SELECT month, new_viewers, CAST(sum(new_viewers) OVER (ORDER BY month) AS BIGINT) AS total_viewers FROM m
"""


def viewer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active viewers of each first-month cohort in each later month, with retention.

    The distinct (viewer, month) activity is partitioned by viewer once; the
    cohort (first month) then comes from a window on that same partitioning,
    and cohort sizes are the month-0 cells of the grid, so no join is needed.
    """
    active = (
        _timed(spark, data_dir)
        .select("user_id", month_of_epoch_seconds("rated_at").alias("month"))
        .repartition("user_id")
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("user_id"))
    with_cohort = active.withColumn("cohort_month", first)
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    grid = with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    # Every viewer is active in its own first month, so month 0 counts the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return grid.select(
        "cohort_month",
        "months_since",
        "active",
        size.alias("cohort_size"),
        (F.col("active") / size).alias("retention"),
    )


VIEWER_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {MONTH_SQL} AS month FROM ({CLEAN_RATINGS_SQL}) c WHERE rated_at IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
g AS (SELECT f.cohort_month,
             CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS months_since,
             count(*) AS active
      FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.active, s.cohort_size, g.active / s.cohort_size AS retention
FROM g JOIN s USING (cohort_month)
"""


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's monthly count and mean and the change since its previous rated month.

    The window runs over the monthly aggregate (one row per movie and month),
    so even the most-rated movie contributes only one row per month to it.
    """
    monthly = (
        _timed(spark, data_dir)
        .groupBy("item_id", month_of_epoch_seconds("rated_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean"))
    )
    w = Window.partitionBy("item_id").orderBy("month")
    return monthly.withColumn("change", F.col("mean") - F.lag("mean").over(w))


MOVIE_MONTHLY_TREND_SQL = f"""
WITH m AS (SELECT item_id, {MONTH_SQL} AS month, count(*) AS ratings, avg(rating) AS mean
           FROM ({CLEAN_RATINGS_SQL}) c WHERE rated_at IS NOT NULL GROUP BY 1, 2)
SELECT item_id, month, ratings, mean, mean - lag(mean) OVER (PARTITION BY item_id ORDER BY month) AS change FROM m
"""


def _day_bucket():
    return F.floor(F.col("rated_at") / SECONDS_PER_DAY)


def rating_gaps_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's clean ratings in time order with position and gap since the previous one."""
    scanned = ordered_running_totals(
        _timed(spark, data_dir).select("user_id", "item_id", "rated_at"),
        key="user_id",
        order=["rated_at", "item_id"],
        bucket=_day_bucket(),
    )
    return scanned.select(
        "user_id",
        "item_id",
        "rated_at",
        F.col("seq").cast("int").alias("seq"),
        (F.col("rated_at") - F.col("prev_first")).alias("gap_seconds"),
    )


RATING_GAPS_PER_VIEWER_SQL = f"""
SELECT user_id, item_id, rated_at,
       CAST(row_number() OVER w AS INTEGER) AS seq, rated_at - lag(rated_at) OVER w AS gap_seconds
FROM ({CLEAN_RATINGS_SQL}) c WHERE rated_at IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, item_id)
"""


def first_and_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's first and most recent rated movie and rating (time ties to the lower id).

    Two struct min/max aggregates in one hash-free aggregation per viewer;
    no window sort over the viewer's ratings.
    """
    first = F.min(F.struct("rated_at", "item_id", "rating")).alias("f")
    latest = F.max(F.struct(F.col("rated_at"), (-F.col("item_id")).alias("neg_item"), "item_id", "rating")).alias("l")
    return (
        _timed(spark, data_dir)
        .groupBy("user_id")
        .agg(first, latest)
        .select(
            "user_id",
            F.col("f.item_id").alias("first_item_id"),
            F.col("f.rating").alias("first_rating"),
            F.col("l.item_id").alias("latest_item_id"),
            F.col("l.rating").alias("latest_rating"),
        )
    )


FIRST_AND_LATEST_RATING_SQL = f"""
SELECT user_id,
       arg_min(item_id, (rated_at, item_id)) AS first_item_id, arg_min(rating, (rated_at, item_id)) AS first_rating,
       arg_max(item_id, (rated_at, -item_id)) AS latest_item_id, arg_max(rating, (rated_at, -item_id)) AS latest_rating
FROM ({CLEAN_RATINGS_SQL}) c WHERE rated_at IS NOT NULL GROUP BY user_id
"""


def movie_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clean rating of a movie in time order, the movie's count and mean so far.

    Uses the bucketed scan, so the most-rated movie is spread over many
    tasks instead of one.
    """
    scanned = ordered_running_totals(
        _timed(spark, data_dir).select("item_id", "user_id", "rated_at", "rating"),
        key="item_id",
        order=["rated_at", "user_id"],
        bucket=_day_bucket(),
        value="rating",
    )
    return scanned.select(
        "item_id",
        "user_id",
        "rated_at",
        F.col("seq").alias("running_count"),
        (F.col("running_sum") / F.col("seq")).alias("running_mean"),
    )


MOVIE_RUNNING_MEAN_SQL = f"""
SELECT item_id, user_id, rated_at, count(*) OVER w AS running_count, avg(rating) OVER w AS running_mean
FROM ({CLEAN_RATINGS_SQL}) c WHERE rated_at IS NOT NULL
WINDOW w AS (PARTITION BY item_id ORDER BY rated_at, user_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
