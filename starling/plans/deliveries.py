"""Raw rating deliveries: parsing with reasons, per-file quality, merges into stored tables.

The merged rating table and the per-movie totals are plain Parquet tables below a
folder that the caller names, by default a fresh one under ``spark.checkpoint.dir``.
An anti join against the file names applied before finds the new deliveries, so a
rerun, or a restart after a stop, never applies a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.ratings import valid_star
from starling.operators.storage import read_stored, update_stored
from starling.runtime import cut_lineage, work_folder
from starling.sources import tables
from starling.sources.rating_lines import LINE_REASONS, parse_rating_lines


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery line with typed fields (good lines) or a reason (bad lines)."""
    return parse_rating_lines(tables.rating_lines(spark, data_dir))


_CR_STRIPPED = "CASE WHEN suffix(value, chr(13)) THEN substr(value, 1, length(value) - 1) ELSE value END"
_INT_OK = "(regexp_full_match(f{i}, '[0-9]+') AND TRY_CAST(f{i} AS BIGINT) IS NOT NULL)"

_PARSED_LINES_SQL = f"""
WITH s AS (SELECT file_name, line_no, v, string_split(v, chr(9)) AS parts
           FROM (SELECT file_name, line_no, {_CR_STRIPPED} AS v FROM rating_lines) x),
f AS (SELECT *, {", ".join(f"trim(parts[{i + 1}], ' ') AS f{i}" for i in range(4))} FROM s),
r AS (SELECT *,
  CASE WHEN trim(v, ' ') = '' THEN 'empty'
       WHEN len(parts) <> 4 THEN 'field_count'
       WHEN NOT ({" AND ".join(_INT_OK.format(i=i) for i in range(4))}) THEN 'not_integer'
       WHEN CAST(f0 AS BIGINT) > 2147483647 OR CAST(f1 AS BIGINT) > 2147483647 THEN 'id_range'
       WHEN CAST(f2 AS BIGINT) NOT BETWEEN 1 AND 5 THEN 'rating_range'
  END AS reason FROM f)
SELECT file_name, line_no,
  CASE WHEN reason IS NULL THEN CAST(f0 AS BIGINT) END AS user_id,
  CASE WHEN reason IS NULL THEN CAST(f1 AS BIGINT) END AS item_id,
  CASE WHEN reason IS NULL THEN CAST(f2 AS INTEGER) END AS rating,
  CASE WHEN reason IS NULL THEN CAST(f3 AS BIGINT) END AS rated_at,
  reason
FROM r
"""

INGEST_RATING_LINES_SQL = _PARSED_LINES_SQL


def rating_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: lines, good lines and the number failing each check."""
    parsed = ingest_rating_lines(spark, data_dir)
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in LINE_REASONS],
    )


RATING_LINE_DEFECTS_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS good,
  {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in LINE_REASONS)}
FROM ({_PARSED_LINES_SQL}) p GROUP BY file_name
"""


def good_ratings(lines: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating, rated_at)`` of the good ones among raw delivery lines."""
    return parse_rating_lines(lines).where(F.col("reason").isNull()).select("user_id", "item_id", "rating", "rated_at")


def latest_per_pair(pool: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): greatest rated_at (NULL loses), then greater rating."""
    best = F.max(F.struct(F.col("rated_at").isNotNull().alias("timed"), "rated_at", "rating")).alias("b")
    return pool.groupBy("user_id", "item_id").agg(best).select("user_id", "item_id", "b.rating", "b.rated_at")


def new_lines(lines: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Lines of delivery files whose names are not in ``applied(file_name)``."""
    return lines if applied is None else lines.join(applied.select("file_name").distinct(), "file_name", "left_anti")


def merge_deliveries(initial: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Upsert the good ones of raw delivery ``lines`` into the rating table below ``root``.

    ``initial`` seeds a new table.  The table keeps the latest rating of each viewer and
    movie, which is a maximum, so neither the order of files nor a repeated file matters.
    Applied files are recorded after the merge: one that stopped in between is repeated.
    """
    spark = lines.sparkSession
    ratings, applied = f"{root}/ratings", read_stored(spark, f"{root}/files")
    todo = new_lines(lines, applied)
    files = cut_lineage(todo.select("file_name").distinct())
    if applied is not None and files.isEmpty():
        return spark.read.parquet(ratings).drop("bucket")
    rows = good_ratings(todo)
    if read_stored(spark, ratings) is None:
        rows = initial.unionByName(rows)
    merged = update_stored(latest_per_pair(rows), ratings, "user_id", lambda stored, new: latest_per_pair(stored.unionByName(new)))
    files.write.mode("append").parquet(f"{root}/files")
    return merged


def merge_rating_deliveries(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge parsed deliveries into the valid rating rows, keeping each pair's latest valid rating."""
    target = tables.movie_ratings(spark, data_dir).where(valid_star()).select("user_id", "item_id", "rating", "rated_at")
    return merge_deliveries(target, tables.rating_lines(spark, data_dir), state_root or work_folder(spark, "rating_table"))


MERGE_RATING_DELIVERIES_SQL = f"""
WITH pool AS (
  SELECT user_id, item_id, rating, rated_at FROM movie_ratings WHERE rating BETWEEN 1 AND 5
  UNION ALL
  SELECT user_id, item_id, rating, rated_at FROM ({_PARSED_LINES_SQL}) p WHERE reason IS NULL)
SELECT user_id, item_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM pool) t WHERE rn = 1
"""


def incremental_movie_stats(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Per-movie totals of all good delivery lines, maintained file by file.

    The stored table holds the totals of each file and movie, so one write both adds a
    file and records that it has been applied.  A file without good lines leaves a row
    without movie.  All new files are added by one job, and the totals of a movie are
    sums over its few rows.
    """
    path = f"{state_root or work_folder(spark, 'movie_totals')}/totals"
    todo = new_lines(tables.rating_lines(spark, data_dir), read_stored(spark, path))
    parsed = parse_rating_lines(todo)
    parsed.groupBy("file_name", "item_id").agg(
        F.count("rating").alias("ratings"), F.coalesce(F.sum("rating"), F.lit(0)).cast("bigint").alias("rating_sum")
    ).write.mode("append").parquet(path)
    totals = spark.read.parquet(path).where(F.col("item_id").isNotNull())
    return totals.groupBy("item_id").agg(
        F.sum("ratings").alias("ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        (F.sum("rating_sum") / F.sum("ratings")).alias("mean"),
        F.count(F.lit(1)).alias("files"),
        F.max("file_name").alias("last_file"),
    )


INCREMENTAL_MOVIE_STATS_SQL = f"""
SELECT item_id, count(*) AS ratings, CAST(sum(rating) AS BIGINT) AS rating_sum, sum(rating) / count(*) AS mean,
       count(DISTINCT file_name) AS files, max(file_name) AS last_file
FROM ({_PARSED_LINES_SQL}) p WHERE reason IS NULL GROUP BY item_id
"""
