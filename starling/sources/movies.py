"""The movie catalogue: typed release dates and packed genre flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import pack_array
from starling.sources.tables import GENRE_COLUMNS, GENRE_COUNT

# dd-Mon-yyyy with an English three-letter month, e.g. 01-Jan-1995.
RELEASE_DATE_PATTERN = r"^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z"


def release_date(c: str = "release_date"):
    """Parse ``dd-Mon-yyyy``; empty, NULL, other text or impossible days give NULL."""
    text = F.col(c)
    return F.when(text.rlike(RELEASE_DATE_PATTERN), F.try_to_date(text, "dd-MMM-yyyy"))


def load_movies(raw: DataFrame) -> DataFrame:
    """Catalogue rows as item_id, title (as stored), release_date and the 19-flag genre array."""
    return raw.select(
        F.col("item_id"),
        F.col("title"),
        release_date().alias("release_date"),
        pack_array(F.col(c).cast("int") for c in GENRE_COLUMNS).alias("genre_array"),
    )


def write_movies(typed: DataFrame, path: str) -> None:
    typed.write.mode("overwrite").parquet(path)


def movie_genres(raw: DataFrame) -> DataFrame:
    """One row per (item_id, genre_id) whose flag equals 1 (NULL or other values give no row).

    The 19 flags are unpivoted with ``stack`` inside one projection, so the
    catalogue is read once and no shuffle happens.
    """
    pairs = ", ".join(f"{k}, {c}" for k, c in enumerate(GENRE_COLUMNS))
    return (
        raw.select("item_id", F.expr(f"stack({GENRE_COUNT}, {pairs}) AS (genre_id, flag)"))
        .where(F.col("flag") == 1)
        .select("item_id", F.col("genre_id").cast("int").alias("genre_id"))
    )
