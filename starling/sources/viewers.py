"""Viewer profile records: typing and the current profile per viewer.

Viewer files arrive as text.  Every field is read as a string and typed with
explicit rules, so a postal code such as ``01234`` keeps its leading zero
(type inference would turn it into the number 1234).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import trim_whitespace

VIEWER_COLUMNS = ("user_id", "age", "gender", "occupation", "zip_code", "updated_at")
PROFILE_FIELDS = ("age", "gender", "occupation", "zip_code")


def type_viewers(raw: DataFrame) -> DataFrame:
    """Typed viewer rows, one per input row (repeats stay).

    age: one to three ASCII digits with value 1..120, else NULL.
    gender: trimmed, upper-cased, kept only when M or F.
    occupation: trimmed, lower-cased, empty gives NULL.
    zip_code: trimmed text, digits and letters unchanged, empty gives NULL.
    """
    text = {c: trim_whitespace(F.col(c).cast("string")) for c in PROFILE_FIELDS}
    age_ok = text["age"].rlike(r"^[0-9]{1,3}\z")
    age_num = text["age"].try_cast("int")
    age = F.when(age_ok & age_num.between(1, 120), age_num)
    gender = F.upper(text["gender"])
    occupation = F.lower(text["occupation"])
    return raw.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        age.alias("age"),
        F.when(gender.isin("M", "F"), gender).alias("gender"),
        F.when(occupation != "", occupation).alias("occupation"),
        F.when(text["zip_code"] != "", text["zip_code"]).alias("zip_code"),
        F.col("updated_at"),
    )


def write_viewers(typed: DataFrame, path: str) -> None:
    typed.write.mode("overwrite").parquet(path)


def _preference_key() -> list:
    """Among records with the same updated_at, the smallest (occupation, zip, age, gender), nulls last."""
    key = []
    for c in ("occupation", "zip_code", "age", "gender"):
        key += [F.col(c).isNull(), F.col(c)]
    return key


def latest_viewer_profiles(typed: DataFrame) -> DataFrame:
    """The current profile of each viewer plus ``versions``, its number of distinct records.

    One hash aggregate per viewer: ``min`` over a struct whose first field is
    the negated update time picks the latest record and applies the tie
    rule, so no window sort over all records is needed.
    """
    pick = F.min(
        F.struct(
            (-F.unix_micros("updated_at")).alias("newest_first"),
            *_preference_key(),
            *[F.col(c).alias(f"v_{c}") for c in VIEWER_COLUMNS[1:]],
        )
    ).alias("p")
    versions = F.count_distinct(F.struct(*[F.col(c) for c in VIEWER_COLUMNS[1:]])).alias("versions")
    return typed.groupBy("user_id").agg(pick, versions).select(
        "user_id",
        *[F.col(f"p.v_{c}").alias(c) for c in VIEWER_COLUMNS[1:]],
        "versions",
    )


def write_current_profiles(profiles: DataFrame, path: str) -> None:
    """Store current profiles keyed by user_id: hash-clustered and sorted, so lookups by id skip row groups."""
    profiles.repartition("user_id").sortWithinPartitions("user_id").write.mode("overwrite").parquet(path)


def profile_history(typed: DataFrame) -> DataFrame:
    """Slowly changing history: one row per distinct record with its validity interval.

    Versions of a viewer are ordered by ``updated_at``; records tied on time
    are ordered so the one :func:`latest_viewer_profiles` prefers comes last.
    """
    from pyspark.sql import Window

    order = [F.col("updated_at").asc()]
    for c in ("occupation", "zip_code", "age", "gender"):
        order.append(F.col(c).desc_nulls_first())
    w = Window.partitionBy("user_id").orderBy(*order)
    nxt = F.lead("updated_at").over(w)
    # Partitioning by viewer once serves both the de-duplication (a viewer's
    # duplicates share its id) and the per-viewer window: one shuffle.
    return (
        typed.repartition("user_id")
        .dropDuplicates(list(VIEWER_COLUMNS))
        .select(
            "user_id",
            F.row_number().over(w).cast("int").alias("seq"),
            "age",
            "gender",
            "occupation",
            "zip_code",
            F.col("updated_at").alias("valid_from"),
            nxt.alias("valid_to"),
            F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
        )
    )


def merge_profile_history(history: DataFrame, new_records: DataFrame) -> DataFrame:
    """Merge typed profile records into a stored history, closing superseded versions.

    Only viewers that appear in ``new_records`` are rebuilt; the history of
    every other viewer passes through untouched, so the merge costs a shuffle
    of the touched viewers rather than of the whole history.
    """
    touched = new_records.select("user_id").distinct()
    kept = history.join(touched, "user_id", "left_anti")
    old_as_records = history.join(touched, "user_id", "left_semi").select(
        "user_id", "age", "gender", "occupation", "zip_code", F.col("valid_from").alias("updated_at")
    )
    rebuilt = profile_history(old_as_records.unionByName(new_records.select(*VIEWER_COLUMNS)))
    return kept.unionByName(rebuilt)
