"""Raw tab-separated rating deliveries: typed parsing with a reason for every bad line.

Each line is judged by its text alone, with an explicit schema and no type
inference, so the job is a single map-only projection that scales with the
number of lines and never fails on dirty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import is_ascii_integer, strip_one_trailing_cr
from starling.operators.ratings import INT32_MAX

# Checks on a delivery line, in the order they are applied.
LINE_REASONS = ("empty", "field_count", "not_integer", "id_range", "rating_range")
LINE_FIELDS = ("user_id", "item_id", "rating", "rated_at")


def parse_rating_lines(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per input line: file_name, line_no, typed fields (NULL when bad) and reason.

    With ``keep_value`` the raw line text is carried along for quarantine output.
    """
    v = strip_one_trailing_cr(F.col("value"))
    parts = F.split(v, "\t", -1)
    fields = [F.trim(F.get(parts, i)) for i in range(4)]
    all_integer = is_ascii_integer(fields[0])
    for f in fields[1:]:
        all_integer = all_integer & is_ascii_integer(f)
    nums = [f.try_cast("bigint") for f in fields]
    reason = (
        F.when(F.trim(v) == "", "empty")
        .when(F.size(parts) != 4, "field_count")
        .when(~F.coalesce(all_integer, F.lit(False)), "not_integer")
        .when((nums[0] > INT32_MAX) | (nums[1] > INT32_MAX), "id_range")
        .when(~nums[2].between(1, 5), "rating_range")
    )
    extra = ["value"] if keep_value else []
    staged = lines.select("file_name", "line_no", *extra, reason.alias("reason"), *[n.alias(f"_{c}") for n, c in zip(nums, LINE_FIELDS)])
    good = F.col("reason").isNull()
    return staged.select(
        "file_name",
        "line_no",
        F.when(good, F.col("_user_id")).alias("user_id"),
        F.when(good, F.col("_item_id")).alias("item_id"),
        F.when(good, F.col("_rating").cast("int")).alias("rating"),
        F.when(good, F.col("_rated_at")).alias("rated_at"),
        "reason",
        *extra,
    )


def write_ingested(parsed_with_value: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good lines to a typed ratings table and bad lines, with text and reason, to quarantine.

    ``parsed_with_value`` is the output of ``parse_rating_lines(lines, keep_value=True)``;
    it is read once per output, both writes being map-only.
    """
    good = F.col("reason").isNull()
    parsed_with_value.where(good).select("file_name", "line_no", *LINE_FIELDS).write.mode("overwrite").parquet(good_path)
    parsed_with_value.where(~good).select("file_name", "line_no", "value", "reason").write.mode("overwrite").parquet(
        quarantine_path
    )
