"""Column expressions built only from JVM-side Spark SQL functions."""

from starling.functions.columns import (
    cubed,
    day_of_epoch_seconds,
    day_of_timestamp,
    holdout_bucket,
    is_ascii_integer,
    is_plain_decimal,
    month_of_epoch_seconds,
    pack_array,
    square,
    strip_one_trailing_cr,
    substring,
    to_float,
    trim_whitespace,
)

__all__ = [
    "cubed",
    "day_of_epoch_seconds",
    "day_of_timestamp",
    "holdout_bucket",
    "is_ascii_integer",
    "is_plain_decimal",
    "month_of_epoch_seconds",
    "pack_array",
    "square",
    "strip_one_trailing_cr",
    "substring",
    "to_float",
    "trim_whitespace",
]
