"""Scalar column functions.

All of them compose built-in ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.  Calendar helpers work
from epoch numbers, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substring(c: ColumnOrName, start: int, width: int) -> Column:
    """Characters ``start`` .. ``start + width - 1`` (1-based, counted in characters)."""
    return F.substring(_col(c), start, width)


def to_float(c: ColumnOrName, strict: bool = False) -> Column:
    """Space-padded text to a 32-bit float; bad text gives NULL unless ``strict``."""
    c = F.trim(_col(c))
    return c.cast("float") if strict else c.try_cast("float")


# An optional sign, ASCII digits and at most one decimal point, with a digit somewhere.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# One or more ASCII digits and nothing else; \z, as $ would also match before a final line break.
ASCII_DIGITS = r"^[0-9]+\z"


def is_plain_decimal(c: ColumnOrName) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def is_ascii_integer(c: ColumnOrName) -> Column:
    """True when the text is only ASCII digits and fits a bigint."""
    c = _col(c)
    return c.rlike(ASCII_DIGITS) & c.try_cast("bigint").isNotNull()


def strip_one_trailing_cr(c: ColumnOrName) -> Column:
    """Remove a single trailing carriage return, as left by CRLF line endings."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def trim_whitespace(c: ColumnOrName) -> Column:
    """Trim spaces, tabs and line breaks on both sides."""
    return F.regexp_replace(_col(c), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")


def pack_array(columns: Iterable[ColumnOrName]) -> Column:
    """Pack columns into one array in the given order; NULL elements stay."""
    return F.array(*[_col(c) for c in columns])


def _widen(c: Column, integral: bool) -> Column:
    return c.cast("decimal(38,0)") if integral else c.cast("double")


def square(c: ColumnOrName, integral: bool = True) -> Column:
    """``c * c`` without overflow: integers widen to decimal(38,0), others to double."""
    w = _widen(_col(c), integral)
    return (w * w).cast("decimal(38,0)") if integral else w * w


def cubed(c: ColumnOrName, integral: bool = True) -> Column:
    """``c * c * c`` without overflow, widened like :func:`square`."""
    w = _widen(_col(c), integral)
    return (w * w * w).cast("decimal(38,0)") if integral else w * w * w


def day_of_epoch_seconds(c: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-seconds value; NULL beyond the range of dates."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).try_cast("int"))


def month_of_epoch_seconds(c: ColumnOrName) -> Column:
    """First day of the UTC calendar month of an epoch-seconds value."""
    return F.trunc(day_of_epoch_seconds(c), "month")


def day_of_timestamp(c: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))


def holdout_bucket(user_id: ColumnOrName, item_id: ColumnOrName, seed: int = 1) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<user>:<item>') as an unsigned number.

    Depends only on the ids, so a split built on it does not change with
    partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), _col(user_id).cast("string"), _col(item_id).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h % 100).cast("int")
