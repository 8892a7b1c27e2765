"""Fixed-width housing records: 14 right-aligned numeric fields over 96 characters.

Parsing is one projection of ``substring`` + pattern check + cast per field,
which Spark compiles into a single whole-stage-codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import is_plain_decimal, strip_one_trailing_cr, substring

# Housing record layout: (field, 1-based start, width), as delivered.
HOUSING_LAYOUT = (
    ("crim", 1, 8),
    ("zn", 9, 7),
    ("indus", 16, 8),
    ("chas", 24, 3),
    ("nox", 27, 8),
    ("rm", 35, 8),
    ("age", 43, 7),
    ("dis", 50, 8),
    ("rad", 58, 4),
    ("tax", 62, 7),
    ("ptratio", 69, 7),
    ("b", 76, 7),
    ("lstat", 83, 7),
    ("medv", 90, 7),
)
RECORD_WIDTH = 96
HOUSING_FIELDS = tuple(name for name, _, _ in HOUSING_LAYOUT)


def parse_fixed_width(lines: DataFrame, layout=HOUSING_LAYOUT, value: str = "value", keep=("file_name", "line_no")) -> DataFrame:
    """Cut each line into float fields by character position.

    A field is the trimmed substring; it becomes the nearest 32-bit float when
    it is an optional sign, ASCII digits and at most one decimal point, and
    NULL otherwise (blank, ``NA``, tabs, full-width digits).  No line raises
    an error, whatever the session's ANSI setting.
    """
    fields = []
    for name, start, width in layout:
        text = F.trim(substring(value, start, width))
        fields.append(F.when(is_plain_decimal(text), text.try_cast("float")).alias(name))
    return lines.select(*keep, *fields)


def housing_line_reason(value: str = "value", parsed_ok: str = "_complete"):
    """Why a line cannot give a complete record: empty, short, long or bad_field; NULL if complete."""
    v = F.rtrim(strip_one_trailing_cr(F.col(value)))
    n = F.length(v)
    return (
        F.when(n == 0, "empty")
        .when(n < RECORD_WIDTH, "short")
        .when(n > RECORD_WIDTH, "long")
        .when(~F.col(parsed_ok), "bad_field")
    )


def housing_with_reason(lines: DataFrame) -> DataFrame:
    """Parsed fields plus the raw value and ``reason`` for every line."""
    parsed = parse_fixed_width(lines, keep=("file_name", "line_no", "value"))
    complete = F.lit(True)
    for name in HOUSING_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return parsed.withColumn("_complete", complete).withColumn("reason", housing_line_reason()).drop("_complete")


def write_housing(parsed: DataFrame, path: str) -> None:
    parsed.write.mode("overwrite").parquet(path)
