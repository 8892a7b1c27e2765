"""Fixed-width housing records: parsing, profiling, quarantine and grouped summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.metrics import rmse
from starling.operators.regression import fit_linear
from starling.sources import tables
from starling.sources.housing import HOUSING_FIELDS, HOUSING_LAYOUT, housing_with_reason, parse_fixed_width

# Rank accuracy of the quartile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TRAIN_PERCENT = 80


def parse_housing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every housing line cut into 14 named float fields; bad fields are NULL, no line fails."""
    return parse_fixed_width(tables.housing_lines(spark, data_dir))


_FIELD_SQL = ",\n".join(
    f"  CASE WHEN regexp_full_match(trim(substring(value, {s}, {w}), ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
    f"THEN CAST(trim(substring(value, {s}, {w}), ' ') AS FLOAT) END AS {n}"
    for n, s, w in HOUSING_LAYOUT
)

PARSE_HOUSING_LINES_SQL = f"SELECT file_name, line_no,\n{_FIELD_SQL}\nFROM housing_lines"


def _stack_fields(df: DataFrame, per_field: list[str], names: list[str]) -> DataFrame:
    """Turn one wide row of ``<field>__<stat>`` columns into one row per field."""
    args = ", ".join(f"'{f}', " + ", ".join(f"`{f}__{s}`" for s in per_field) for f in HOUSING_FIELDS)
    return df.select(F.expr(f"stack({len(HOUSING_FIELDS)}, {args}) AS (field, {', '.join(names)})"))


def housing_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed field: present and missing values, min, max and mean (one pass over the lines)."""
    parsed = parse_housing_lines(spark, data_dir)
    aggs = []
    for f in HOUSING_FIELDS:
        v = F.col(f).cast("double")
        aggs += [
            F.count(v).alias(f"{f}__present"),
            F.count(F.when(v.isNull(), 1)).alias(f"{f}__missing"),
            F.min(v).alias(f"{f}__min"),
            F.max(v).alias(f"{f}__max"),
            F.avg(v).alias(f"{f}__mean"),
        ]
    wide = parsed.agg(*aggs)
    return _stack_fields(
        wide, ["present", "missing", "min", "max", "mean"], ["present", "missing", "min_value", "max_value", "mean"]
    )


HOUSING_FIELD_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count({f}) AS present, count(*) - count({f}) AS missing, "
    f"min(CAST({f} AS DOUBLE)) AS min_value, max(CAST({f} AS DOUBLE)) AS max_value, avg(CAST({f} AS DOUBLE)) AS mean "
    f"FROM ({PARSE_HOUSING_LINES_SQL}) p"
    for f in HOUSING_FIELDS
)


def housing_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot give a complete record, with the first reason: empty, short, long, bad_field."""
    return (
        housing_with_reason(tables.housing_lines(spark, data_dir))
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "value", "reason")
    )


def write_housing_quarantine(bad_lines: DataFrame, path: str) -> None:
    """Append quarantined lines, partitioned by reason for targeted re-processing."""
    bad_lines.write.mode("append").partitionBy("reason").parquet(path)


_NOT_ALL_PRESENT = " OR ".join(f"p.{f} IS NULL" for f in HOUSING_FIELDS)
_V = "rtrim(CASE WHEN suffix(h.value, chr(13)) THEN substr(h.value, 1, length(h.value) - 1) ELSE h.value END, ' ')"

_HOUSING_REASON_SQL = f"""
SELECT h.file_name, h.line_no, h.value,
  CASE WHEN length({_V}) = 0 THEN 'empty'
       WHEN length({_V}) < 96 THEN 'short'
       WHEN length({_V}) > 96 THEN 'long'
       WHEN {_NOT_ALL_PRESENT} THEN 'bad_field' END AS reason,
  {", ".join(f"p.{f}" for f in HOUSING_FIELDS)}
FROM housing_lines h JOIN ({PARSE_HOUSING_LINES_SQL}) p ON p.file_name = h.file_name AND p.line_no = h.line_no
"""

HOUSING_BAD_LINES_SQL = f"SELECT file_name, line_no, value, reason FROM ({_HOUSING_REASON_SQL}) t WHERE reason IS NOT NULL"


def housing_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records by (chas, rad): count, mean medv, crim and rm, and records capped at medv 50."""
    complete = housing_with_reason(tables.housing_lines(spark, data_dir)).where(F.col("reason").isNull())
    return complete.groupBy("chas", "rad").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("medv").cast("double")).alias("mean_medv"),
        F.avg(F.col("crim").cast("double")).alias("mean_crim"),
        F.avg(F.col("rm").cast("double")).alias("mean_rm"),
        F.count(F.when(F.col("medv") == 50, 1)).alias("capped"),
    )


HOUSING_GROUP_STATS_SQL = f"""
SELECT chas, rad, count(*) AS records, avg(CAST(medv AS DOUBLE)) AS mean_medv, avg(CAST(crim AS DOUBLE)) AS mean_crim,
       avg(CAST(rm AS DOUBLE)) AS mean_rm, count(*) FILTER (WHERE medv = 50) AS capped
FROM ({_HOUSING_REASON_SQL}) t WHERE reason IS NULL GROUP BY chas, rad
"""


def approx_housing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of every parsed field from one sketch pass (rank error at most n / 10,000)."""
    parsed = parse_housing_lines(spark, data_dir)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = parsed.agg(*[F.percentile_approx(f, probs, QUANTILE_ACCURACY).alias(f"{f}__q") for f in HOUSING_FIELDS])
    long = _stack_fields(wide, ["q"], ["q"])
    return long.select(
        "field",
        F.get("q", 0).cast("float").alias("q25"),
        F.get("q", 1).cast("float").alias("q50"),
        F.get("q", 2).cast("float").alias("q75"),
    )


def housing_value_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete housing records with ``split``: a hash of the line gives about 80 percent to ``train``, and equal lines to one part."""
    number = F.conv(F.substring(F.md5(F.concat(F.lit("1:"), F.col("value"))), 1, 8), 16, 10).cast("bigint")
    complete = housing_with_reason(tables.housing_lines(spark, data_dir)).where(F.col("reason").isNull())
    return complete.withColumn("split", F.when(number % 100 < TRAIN_PERCENT, "train").otherwise("test"))


def fit_housing_values(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Intercept and weights of the linear model of ``medv`` on the other fields, one row per ``term``; stored at ``model`` if named."""
    train = housing_value_records(spark, data_dir).where("split = 'train'")
    found = fit_linear(train, [f for f in HOUSING_FIELDS if f != "medv"], "medv")
    terms = [("intercept", found[0]), *found[1].items()] if found else []
    weights = spark.createDataFrame(terms, "term string, weight double")
    if model:
        weights.coalesce(1).write.mode("overwrite").parquet(model)
    return weights


def predict_housing_values(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Predicted median value of every complete record, unclipped; null when there is no training record.

    With ``model``, the fitted weights are stored there.
    """
    weights = {r.term: r.weight for r in fit_housing_values(spark, data_dir, model).collect()}  # 14 rows at most
    prediction = F.lit(weights.pop("intercept", None)).cast("double")
    for field, weight in weights.items():
        prediction = prediction + weight * F.col(field).cast("double")
    return housing_value_records(spark, data_dir).select("file_name", "line_no", "split", "medv", prediction.alias("prediction"))


def housing_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and root mean squared error of the value model for train and test records."""
    return predict_housing_values(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("records"), rmse("medv").alias("rmse"))
