"""Run DuckDB statements over the same Parquet tables and compare their rows with Spark output."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("movie_ratings", "viewers", "movies", "genres", "rating_lines", "housing_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(root: str, name: str) -> str:
    """Folder of a data set; the small dirty copy ``odd`` falls back to sf0.01 where it is absent."""
    path = os.path.join(root, name)
    if name == "odd" and not os.path.isdir(path):
        return os.path.join(root, "sf0.01")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def _rows(records) -> list:
    out = [tuple(_norm_value(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list]:
    rows = df.collect()
    return df.columns, _rows([tuple(r) for r in rows])


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, _rows(rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    sc, sr = spark_rows(spark_df)
    dc, dr = duck_rows(con, sql)
    if sc != dc:
        return f"columns differ: spark {sc} duckdb {dc}"
    if sr == dr:
        return None
    from collections import Counter

    sc_, dc_ = Counter(sr), Counter(dr)
    s_only = list((sc_ - dc_).elements())[:limit]
    d_only = list((dc_ - sc_).elements())[:limit]
    return f"rows differ: spark {len(sr)} duckdb {len(dr)}; spark-only {s_only}; duckdb-only {d_only}"
