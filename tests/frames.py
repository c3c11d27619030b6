"""Helpers to compare query results independently of row order and float noise."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np

import duckdb
import pandas as pd

TABLES = ["series_obs", "population_docs", "index_pages", "remote_files", "stored_objects", "landings"]


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return _norm_value(float(v))
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = [tuple(_norm_value(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list, list]:
    # Whole numbers stay exact beside missing ones.
    pdf = sdf.toArrow().to_pandas(integer_object_nulls=True)
    return list(sdf.columns), rows_of(pdf, sdf.columns)


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    cols, srows = spark_rows(spark_df)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    drows = rows_of(duck_df, cols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
