"""Comparing Spark results with DuckDB result SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb

TABLES = ["catalogue_cdc", "customer_cdc", "json_exports", "interactions", "purchases", "payments",
          "shipments", "packet_assignments", "shop_book", "shop_customers"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v, json_text: bool = False):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1000)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if json_text and isinstance(v, str):
        return norm(json.loads(v))
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    return cols, Counter(tuple(norm(r[c], c in json_cols) for c in cols) for r in df.collect())


def rows_of_sql(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(v, c in json_cols) for c, v in zip(cols, row)) for row in rel.fetchall())


def assert_same(df, con, sql, json_cols=()):
    s_cols, s_rows = rows_of_spark(df, json_cols)
    d_cols, d_rows = rows_of_sql(con, sql, json_cols)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; "
                             f"only in Spark: {only_s}; only in SQL: {only_d}")
