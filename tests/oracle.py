"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["indicator_catalog", "country_alias", "ignore_names", "indicator_obs",
          "indicator_file_rows", "spread_quotes"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        row = []
        for v in rec:
            if v is not None and not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") \
                    and pd.isna(v):
                row.append(None)
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    out.sort(key=_key)
    return out


def same_value(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except TypeError:
            return False
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, expected: pd.DataFrame, tol=1e-6) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return f"columns {missing} not in expected {list(expected.columns)}"
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date":
            expected[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date()
                                    for v in expected[field.name]]
    g, e = rows_of(got, cols), rows_of(expected, cols)
    if len(g) != len(e):
        return f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        if not all(same_value(x, y, tol) for x, y in zip(rg, re_)):
            return f"row {i} differs: {rg} != {re_}"
    return None
