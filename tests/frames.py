"""Comparing a Spark result with a DuckDB result as order-free tables with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("production_runs", "dim_machine", "dim_product", "dim_supplier", "dim_operator")


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `data_dir` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 4), "")
        return (2, 0.0, str(v))

    return tuple(k(v) for v in row)


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-6, abs_=1e-6) -> list[str]:
    """Differences between two results, as readable messages (empty when they match)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
        return problems
    a, b = sorted(rows(spark_pdf), key=_sort_key), sorted(rows(duck_pdf), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for i, (ra, rb) in enumerate(zip(a, b)):
        bad = [c for c, x, y in zip(spark_pdf.columns, ra, rb) if not close(x, y, rel, abs_)]
        if bad:
            problems.append(f"row {i} differs in {bad}: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems
