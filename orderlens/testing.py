"""Helpers for checking jobs against SQL statements run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``base_dir`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalized_rows(rows, columns, places: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> tuple[bool, str]:
    """Multiset comparison of a Spark result with a DuckDB statement on the same columns."""
    rel = con.sql(sql)
    expected_cols = rel.columns
    got_cols = spark_df.columns
    if list(expected_cols) != list(got_cols):
        return False, f"columns differ: spark={got_cols} sql={expected_cols}"
    exp_rows = [dict(zip(expected_cols, r)) for r in rel.fetchall()]
    got_rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    exp = normalized_rows(exp_rows, expected_cols, places)
    got = normalized_rows(got_rows, got_cols, places)
    if exp == got:
        return True, f"{sum(got.values())} rows"
    missing = list((exp - got).items())[:3]
    extra = list((got - exp).items())[:3]
    return False, f"rows spark={sum(got.values())} sql={sum(exp.values())}; missing={missing}; extra={extra}"
