"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ["layoffs", "employee_demographics", "employee_salary", "parks_departments", "salary_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else str(v))
    if isinstance(v, float):
        return ("f", f"{v + 0.0:.9g}")  # sums of doubles depend on their order
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, sql: str, base_dir: str) -> tuple[bool, str]:
    """Same column names, same row multiset.  Returns (ok, message)."""
    con = duck(base_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = normalized(rel.fetchall())
    got = normalized([tuple(r) for r in df.collect()])
    if names != df.columns:
        return False, f"columns differ: {df.columns} vs {names}"
    if got == expected:
        return True, f"{len(got)} rows"
    missing = [r for r in expected if r not in set(got)][:3]
    extra = [r for r in got if r not in set(expected)][:3]
    return False, f"rows {len(got)} vs {len(expected)}; missing {missing}; extra {extra}"
