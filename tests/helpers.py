"""Helpers for comparing DataFrames with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[tuple], list[str]]:
    """Run SQL in DuckDB over every table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def _norm(v, digits: int):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, base_dir: str, sql: str, digits: int = 6) -> None:
    """The DataFrame holds the same rows (as a multiset) and columns as the SQL."""
    got = df.collect()
    want, cols = duck_rows(base_dir, sql)
    assert df.columns == cols
    assert normalized(got, digits) == normalized(want, digits)
