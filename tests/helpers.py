"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ("valuations", "rent_listings", "portal_ads", "fx_obs", "rent_index_monthly")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table of ``source_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    return value


def as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def sql_rows(source_dir: str, sql: str) -> tuple[list[str], list]:
    res = duck(source_dir).execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, source_dir: str, sql: str) -> None:
    """The Spark frame and the DuckDB query return the same columns and the same rows."""
    cols, rows = sql_rows(source_dir, sql)
    assert df.columns == cols
    got, want = as_bag(df.collect()), as_bag(rows)
    assert len(got) == len(want)
    assert got == want
