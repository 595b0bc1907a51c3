"""Compare a Spark result with DuckDB SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import decimal

import duckdb

from lotwatch.schemas import HISTORY_SCHEMAS
from lotwatch.sources.tables import TABLE_NAMES


def duck_over_folder(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*TABLE_NAMES, *HISTORY_SCHEMAS]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duck_over_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB views over Spark DataFrames (converted through Arrow)."""
    con = duckdb.connect()
    for name, df in frames.items():
        con.register(f"{name}_arrow", df.toArrow())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_arrow")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"missing {missing}, unexpected {extra}")
