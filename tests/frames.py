"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("movie_ratings", "movie_links", "movie_catalogue", "score_requests", "stop_words")


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "item"):
        return float(v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_cell(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    """Run ``sql`` in DuckDB with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        rel = con.sql(sql)
        return rows_of(rel.select(*[f'"{c}"' for c in columns]).fetchall())
    finally:
        con.close()


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())
