"""Helpers: run reference SQL in DuckDB over the raw feeds and compare row sets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from rookery.plans.loading import over_loaded_tables
from rookery.schemas import FEEDS


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def sql_rows(con, body: str) -> list[tuple]:
    return rows(con.execute(over_loaded_tables(body)).fetchall())
