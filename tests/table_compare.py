"""Comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import os


def duck(sf_dir: str):
    """A DuckDB connection with every table of ``sf_dir`` registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{name}')")
    return con


def canon(value, digits: int = 6):
    """Order-insensitive, float-tolerant form of a cell for comparing engines."""
    import datetime
    import math

    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v, digits) for v in value.values())
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(canon(v, digits) for v in value.asDict().values())
    return value


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(canon(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(canon(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)
