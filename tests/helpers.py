"""Comparison helpers: run a DuckDB statement over a folder of tables and
compare its rows with a Spark DataFrame, order-insensitively."""

from __future__ import annotations

import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{sf_dir}/{f}'")
    return con


def canon(v):
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if isinstance(v, float):
        return round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_equal(con, sql: str, df) -> tuple[bool, str]:
    rel = con.sql(sql)
    cols = rel.columns
    exp = sorted((canon(r) for r in rel.fetchall()), key=repr)
    got = sorted((canon(tuple(r)) for r in df.select(*cols).collect()), key=repr)
    if exp == got:
        return True, ""
    se, sg = set(exp), set(got)
    return False, f"expected {len(exp)} rows, got {len(got)}; missing {list(se - sg)[:2]}; extra {list(sg - se)[:2]}"
