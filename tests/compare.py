"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("profiles_raw", "profile_lines", "profile_updates", "source_files", "mean_partials")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalised(spark_rows), normalised(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {sorted(sa - sb, key=str)[:limit]}"
            f"; only duckdb: {sorted(sb - sa, key=str)[:limit]}")
