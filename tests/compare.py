"""Comparison of Spark results with the results of expected-result SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("registry_works", "catalog_works", "catalog_lines", "registry_files", "export_lines", "work_labels",
          "scorer_weights")


def duckdb_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        # Spark's nested structs (a Row is a tuple, so this comes first) compare like DuckDB's.
        return _norm(v.asDict(recursive=False), digits)
    if isinstance(v, dict):
        # Maps, and DuckDB's structs, arrive as dicts: compare them as sets of named entries.
        return tuple(sorted(((k, _norm(x, digits)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, sql_rows, digits: int = 9):
    a, b = multiset(spark_rows, digits), multiset(sql_rows, digits)
    return a - b, b - a
