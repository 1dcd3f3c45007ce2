"""Helpers to compare a Spark job's rows with rows from DuckDB SQL."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "statement_pages", "statement_rows", "search_pages", "saved_facts", "anchors", "metric_rules", "template_cells",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each stored table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form that compares equal across engines."""
    if isinstance(v, Decimal):
        return ("num", str(v.quantize(Decimal("0.0001")).normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", str(Decimal(repr(v)).quantize(Decimal("0.0001")).normalize()))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", str(Decimal(v).normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(f"SELECT {', '.join(map('\"{}\"'.format, columns))} FROM ({sql})")
    return Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def differences(df, con, sql: str, show: int = 5) -> str:
    """Empty when the job and the SQL give the same rows; else a short account."""
    columns = df.columns
    got, want = spark_rows(df), sql_rows(con, sql, columns)
    if got == want:
        return ""
    missing, extra = want - got, got - want
    lines = [f"{sum(missing.values())} rows missing, {sum(extra.values())} extra (of {sum(want.values())})"]
    lines += [f"  - {r}" for r in list(missing)[:show]]
    lines += [f"  + {r}" for r in list(extra)[:show]]
    return "\n".join(lines)
