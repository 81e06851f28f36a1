"""Helpers shared by the tests: DuckDB over the same Parquet tables, row normalisation."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = [
    "calls", "call_participants", "call_topics", "call_manifest", "call_pages",
    "transcripts", "call_documents", "run_ledger", "artifact_files",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows, ordered: bool = False):
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)
