"""Helpers that compare Spark results with DuckDB or Python results, order-insensitively."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ("sensor_messages", "sensor_readings", "window_stats", "reading_history")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def norm(v, digits: int = 9):
    """A comparable form of one value: instants as UTC microseconds, floats to ``digits`` significant digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, datetime):
        aware = v if v.tzinfo is not None else v.astimezone()
        return ("ts", (aware - EPOCH).days * 86_400_000_000 + (aware - EPOCH).seconds * 1_000_000
                + (aware - EPOCH).microseconds)
    if isinstance(v, date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def norm_rows(rows, digits: int = 9) -> list:
    return [tuple(norm(v, digits) for v in r) for r in rows]


def sorted_rows(rows, digits: int = 9) -> list:
    return sorted(norm_rows(rows, digits), key=repr)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_sql(data_dir: str, sql: str):
    con = duckdb_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
