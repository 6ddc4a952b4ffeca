"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["portfolio_raw", "portfolio_refined", "portfolio_payloads", "arrival_events", "quote_pages"]
SQL_DIR = Path(__file__).resolve().parent.parent / "carteira" / "operators" / "sql"


def reference_sql(name: str, folder: Path = SQL_DIR) -> str:
    return (folder / f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_df, folder: str, sql: str, digits: int = 10):
    """(spark columns, duckdb columns, rows only in spark, rows only in duckdb)."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalize(got, digits), normalize(expected, digits)
    return spark_df.columns, cols, a - b, b - a
