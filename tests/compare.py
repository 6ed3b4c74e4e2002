"""Compare a Spark DataFrame with a DuckDB query over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import duckdb

LANDED = ("meta_insight_pages", "google_ads_batches", "shop_orders")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_match(spark_rows: Iterable[tuple], duck_rows: Iterable[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on floating values."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)}, reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs:\n spark     {a}\n reference {b}"
    return True, ""


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Columns must match by name and order; rows as multisets."""
    ref = con.sql(sql)
    if list(df.columns) != list(ref.columns):
        return False, f"columns differ: spark {df.columns}, reference {ref.columns}"
    return rows_match([tuple(r) for r in df.collect()], ref.fetchall(), rel)
