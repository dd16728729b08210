"""Result comparison for tests: a job's DataFrame against reference SQL run
by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

FEEDS = ["user_behavior", "ad_clicks", "marketing_events", "logins", "order_events", "receipts",
         "water_levels", "temperatures", "sensor_lines", "customer_changes", "text_lines",
         "control_flags"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _key(row) -> tuple:
    return tuple(_norm(x) for x in row)


def _close(x, y) -> bool:
    """Equal, or floats that differ by less than the ninth digit (two such values can
    still round to different nine digits)."""
    if isinstance(x, float) and isinstance(y, (float, Decimal)):
        return math.isclose(x, float(y), rel_tol=1e-9)
    return _norm(x) == _norm(y)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = norm_rows(spark_rows), norm_rows(ref_rows)
    if a == b:
        return ""
    left = sorted((r for r in spark_rows if a[_key(r)] != b[_key(r)]), key=lambda r: repr(_key(r)))
    right = sorted((r for r in ref_rows if a[_key(r)] != b[_key(r)]), key=lambda r: repr(_key(r)))
    if len(left) == len(right) and all(len(x) == len(y) and all(map(_close, x, y)) for x, y in zip(left, right)):
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows {sum(a.values())} vs {sum(b.values())}; only in job: {only_a}; "
            f"only in SQL: {only_b}")
