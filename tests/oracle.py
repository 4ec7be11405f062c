"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "photos", "frames", "keypoints", "captions", "bottlenecks", "chat_requests", "uploads",
    "image_tags", "tutorials", "entities", "stop_tests", "specimens",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def compare(spark_df, sql: str, tables_dir: str, places: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same rows (columns by name, floats rounded)."""
    cols, drows = duckdb_rows(sql, tables_dir)
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = normalise(srows, places), normalise(drows, places)
    if a == b:
        return True, f"{len(a)} rows equal"
    only_s = [r for r in a if r not in set(b)][:5]
    only_d = [r for r in b if r not in set(a)][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
