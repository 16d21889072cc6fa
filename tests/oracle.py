"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["face_frames", "face_boxes", "cam_messages", "enrol_samples", "scenario_logs", "search_log",
          "search_queries", "prediction_files", "face_vectors", "model_versions"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple(_norm(v, 5) if isinstance(v, float) else v for v in row))


def rows_of_spark(df, columns: list[str], digits: int = 12) -> list[tuple]:
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()), key=_sort_key)


def rows_of_sql(con, sql: str, columns: list[str], digits: int = 12) -> list[tuple]:
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return sorted((tuple(_norm(v, digits) for v in row) for row in cur.fetchall()), key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, columns: list[str] | None = None, digits: int = 9) -> int:
    """Same multiset of rows; floats agree to about ``digits`` significant digits."""
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    rel = 10.0 ** (-digits)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"{g} != {w}"
    return len(got)
