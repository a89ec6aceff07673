"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("snapshot_messages", "titles", "heat_store", "heat_store_batches", "job_log", "comment_lines", "user_tags")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "is_finite") and not isinstance(v, float):
        return float(v)
    return v


def _sort_key(row, key_idx):
    return tuple((x is None, str(x)) for x in (row[i] for i in key_idx))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, data_dir: str, sql: str, keys: list[str] | None = None, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    cols = spark_df.columns
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return [f"columns differ: spark={cols} duckdb={dcols}"]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if len(srows) != len(drows):
        problems.append(f"row count spark={len(srows)} duckdb={len(drows)}")
    key_idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    s_sorted = sorted(srows, key=lambda r: _sort_key(r, key_idx))
    d_sorted = sorted(drows, key=lambda r: _sort_key(r, key_idx))
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark={a} duckdb={b}")
            if len(problems) >= max_report:
                break
    return problems
