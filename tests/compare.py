"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ["cell_sites", "handsets", "clear_codes", "problem_dict", "map_grid", "voice_cdr", "vlr_records",
          "data_sessions", "zero_calls", "site_alarms", "complaints", "task_log", "vlr_loads", "session_loads", "voice_loads"]


def duck(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, digits=6):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str, digits: int = 6, check_columns: bool = True):
    cols, expected = duck(sql, root)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = collections.Counter(rows_of(df, digits))
    want = collections.Counter(tuple(norm(x, digits) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {len(missing)} e.g. {list(missing)[:3]}; extra {len(extra)} e.g. {list(extra)[:3]}"
