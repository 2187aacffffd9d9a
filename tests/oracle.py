"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "locations",
    "variable_map",
    "api_responses",
    "raw_weather",
    "raw_loads",
    "curated_writes",
    "curated_weather",
    "trigger_runs",
    "events",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0  # -0.0 and 0.0 compare equal
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    return v


def duck_records(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def rows_of(records: list[dict], columns) -> list[tuple]:
    out = [tuple(_norm(rec[c]) for c in columns) for rec in records]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    out = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    return sorted(out, key=repr)


def assert_same(df, root: str, sql: str) -> None:
    got = spark_rows(df)
    want = rows_of(duck_records(root, sql), df.columns)
    assert len(got) == len(want), f"row count {len(got)} != oracle {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n oracle {w}"
