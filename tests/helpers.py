"""Comparison helpers: Spark results against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import datetime
import os

import duckdb

TABLES = ["customer_landing", "landing_files", "dim_customer_hist", "nation", "region",
          "order_feed", "events"]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n",)
    return ("v", str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(folder: str, sql: str, columns: list[str]) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same(df, expected_rows) -> None:
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
