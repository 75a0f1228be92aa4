"""Row comparison between a Spark result and a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("taxi_trips", "trip_lines", "landmarks", "zcta_boxes", "search_requests", "knn_requests", "trip_feed", "taxi_zones")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v[1]) if v[0] != "f" else f"{v[1]:.6e}") for v in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    if a[0] == "f" or b[0] == "f":
        return a[1] is not None and b[1] is not None and float(a[1]) == float(b[1])
    return a[1] == b[1]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
