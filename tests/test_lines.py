"""The Spark line parser agrees with a plain-Python reading of the same rules on real files."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from spacetile.sources.trips import parse_trip_lines

DATE = re.compile(r"(\d{4})([-/])(\d{2})\2(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?")


def _split(body: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _clean(f: str) -> str:
    f = f.strip(" \t\n\x0b\f\r")
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1]
    return f


def _number(s: str):
    try:
        v = float(s)
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def classify(line: str):
    body = line[:-1] if line.endswith("\r") else line
    fields = _split(body)
    f = [_clean(x) for x in fields]
    if f[0] == "VendorID":
        return "header", None
    if body.strip(" \t\n\x0b\f\r") == "":
        return "blank", None
    if len(fields) < 7:
        return "short", None
    m = DATE.fullmatch(f[1])
    ts = None
    if m:
        y, mo, d = int(m[1]), int(m[3]), int(m[4])
        h, mi, s = (int(m[5]), int(m[6]), int(m[7])) if m[5] else (0, 0, 0)
        try:
            ts = dt.datetime(y, mo, d, h, mi, s)
        except ValueError:
            ts = None
    if ts is None:
        return "bad_time", None
    lon, lat = _number(f[5]), _number(f[6])
    if lon is None or lat is None:
        return "bad_coord", None
    return "valid", (ts, lon, lat)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_parser_matches_plain_reading(spark, data_root, scale):
    path = os.path.join(data_root, scale, "trip_lines.parquet")
    rows = pq.read_table(path).to_pylist()
    want = {(r["file_name"], r["line_no"]): classify(r["line"]) for r in rows}
    got = parse_trip_lines(spark.read.parquet(path)).collect()
    assert len(got) == len(want)
    for r in got:
        status, typed = want[(r.file_name, r.line_no)]
        assert r.status == status, (r.line, r.status, status)
        if typed is not None:
            assert (r.pickup_ts, r.lon, r.lat) == typed
