"""Hand-made edge cases checked against closed forms and brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from spacetile.functions.cells import CubeSpec, cell_columns
from spacetile.functions.geometry import Envelope
from spacetile.operators import cube as C
from spacetile.operators import join as J
from spacetile.operators.join import cartesian_join, join_on_grid, spatial_join
from spacetile.operators.search import batch_knn, knn, range_query
from spacetile.operators.tiling import AdaptiveGrid, EqualGrid, tile_points
from spacetile.operators.unions import disjoint_boxes
from spacetile.sources.trips import parse_trip_lines

TS = dt.datetime(2024, 1, 11, 8, 30)


def _trips(spark, rows):
    schema = "trip_id long, pickup_ts timestamp_ntz, pickup_lat double, pickup_lon double"
    return spark.createDataFrame(rows, schema)


def test_cell_edges_fall_as_in_double_arithmetic(spark):
    lats = [40.50, 40.51, 40.75, 40.76, 40.90]
    lons = [-74.25, -74.00, -73.99, -73.98, -73.70]
    df = spark.createDataFrame(
        [(a, o, TS) for a, o in zip(lats, lons)], "lat double, lon double, ts timestamp_ntz"
    )
    got = df.select(*cell_columns("lat", "lon", "ts", CubeSpec())).collect()
    assert [r.lat_idx for r in got] == [0, 0, 25, 25, 39]
    assert [r.lon_idx for r in got] == [0, 25, 26, 26, 54]
    assert {r.day_idx for r in got} == {10}


def test_cube_axis_sizes():
    assert (CubeSpec().n_lat, CubeSpec().n_lon, CubeSpec().n_cells) == (40, 55, 68200)
    fine = CubeSpec(step=0.005)
    assert (fine.n_lat, fine.n_lon, fine.n_cells) == (80, 110, 272800)


def test_months_fold_into_day_slots(spark):
    rows = [(1, dt.datetime(2024, 1, 15, 3), 40.7, -73.9), (2, dt.datetime(2024, 2, 15, 3), 40.7, -73.9)]
    cells = C.assign_cells(_trips(spark, rows)).collect()
    assert [r.day_idx for r in cells] == [14, 14]


def test_one_trip_scores_match_closed_form(spark):
    # A single trip in cell (20, 30, 15): a cell whose block holds it scores
    # sqrt((N - W) / W), every other cell -sqrt(W / (N - W)).
    n = 68200
    trips = _trips(spark, [(1, dt.datetime(2024, 1, 16, 12), 40.705, -73.945)])
    scored = C.getis_ord(C.count_cells(C.assign_cells(trips)))
    rows = {(r.lat_idx, r.lon_idx, r.day_idx): r for r in scored.collect()}
    assert len(rows) == n
    inside = rows[(20, 30, 15)]
    assert inside.w == 27 and math.isclose(inside.z, math.sqrt((n - 27) / 27), rel_tol=1e-12)
    far = rows[(0, 0, 0)]
    assert far.w == 8 and math.isclose(far.z, -math.sqrt(8 / (n - 8)), rel_tol=1e-12)
    assert round(inside.z, 6) == 50.248641


def test_no_trips_means_no_scores(spark):
    empty = _trips(spark, [])
    scored = C.getis_ord(C.count_cells(C.assign_cells(empty)))
    assert scored.where(F.col("z").isNotNull()).count() == 0
    assert C.top_cells(scored).count() == 0


def test_copies_of_a_trip_count_once(spark):
    rows = [(7, TS, 40.705, -73.945)] * 3 + [(8, TS, 40.705, -73.945)]
    cube = C.count_cells(C.assign_cells(_trips(spark, rows))).collect()
    assert [(r.n) for r in cube] == [2]


def test_outside_and_null_coordinates_are_dropped(spark):
    rows = [(1, TS, 40.9001, -73.9), (2, TS, 0.0, 0.0), (3, TS, None, -73.9), (4, TS, float("nan"), -73.9)]
    assert C.assign_cells(_trips(spark, rows)).count() == 0


# The lines below are made up for the test: a header, a short line, month-first and
# bad dates, missing and non-finite coordinates, quoted fields and padding.
LINES = [
    ("f.csv", 1, "VendorID,pickup,dropoff,pc,dist,lon,lat\r"),
    ("f.csv", 2, "2,2024-01-23 20:03:27,2024-01-23 20:14:16,5,4.99,-73.91,40.83,1\r"),
    ("f.csv", 3, "   \r"),
    ("f.csv", 4, "2,2024-01-23 20:03:27,x,5,4.99"),
    ("f.csv", 5, "2,01/23/2024 20:03:27,x,5,4.99,-73.91,40.83"),
    ("f.csv", 6, "2,2024/01/05,x,5,4.99, -73.91 ,\"40.83\""),
    ("f.csv", 7, "2,2024-01-05 10:00:00,x,5,4.99,NA,40.83"),
    ("f.csv", 8, "2,2024-01-05 10:00:00,x,5,4.99,-73.91,NaN"),
    ("f.csv", 9, "\"2\",\"2024-02-30 10:00:00\",x,5,4.99,-73.91,40.83"),
    ("f.csv", 10, "2,\"2024-01-06 11:12:13\",\"a,b\",5,4.99,-73.5,40.6,extra,fields"),
    ("f.csv", 11, "VendorID,again"),
    ("f.csv", 12, ""),
    ("f.csv", 13, "2,2024-01-05 24:00:00,x,5,4.99,-73.91,40.83"),
]


def test_line_parser_classifies_every_line(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in parse_trip_lines(df).collect()}
    status = {k: v.status for k, v in got.items()}
    assert status == {
        1: "header", 2: "valid", 3: "blank", 4: "short", 5: "bad_time", 6: "valid", 7: "bad_coord",
        8: "bad_coord", 9: "bad_time", 10: "valid", 11: "header", 12: "blank", 13: "bad_time",
    }
    assert got[2].pickup_ts == dt.datetime(2024, 1, 23, 20, 3, 27)
    assert (got[6].pickup_ts, got[6].lon, got[6].lat) == (dt.datetime(2024, 1, 5), -73.91, 40.83)
    assert (got[10].lon, got[10].lat) == (-73.5, 40.6)


def _points(spark, rows):
    return spark.createDataFrame(rows, "point_id long, x double, y double")


def _boxes(spark, rows):
    return spark.createDataFrame(rows, "rect_id long, xmin double, ymin double, xmax double, ymax double")


def _skewed(spark):
    # A third of the points on one lattice spot, the rest spread out, some on tile edges.
    pts = [(i, 1.0, 1.0) for i in range(300)]
    pts += [(1000 + i, (i % 30) * 0.25, (i // 30) * 0.25) for i in range(600)]
    boxes = [(1, 0.5, 0.5, 1.0, 1.0), (2, 1.0, 1.0, 1.0, 1.0), (3, 0.0, 0.0, 7.25, 4.75),
             (4, 2.0, 2.0, 2.5, 2.5), (5, 9.0, 9.0, 10.0, 10.0), (6, 3.3, 0.0, 3.3, 5.0)]
    return _points(spark, pts), _boxes(spark, boxes)


@pytest.mark.parametrize("per_task", [1, 7, 1000])
def test_salted_tile_join_equals_nested_loop(spark, per_task):
    pts, boxes = _skewed(spark)
    want = sorted(map(tuple, cartesian_join(pts, boxes).collect()))
    for grid in (EqualGrid.over(pts, 4, 4), AdaptiveGrid.over(pts, 4, 4)):
        from spacetile.operators import join as J

        tiled = tile_points(pts, grid)
        placed = grid.tile_boxes(boxes)
        cond = (F.col("p.x") >= F.col("b.xmin")) & (F.col("p.x") <= F.col("b.xmax")) & \
            (F.col("p.y") >= F.col("b.ymin")) & (F.col("p.y") <= F.col("b.ymax"))
        got = J.salted_tile_join(tiled, placed, cond, per_task).select("b.rect_id", "p.point_id").collect()
        assert sorted(map(tuple, got)) == want
    assert sorted(map(tuple, spatial_join(pts, boxes, "grid", 3, 5).collect())) == want


def test_all_points_at_one_location(spark):
    pts = _points(spark, [(i, 2.0, 3.0) for i in range(5)])
    boxes = _boxes(spark, [(1, 2.0, 3.0, 2.0, 3.0)])
    grid = EqualGrid.over(pts)
    assert {r.tile_id for r in tile_points(pts, grid).collect()} == {0}
    assert join_on_grid(pts, boxes, grid).count() == 5
    assert spatial_join(pts, boxes, "adaptive").count() == 5


def test_adaptive_tiles_are_monotone(spark):
    pts, _ = _skewed(spark)
    grid = AdaptiveGrid.over(pts, 4, 4)
    rows = tile_points(pts, grid).collect()
    slab = {r.point_id: r.tile_id // grid.rows for r in rows}
    by_x = sorted(rows, key=lambda r: r.x)
    for a, b in zip(by_x, by_x[1:]):
        assert slab[a.point_id] <= slab[b.point_id]


def test_knn_ties_and_short_sets(spark):
    pts = _points(spark, [(5, 1.0, 0.0), (3, -1.0, 0.0), (9, 0.0, 1.0), (1, 3.0, 0.0)])
    got = knn(pts, 0.0, 0.0, 3).collect()
    assert [r.point_id for r in got] == [3, 5, 9]
    assert [r.rank for r in got] == [1, 2, 3]
    assert knn(pts, 0.0, 0.0, 10).count() == 4


@pytest.mark.parametrize("rows_per_task, target_per_tile", [(7, 50), (1_000_000, 50), (1_000_000, 2)])
def test_batch_knn_equals_brute_force(spark, rows_per_task, target_per_tile):
    pts, _ = _skewed(spark)
    reqs = spark.createDataFrame(
        [(1, 1.0, 1.0, 3), (2, 7.0, 0.1, 5), (3, 1.1, 0.9, 400), (4, -5.0, -5.0, 2000)],
        "request_id long, qx double, qy double, k long",
    )
    got = batch_knn(pts, reqs, target_per_tile=target_per_tile, points_per_task=40, rows_per_task=rows_per_task).collect()
    local = pts.collect()
    want = []
    for rid, qx, qy, k in reqs.collect():
        d = sorted((math.sqrt((p.x - qx) ** 2 + (p.y - qy) ** 2), p.point_id) for p in local)
        want += [(rid, i + 1, pid) for i, (dist, pid) in enumerate(d[:k])]
    assert sorted((r.request_id, r.rank, r.point_id) for r in got) == sorted(want)


def test_range_edges_closed_and_strict(spark):
    pts = _points(spark, [(1, 32.99, -113.79), (2, 35.08, -109.73), (3, 34.0, -110.0), (4, 35.09, -110.0)])
    w = Envelope.from_corners(35.08, 32.99, -113.79, -109.73)
    assert sorted(r.point_id for r in range_query(pts, w).collect()) == [1, 2, 3]
    assert [r.point_id for r in range_query(pts, w, strict=True).collect()] == [3]


def test_counts_without_pairs_equal_nested_loop(spark):
    """Tiles that are split, shared edges, boxes without width and coincident points count as in the pairs."""
    rng = random.Random(5)
    at = lambda: rng.randrange(-20, 20) / 4
    points = [(i, at(), at()) for i in range(400)]
    corners = [(i, at(), at(), at(), at()) for i in range(90)]
    boxes = [(i, min(a, c), min(b, d), max(a, c), max(b, d)) for i, a, b, c, d in corners]
    inside = {i: n for i, a, b, c, d in boxes if (n := sum(a <= x <= c and b <= y <= d for _, x, y in points))}
    pts = spark.createDataFrame(points, "point_id long, x double, y double")
    table = spark.createDataFrame(boxes, "rect_id long, xmin double, ymin double, xmax double, ymax double")
    grid = EqualGrid.over(pts, 2, 2)
    split = J.covered_counts(tile_points(pts, grid), grid.tile_boxes(table), "rect_id", per_task=30)
    for counts in (split, J.cartesian_counts(pts, table, per_task=50), J.spatial_counts(pts, table), J.spatial_counts(pts, table, "grid")):
        assert {r.rect_id: r.n_points for r in counts.collect()} == inside


def test_points_in_overlapping_boxes_of_an_area_count_once(spark):
    rng = random.Random(6)
    at = lambda: float(rng.randrange(12))
    points = [(i, at(), at()) for i in range(300)]
    corners = [(f"{i % 7:05}", at(), at(), at(), at()) for i in range(40)]
    boxes = [(k, min(a, c), min(b, d), max(a, c), max(b, d)) for k, a, b, c, d in corners]
    wanted = {k: len({i for _, a, b, c, d in (s for s in boxes if s[0] == k) for i, x, y in points if a <= x <= c and b <= y <= d}) for k, *_ in boxes}
    pts = spark.createDataFrame(points, "point_id long, x double, y double")
    cut = disjoint_boxes(spark.createDataFrame(boxes, "zcta string, xmin double, ymin double, xmax double, ymax double"), "zcta")
    assert {r.zcta: r.n_points for r in J.spatial_counts(pts, cut, key="zcta").collect()} == {k: n for k, n in wanted.items() if n}


def test_busy_tile_moves_few_copies(spark, monkeypatch):
    monkeypatch.setattr(J, "COMPARISONS_PER_TASK", 1)
    monkeypatch.setattr(J, "task_count", lambda spark, comparisons: 64)
    points = spark.range(800).selectExpr("id AS point_id", "0D AS x", "0D AS y", "0L AS tile_id")
    boxes = spark.range(800).selectExpr("id AS rect_id", "0L AS tile_id")
    joined = J.salted_tile_join(points, boxes, F.lit(True))
    assert joined.count() == 800 * 800
    # 8 x 8 buckets: a point is in those of one row, a box in those of one column.
    assert joined.groupBy("b.rect_id").agg(F.count_distinct("p.salt").alias("n")).agg(F.max("n")).first()[0] == 8


def test_tiles_of_different_number_types_meet(spark):
    points = spark.range(100).selectExpr("id AS point_id", "0D AS x", "0D AS y", "int(id % 20) AS tile_id")
    boxes = spark.range(20).selectExpr("id AS rect_id", "0D AS xmin", "0D AS ymin", "0D AS xmax", "0D AS ymax", "id AS tile_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {r.rect_id: r.n_points for r in J.covered_counts(points, boxes, "rect_id").collect()} == dict.fromkeys(range(20), 5)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
