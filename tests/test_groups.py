"""Dense groups, nearest boxes, balanced parts, medians, trends and area scores against plain computations."""

import datetime as dt
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F
from spacetile.operators import join
from spacetile.operators.clusters import dense_clusters
from spacetile.operators.components import connected_components
from spacetile.operators.medians import exact_medians
from spacetile.operators.nearest import nearest_boxes
from spacetile.operators.tiling import AdaptiveGrid, tile_points
from spacetile.operators.zone_cube import area_hotspots, rise, touching_boxes
from spacetile.sources.points import clean_points
from spacetile.sources.storage import read_table

POINT, BOX = "point_id long, x double, y double", "rect_id long, xmin double, ymin double, xmax double, ymax double"


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(3000), 3000)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(9001, 9000), (9000, 9001), (9005, 9005)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(3000), 0), 9000: 9000, 9001: 9000}


def _clusters(points, radius, least):
    near = [[j for j, q in enumerate(points) if (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= radius * radius] for p in points]
    core, group = [len(n) >= least for n in near], {}
    for i in sorted(range(len(points)), key=lambda i: points[i][0]):
        waiting = [i] if core[i] and i not in group else []
        while waiting:
            j = waiting.pop()
            if j not in group:
                group[j] = points[i][0]
                waiting += [k for k in near[j] if core[k] and k not in group]
    beside = {i: min((group[j] for j in near[i] if core[j]), default=None) for i in range(len(points)) if not core[i]}
    return {(points[i][0], c, True) for i, c in group.items()} | {(points[i][0], c, False) for i, c in beside.items() if c is not None}


@pytest.mark.parametrize("compared", [10_000, 1])
def test_dense_clusters(spark, compared):
    # A chain of core points over many tiles, coincident points, clouds that almost touch, and loose points.
    draw = random.Random(4)
    places = [(0.9 * i / 2, 3.0) for i in range(100)] + [(7.0, 7.0)] * 9 + [(7.0, 8.0)] * 2 + [(7.0, 9.0)] * 3
    places += [(draw.gauss(20, 0.7), draw.gauss(-9, 0.7)) for _ in range(150)] + [(draw.gauss(23, 0.7), draw.gauss(-9, 0.7)) for _ in range(150)]
    places += [(draw.uniform(-30, 60), draw.uniform(-30, 60)) for _ in range(100)]
    points = [(i, x, y) for i, (x, y) in zip(draw.sample(range(1000), len(places)), places)]
    assert {tuple(r) for r in dense_clusters(spark.createDataFrame(points, POINT), 1.0, 5, compared).collect()} == _clusters(points, 1.0, 5)
    assert dense_clusters(spark.createDataFrame([], POINT), 1.0, 5).count() == 0


def test_nearest_boxes(spark):
    draw = random.Random(6)
    corner = lambda: draw.choice([draw.uniform(0, 3), draw.randrange(4), draw.uniform(900, 903)])
    boxes = []
    for i in range(300):
        x, y, w = corner(), corner(), draw.choice([0, 0, 0.1, 1, 1, 500 if i % 50 == 0 else 0.2])
        boxes.append((i, float(x), float(y), float(x + w), float(y + draw.choice([w, 1]))))
    boxes += [(i + 300, *b) for i, *b in boxes[:40]]
    points = [(i, float(corner()), float(corner())) for i in range(200)] + [(500, -4000.0, 1e6), (501, 450.0, 440.0)]
    gap = lambda x, y, b: max(b[1] - x, 0.0, x - b[3]) ** 2 + max(b[2] - y, 0.0, y - b[4]) ** 2
    want = {i: min((gap(x, y, b), (b[3] - b[1]) * (b[4] - b[2]), b[0]) for b in boxes) for i, x, y in points}
    table = spark.createDataFrame(points, POINT)
    found = {r.point_id: (r.dist, r.rect_id) for r in nearest_boxes(table, spark.createDataFrame(boxes, BOX)).collect()}
    assert found == {i: (math.sqrt(d2), box) for i, (d2, _, box) in want.items()}
    assert {tuple(r)[1:] for r in nearest_boxes(table, spark.createDataFrame([], BOX)).collect()} == {(None, None)}


def test_adaptive_tiles_hold_like_numbers(spark, data_root):
    points = clean_points(read_table(spark, os.path.join(data_root, "sf0.1"), "landmarks"))
    rows = tile_points(points, AdaptiveGrid.over(points)).toPandas()
    slab = rows.tile_id // 8
    most = 0.02 * len(rows) + rows.groupby("x").size().max()
    assert (abs(rows.groupby(slab).size() - len(rows) / 8) <= most).all()
    for _, own in rows.groupby(slab):
        assert (abs(own.groupby("tile_id").size() - len(own) / 8) <= 0.02 * len(own) + own.groupby("y").size().max()).all()


def test_medians(spark):
    draw = random.Random(2)
    values = {("a", None): [draw.randrange(9) for _ in range(500)], ("a", 1): [3, 8], (None, None): [-5], ("b", 2): [1, 1, 7], ("b", 3): [2, 4, 4, 9]}
    rows = spark.createDataFrame([(*k, v) for k, own in values.items() for v in [*own, None]], "k string, l int, v int")
    found = {(r.k, r.l): (r.n, r.median) for r in exact_medians(rows, ["k", "l"], "v").collect()}
    assert found == {k: (len(v), statistics.median(v)) for k, v in values.items()}


def test_trends(spark):
    series = [(1, [1, 2, 3, 4]), (2, [4, 3, 2, 1]), (3, [5, 5, 5, 5]), (4, [1, 1, 2, 0])]
    s, score = rise(F.col("v"), 4)
    found = {r.k: (r.s, r.z) for r in spark.createDataFrame(series, "k int, v array<long>").select("k", s.alias("s"), score.alias("z")).collect()}
    # 4 * 3 * 13 = 156 for four different values; two equal ones take 2 * 1 * 9 = 18 off.
    assert found == {1: (6, 5 / math.sqrt(156 / 18)), 2: (-6, -5 / math.sqrt(156 / 18)), 3: (0, None), 4: (-1, 0.0)}


def test_scores_of_touching_areas(spark):
    # 1 and 2 share an edge, 3 touches 2 at a corner, 4 lies apart.
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0), (2, 1.0, 0.0, 2.0, 1.0), (3, 2.0, 1.0, 3.0, 2.0), (4, 8.0, 8.0, 9.0, 9.0)], BOX).withColumnRenamed("rect_id", "area")
    pairs = touching_boxes(boxes, "area")
    assert {tuple(r) for r in pairs.collect()} == {(a, a) for a in range(1, 5)} | {(1, 2), (2, 1), (2, 3), (3, 2)}
    counts = spark.createDataFrame([(1, 0, 6), (3, 1, 2), (9, 0, 50)], "area long, day_idx long, n long")
    found = {(r.area, r.day_idx): (r.n, r.z) for r in area_hotspots(counts, pairs, "area", 2).collect()}
    # 8 cells with 6 + 2 trips: mean 1, deviation sqrt(40 / 8 - 1) = 2. A block of w cells with l trips scores (l - w) / (2 sqrt((8w - w * w) / 7)).
    score = lambda trips, w: (trips - w) / (2 * math.sqrt((8 * w - w * w) / 7))
    want = {1: score(6, 4), 2: score(8, 6), 3: score(2, 4), 4: score(0, 2)}
    assert found.keys() == {(a, d) for a in want for d in (0, 1)}
    assert all(z == pytest.approx(want[a]) for (a, _), (_, z) in found.items())
    assert found[1, 0][0] == 6 and found[1, 1][0] == 0


def test_lists_of_points_need_no_pairs_moved(spark, monkeypatch):
    """Boxes of all sizes, on cell edges and beyond the points, with ids that repeat or are missing."""
    draw = random.Random(4)
    spots = [(i if i % 50 else None, draw.randrange(65) / 8, draw.randrange(65) / 8) for i in range(600)]
    corners = [(i // 2 if i < 20 else i, draw.randrange(-8, 65) / 8, draw.randrange(-8, 65) / 8, draw.choice([0, 1, 4, 16, 80]) / 8) for i in range(200)]
    boxes = [(None if i == 30 else i, x, y, x + size, y + size) for i, x, y, size in corners]
    want = {}
    for key, *b in boxes:
        inside = [i for i, x, y in spots if b[0] <= x <= b[2] and b[1] <= y <= b[3]]
        want.setdefault(key, []).extend(inside)
    want = {key: (len(ids), sorted(i for i in ids if i is not None)) for key, ids in want.items() if ids}
    monkeypatch.setattr(join, "LISTS_PER_TASK", 7)
    monkeypatch.setattr(join, "IDS_AT_ONCE", 50)
    found = join.group_matches(spark.createDataFrame(spots, "point_id long, x double, y double"), spark.createDataFrame(boxes, BOX))
    rows = found.collect()
    assert len(rows) == len(want) and {r.rect_id: (r.n_points, r.point_ids) for r in rows} == want
    assert "collect_list(point_id" not in found._jdf.queryExecution().optimizedPlan().toString()
