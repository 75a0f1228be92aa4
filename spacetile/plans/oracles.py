"""Reference SQL for the queries, in DuckDB's dialect, over views named like the tables.

Each constant states what one query returns in the plainest form SQL allows:
dense cubes with a 27-offset gather, theta joins instead of tiles, window
ranks instead of top-k operators.  Tests run a query and its SQL over the same
tables and compare the rows.  Queries whose answer SQL cannot state (raw-line
parsing, timings) have no entry.
"""

from __future__ import annotations

# --- hot spots -----------------------------------------------------------------------

_IN_AREA = (
    "{lat} >= 40.5::DOUBLE AND {lat} <= 40.9::DOUBLE "
    "AND {lon} >= -74.25::DOUBLE AND {lon} <= -73.70::DOUBLE"
)


def _cube_sql(lat="pickup_lat", lon="pickup_lon", ts="pickup_ts", step="0.01", n_lat=40, n_lon=55,
              day="day({ts}) - 1") -> str:
    """CTEs ``trips_in``, ``cube``, ``grid``, ``dense``, ``mom``, ``scored`` for one cube layout."""
    day_expr = day.format(ts=ts)
    area = _IN_AREA.format(lat=lat, lon=lon)
    n = n_lat * n_lon * 31
    return f"""
trips_in AS (
  SELECT DISTINCT trip_id,
    least({n_lat - 1}, floor(({lat} - 40.5::DOUBLE) / {step}::DOUBLE))::BIGINT AS lat_idx,
    least({n_lon - 1}, floor(({lon} + 74.25::DOUBLE) / {step}::DOUBLE))::BIGINT AS lon_idx,
    ({day_expr})::BIGINT AS day_idx
  FROM taxi_trips WHERE {area}
),
cube AS (
  SELECT lat_idx, lon_idx, day_idx, count(DISTINCT trip_id)::BIGINT AS n
  FROM trips_in WHERE day_idx BETWEEN 0 AND 30 GROUP BY ALL
),
grid AS (
  SELECT a.i AS lat_idx, b.i AS lon_idx, c.i AS day_idx
  FROM range({n_lat}) a(i), range({n_lon}) b(i), range(31) c(i)
),
dense AS (
  SELECT g.lat_idx, g.lon_idx, g.day_idx, coalesce(c.n, 0)::BIGINT AS n
  FROM grid g LEFT JOIN cube c USING (lat_idx, lon_idx, day_idx)
),
mom AS (
  SELECT sum(n)::BIGINT AS total, sum(n * n)::BIGINT AS sum_sq,
         sum(n)::BIGINT / {n} AS mean,
         sqrt(greatest(0.0, sum(n * n)::BIGINT / {n} - (sum(n)::BIGINT / {n}) * (sum(n)::BIGINT / {n}))) AS sd
  FROM dense
),
sums AS (
  SELECT d.lat_idx, d.lon_idx, d.day_idx, d.n,
    sum(e.n)::BIGINT AS l, count(*)::BIGINT AS w
  FROM dense d, range(-1, 2) a(i), range(-1, 2) b(i), range(-1, 2) c(i), dense e
  WHERE e.lat_idx = d.lat_idx + a.i AND e.lon_idx = d.lon_idx + b.i AND e.day_idx = d.day_idx + c.i
  GROUP BY ALL
),
scored AS (
  SELECT s.lat_idx, s.lon_idx, s.day_idx, s.n, s.l, s.w,
    CASE WHEN sqrt(({n} * s.w - s.w * s.w) / {n - 1}) * m.sd <> 0
         THEN (s.l - m.mean * s.w) / (sqrt(({n} * s.w - s.w * s.w) / {n - 1}) * m.sd) END AS z
  FROM sums s, mom m
)"""


def _top_sql(cube: str, scale: int, lat0: int, lon0: int, order: str = "z DESC") -> str:
    return f"""WITH {cube}
SELECT ((lat_idx + {lat0}) / {scale}.0)::DOUBLE AS lat, ((lon_idx + {lon0}) / {scale}.0)::DOUBLE AS lon,
       day_idx, z
FROM scored WHERE z IS NOT NULL
ORDER BY {order}, lat_idx, lon_idx, day_idx LIMIT 50"""


_CUBE = _cube_sql()

STUDY_AREA_TRIPS = f"""
SELECT DISTINCT trip_id, pickup_ts, pickup_lat AS lat, pickup_lon AS lon
FROM taxi_trips WHERE {_IN_AREA.format(lat='pickup_lat', lon='pickup_lon')}"""

DAY_SLOTS = "SELECT DISTINCT trip_id, (day(pickup_ts) - 1)::BIGINT AS day_idx FROM taxi_trips"

TRIP_CELLS = f"WITH {_CUBE} SELECT trip_id, lat_idx, lon_idx, day_idx FROM trips_in"

CELL_CORNERS = f"""WITH {_CUBE}
SELECT DISTINCT lat_idx, lon_idx, ((lat_idx + 4050) / 100.0)::DOUBLE AS lat, ((lon_idx - 7425) / 100.0)::DOUBLE AS lon
FROM trips_in"""

SPARSE_CUBE = f"WITH {_CUBE} SELECT lat_idx, lon_idx, day_idx, n FROM cube"

DENSE_CUBE = f"WITH {_CUBE} SELECT lat_idx, lon_idx, day_idx, n FROM dense"

CUBE_MOMENTS = f"WITH {_CUBE} SELECT 68200::BIGINT AS n_cells, total, sum_sq, mean, sd FROM mom"

NEIGHBOR_SUMS = f"WITH {_CUBE} SELECT lat_idx, lon_idx, day_idx, l FROM sums"

GI_STAR = f"WITH {_CUBE} SELECT lat_idx, lon_idx, day_idx, z FROM scored"

TOP_HOTSPOTS = f"""WITH {_CUBE}
SELECT (row_number() OVER (ORDER BY z DESC, lat_idx, lon_idx, day_idx))::INTEGER AS rank,
       lat_idx, lon_idx, day_idx, z
FROM scored WHERE z IS NOT NULL
ORDER BY z DESC, lat_idx, lon_idx, day_idx LIMIT 50"""

TOP_HOTSPOT_CORNERS = _top_sql(_CUBE, 100, 4050, -7425)

COLD_SPOT_CORNERS = _top_sql(_CUBE, 100, 4050, -7425, order="z ASC")

SIGNIFICANT_CELLS = f"WITH {_CUBE} SELECT lat_idx, lon_idx, day_idx, n, z FROM scored WHERE z > 1.96"

TOP_PER_DAY = f"""WITH {_CUBE}, ranked AS (
  SELECT day_idx, (row_number() OVER (PARTITION BY day_idx ORDER BY z DESC, lat_idx, lon_idx))::INTEGER AS rank,
         ((lat_idx + 4050) / 100.0)::DOUBLE AS lat, ((lon_idx - 7425) / 100.0)::DOUBLE AS lon, z
  FROM scored WHERE z IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 3"""

DATED_HOTSPOTS = _top_sql(
    _cube_sql(day="date_diff('day', DATE '2024-01-01', {ts}::DATE)"), 100, 4050, -7425
)

FINE_GRID_HOTSPOTS = _top_sql(_cube_sql(step="0.005", n_lat=80, n_lon=110), 200, 8100, -14850)

DROPOFF_HOTSPOTS = _top_sql(
    _cube_sql(lat="dropoff_lat", lon="dropoff_lon", ts="dropoff_ts"), 100, 4050, -7425
)

# --- trip table ----------------------------------------------------------------------

_TRIP_COLS = (
    "vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, pickup_lon, pickup_lat, "
    "dropoff_lon, dropoff_lat, pickup_zone_id, rate_code, store_and_fwd_flag, payment_type, "
    "fare_amount, tip_amount, total_amount"
)

_COPY_FIELDS = ", ".join(f"c.{c.strip()}" for c in _TRIP_COLS.split(","))

FIRST_ARRIVALS = f"""
WITH t AS (
  SELECT trip_id, arg_min(struct_pack({_TRIP_COLS}), ingest_ts) AS c, min(ingest_ts) AS ingest_ts
  FROM taxi_trips GROUP BY trip_id)
SELECT trip_id, {_COPY_FIELDS}, ingest_ts FROM t"""

LATEST_ARRIVALS = f"""
WITH t AS (
  SELECT trip_id, arg_max(struct_pack({_TRIP_COLS}), ingest_ts) AS c, max(ingest_ts) AS ingest_ts
  FROM taxi_trips GROUP BY trip_id)
SELECT trip_id, {_COPY_FIELDS}, ingest_ts FROM t"""

ZONE_HOURLY_COUNTS = """
WITH f AS (
  SELECT trip_id, arg_min(pickup_zone_id, ingest_ts) AS zone_id, arg_min(pickup_ts, ingest_ts) AS p,
         min(ingest_ts) AS i
  FROM taxi_trips GROUP BY trip_id)
SELECT zone_id, date_trunc('hour', p) AS hour_start, count(*)::BIGINT AS n_trips
FROM f WHERE i <= p + INTERVAL 7 DAY GROUP BY ALL"""

_ZONES = """zones AS (
  SELECT zone_id, least(min_lon, max_lon) AS xmin, least(min_lat, max_lat) AS ymin,
         greatest(min_lon, max_lon) AS xmax, greatest(min_lat, max_lat) AS ymax
  FROM taxi_zones
  WHERE min_lon IS NOT NULL AND min_lat IS NOT NULL AND max_lon IS NOT NULL AND max_lat IS NOT NULL),
pick AS (
  SELECT trip_id, c.x, c.y, c.pickup_zone_id FROM (
    SELECT trip_id, arg_min(struct_pack(x := pickup_lon, y := pickup_lat, pickup_zone_id), ingest_ts) AS c
    FROM taxi_trips WHERE isfinite(pickup_lon) AND isfinite(pickup_lat) GROUP BY trip_id)),
pairs AS (
  SELECT p.trip_id, z.zone_id FROM pick p JOIN zones z
  ON p.x >= z.xmin AND p.x <= z.xmax AND p.y >= z.ymin AND p.y <= z.ymax)"""

TRIP_ZONE_PAIRS = f"WITH {_ZONES} SELECT trip_id, zone_id FROM pairs"

ZONE_PICKUP_COUNTS = f"""WITH {_ZONES}
SELECT z.zone_id, t.borough, t.zone_name, count(p.trip_id)::BIGINT AS n_pickups
FROM zones z JOIN taxi_zones t USING (zone_id) LEFT JOIN pairs p USING (zone_id)
GROUP BY ALL"""

ZONE_MISMATCHES = f"""WITH {_ZONES}, per_trip AS (
  SELECT k.trip_id, k.pickup_zone_id,
         count(p.zone_id) AS n_zones,
         coalesce(max(CASE WHEN p.zone_id = k.pickup_zone_id THEN 1 ELSE 0 END), 0) AS in_reported
  FROM pick k LEFT JOIN pairs p USING (trip_id)
  WHERE k.pickup_zone_id IS NOT NULL GROUP BY ALL)
SELECT pickup_zone_id AS zone_id, count(*)::BIGINT AS n_trips,
       count(*) FILTER (WHERE n_zones > 0)::BIGINT AS n_located,
       count(*) FILTER (WHERE n_zones > 0 AND in_reported = 0)::BIGINT AS n_mismatch
FROM per_trip GROUP BY ALL"""

# --- points, boxes and requests ----------------------------------------------------------

_PTS = "pts AS (SELECT point_id, x, y FROM landmarks WHERE isfinite(x) AND isfinite(y))"
_BOXES = """boxes AS (
  SELECT rect_id, zcta, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM zcta_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))"""
_PAIRS = f"""{_PTS}, {_BOXES}, pairs AS (
  SELECT b.rect_id, p.point_id FROM pts p JOIN boxes b
  ON p.x >= b.xmin AND p.x <= b.xmax AND p.y >= b.ymin AND p.y <= b.ymax)"""
_WINDOW = "x >= 32.99::DOUBLE AND x <= 35.08::DOUBLE AND y >= -113.79::DOUBLE AND y <= -109.73::DOUBLE"
_WINDOWS = """win AS (
  SELECT request_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM search_requests
  WHERE kind = 'range' AND isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))"""

CLEAN_POINTS = f"WITH {_PTS} SELECT * FROM pts"

CLEAN_BOXES = f"WITH {_BOXES} SELECT * FROM boxes"

REQUEST_WINDOWS = f"WITH {_WINDOWS} SELECT * FROM win"

WINDOW_POINTS = f"WITH {_PTS} SELECT * FROM pts WHERE {_WINDOW}"

WINDOW_COUNT = f"WITH {_PTS} SELECT count(*)::BIGINT AS n_points FROM pts WHERE {_WINDOW}"

WINDOW_COUNT_STRICT = f"""WITH {_PTS}
SELECT count(*)::BIGINT AS n_points FROM pts
WHERE x > 32.99::DOUBLE AND x < 35.08::DOUBLE AND y > -113.79::DOUBLE AND y < -109.73::DOUBLE"""

WINDOW_COUNTS_BY_KIND = f"""
WITH p AS (
  SELECT nullif(lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')), '') AS kind FROM landmarks
  WHERE isfinite(x) AND isfinite(y) AND {_WINDOW})
SELECT kind, count(*)::BIGINT AS n_points FROM p GROUP BY ALL"""

NEAREST_FIVE = f"""WITH {_PTS}, d AS (
  SELECT point_id, x, y, sqrt((x - 35.08::DOUBLE) * (x - 35.08::DOUBLE) + (y + 113.79::DOUBLE) * (y + 113.79::DOUBLE)) AS dist
  FROM pts)
SELECT (row_number() OVER (ORDER BY dist, point_id))::INTEGER AS rank, point_id, x, y, dist
FROM d ORDER BY dist, point_id LIMIT 5"""

_EXTENT = """ext AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pts)"""


def _axis(v: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} = {lo} THEN 0 ELSE least(7, floor(({v} - {lo}) / (({hi} - {lo}) / 8)))::BIGINT END"


EQUAL_GRID_TILES = f"""WITH {_PTS}, {_EXTENT}
SELECT point_id, ({_axis('x', 'x0', 'x1')} * 8 + {_axis('y', 'y0', 'y1')})::BIGINT AS tile_id FROM pts, ext"""

BOX_TILES = f"""WITH {_PTS}, {_BOXES}, {_EXTENT}, spans AS (
  SELECT rect_id,
    {_axis('greatest(xmin, x0)', 'x0', 'x1')} AS ix0, {_axis('least(xmax, x1)', 'x0', 'x1')} AS ix1,
    {_axis('greatest(ymin, y0)', 'y0', 'y1')} AS iy0, {_axis('least(ymax, y1)', 'y0', 'y1')} AS iy1
  FROM boxes, ext WHERE xmax >= x0 AND xmin <= x1 AND ymax >= y0 AND ymin <= y1)
SELECT rect_id, (ix * 8 + iy)::BIGINT AS tile_id
FROM spans, LATERAL (SELECT unnest(range(ix0, ix1 + 1)) AS ix), LATERAL (SELECT unnest(range(iy0, iy1 + 1)) AS iy)"""

TILE_BOUNDS = f"""WITH {_PTS}, {_EXTENT}, t AS (
  SELECT x, y, ({_axis('x', 'x0', 'x1')} * 8 + {_axis('y', 'y0', 'y1')})::BIGINT AS tile_id FROM pts, ext)
SELECT tile_id, count(*)::BIGINT AS n_points, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM t GROUP BY tile_id"""

JOIN_PAIRS = f"WITH {_PAIRS} SELECT rect_id, point_id FROM pairs"

JOIN_GROUPS = f"""WITH {_PAIRS}
SELECT rect_id, count(*)::BIGINT AS n_points, list_sort(list(DISTINCT point_id)) AS point_ids
FROM pairs GROUP BY rect_id"""

JOIN_COUNTS = f"""WITH {_PAIRS}
SELECT count(*)::BIGINT AS n_pairs, count(DISTINCT rect_id)::BIGINT AS n_boxes FROM pairs"""

BOX_POINT_COUNTS = f"""WITH {_PAIRS}
SELECT b.rect_id, b.zcta, count(p.point_id)::BIGINT AS n_points
FROM boxes b LEFT JOIN pairs p USING (rect_id) GROUP BY ALL"""

AREA_POINT_COUNTS = f"""WITH {_PAIRS}, areas AS (
  SELECT zcta, count(*)::BIGINT AS n_boxes FROM boxes WHERE zcta IS NOT NULL GROUP BY zcta),
hits AS (
  SELECT b.zcta, count(DISTINCT p.point_id)::BIGINT AS n_points
  FROM pairs p JOIN boxes b USING (rect_id) WHERE b.zcta IS NOT NULL GROUP BY b.zcta)
SELECT a.zcta, a.n_boxes, coalesce(h.n_points, 0)::BIGINT AS n_points FROM areas a LEFT JOIN hits h USING (zcta)"""

_REQUEST_PAIRS = f"""{_PTS}, {_WINDOWS}, rp AS (
  SELECT w.request_id, p.point_id FROM win w JOIN pts p
  ON p.x >= w.xmin AND p.x <= w.xmax AND p.y >= w.ymin AND p.y <= w.ymax)"""

REQUEST_POINTS = f"WITH {_REQUEST_PAIRS} SELECT request_id, point_id FROM rp"

REQUEST_COUNTS = f"""WITH {_REQUEST_PAIRS}
SELECT w.request_id, count(rp.point_id)::BIGINT AS n_points FROM win w LEFT JOIN rp USING (request_id) GROUP BY ALL"""

REQUEST_NEAREST = f"""WITH {_PTS}, q AS (
  SELECT request_id, x1 AS qx, y1 AS qy, k FROM search_requests
  WHERE kind = 'knn' AND isfinite(x1) AND isfinite(y1) AND k >= 1),
d AS (
  SELECT q.request_id, q.k, p.point_id,
         sqrt((p.x - q.qx) * (p.x - q.qx) + (p.y - q.qy) * (p.y - q.qy)) AS dist
  FROM q, pts p),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY dist, point_id) AS rank FROM d)
SELECT request_id, rank::INTEGER AS rank, point_id, dist FROM r WHERE rank <= k"""


POINT_AREAS = """
WITH boxes AS (
  SELECT rect_id, zcta, least(x1, x2) AS xmin, greatest(x1, x2) AS xmax, least(y1, y2) AS ymin, greatest(y1, y2) AS ymax
  FROM zcta_boxes WHERE zcta IS NOT NULL AND isfinite(x1) AND isfinite(x2) AND isfinite(y1) AND isfinite(y2)
), gaps AS (
  SELECT point_id, rect_id, zcta, greatest(xmin - x, 0, x - xmax) AS dx, greatest(ymin - y, 0, y - ymax) AS dy,
         (xmax - xmin) * (ymax - ymin) AS area
  FROM landmarks LEFT JOIN boxes ON true WHERE isfinite(x) AND isfinite(y)
), nearest AS (
  SELECT point_id, arg_min(struct_pack(rect_id, zcta, d := sqrt(dx * dx + dy * dy)), row(dx * dx + dy * dy, area, rect_id)) AS best
  FROM gaps GROUP BY point_id
)
SELECT point_id, best.rect_id AS rect_id, best.zcta AS zcta, best.d AS dist FROM nearest
"""

ZONE_FLOWS = """
WITH first AS (
  SELECT trip_id, unnest(arg_min(struct_pack(pickup_ts, dropoff_ts, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat), ingest_ts))
  FROM taxi_trips GROUP BY trip_id
), zones AS (
  SELECT * FROM taxi_zones WHERE isfinite(min_lon) AND isfinite(min_lat) AND isfinite(max_lon) AND isfinite(max_lat)
), flows AS (
  SELECT epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS us,
    (SELECT min(zone_id) FROM zones WHERE pickup_lon BETWEEN min_lon AND max_lon AND pickup_lat BETWEEN min_lat AND max_lat) AS from_zone,
    (SELECT min(zone_id) FROM zones WHERE dropoff_lon BETWEEN min_lon AND max_lon AND dropoff_lat BETWEEN min_lat AND max_lat) AS to_zone
  FROM first
)
SELECT from_zone, to_zone, count(*) AS n_trips, median(us) / 1e6 AS median_s FROM flows GROUP BY from_zone, to_zone
"""

BULK_NEAREST = """
WITH measured AS (
  SELECT request_id, k, point_id, sqrt((p.x - r.x) * (p.x - r.x) + (p.y - r.y) * (p.y - r.y)) AS dist
  FROM knn_requests r, landmarks p
  WHERE isfinite(r.x) AND isfinite(r.y) AND k >= 1 AND isfinite(p.x) AND isfinite(p.y)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY dist, point_id) AS rank, point_id, dist
FROM measured QUALIFY rank <= k
"""

ORACLES: dict[str, str] = {
    "study_area_filter": STUDY_AREA_TRIPS,
    "day_index": DAY_SLOTS,
    "assign_cells": TRIP_CELLS,
    "cell_coordinates": CELL_CORNERS,
    "space_time_cube": SPARSE_CUBE,
    "densify_cube": DENSE_CUBE,
    "cube_moments": CUBE_MOMENTS,
    "neighbor_sum": NEIGHBOR_SUMS,
    "getis_ord": GI_STAR,
    "top_hotspots": TOP_HOTSPOTS,
    "cold_spots": COLD_SPOT_CORNERS,
    "significant_hotspots": SIGNIFICANT_CELLS,
    "hotspot_top_per_day": TOP_PER_DAY,
    "hotspot_analysis_dated": DATED_HOTSPOTS,
    "hotspot_analysis_fine_grid": FINE_GRID_HOTSPOTS,
    "dropoff_hotspots": DROPOFF_HOTSPOTS,
    "hotspot_analysis_trips_job": TOP_HOTSPOT_CORNERS,
    "trip_dedup": FIRST_ARRIVALS,
    "trip_merge_job": LATEST_ARRIVALS,
    "trip_zone_pairs": TRIP_ZONE_PAIRS,
    "zone_pickup_counts": ZONE_PICKUP_COUNTS,
    "zone_mismatch_audit": ZONE_MISMATCHES,
    "zone_flow_job": ZONE_FLOWS,
}
