"""Hot-spot queries and jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame (jobs also write their output).
The trip table may deliver a trip several times; every query here counts a
trip once per ``trip_id``.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.cells import CubeSpec, cell_corner, day_slot
from spacetile.operators import cube as C
from spacetile.operators.zone_cube import area_hotspots, place_trends, touching_boxes
from spacetile.operators.zones import zone_boxes
from spacetile.sources.lines import load_lines
from spacetile.sources.sinks import read_hotspots, write_hotspots
from spacetile.sources.storage import new_work_dir, read_table
from spacetile.sources.trips import first_arrivals, parse_trip_lines, valid_trip_records

DEFAULT = CubeSpec()
FINE = CubeSpec(step=0.005)
DATED = CubeSpec(start_date=dt.date(2024, 1, 1))

PICKUP = ("pickup_lat", "pickup_lon", "pickup_ts")
DROPOFF = ("dropoff_lat", "dropoff_lon", "dropoff_ts")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def trip_cube(trips: DataFrame, spec: CubeSpec = DEFAULT, place: tuple[str, str, str] = PICKUP) -> DataFrame:
    """Sparse cube of distinct trips per cell for the given place and time columns."""
    lat, lon, ts = place
    return C.count_cells(C.assign_cells(trips, spec, lat, lon, ts), distinct="trip_id")


def scored_trip_cells(spark: SparkSession, data_dir: str, spec: CubeSpec = DEFAULT, place=PICKUP) -> DataFrame:
    return C.getis_ord(trip_cube(_trips(spark, data_dir), spec, place), spec)


def ranked_hotspots(scored: DataFrame, spec: CubeSpec = DEFAULT, k: int = 50, lowest: bool = False) -> DataFrame:
    """``lat, lon, day_idx, z`` of the ``k`` best (or worst) scored cells, in rank order."""
    top = C.top_cells(scored, k, lowest=lowest)
    return top.select(*cell_corner(spec), "day_idx", "z", "rank").orderBy("rank").drop("rank")


# --- binning steps -------------------------------------------------------------


def study_area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips whose pickup lies in the study area: ``trip_id, pickup_ts, lat, lon``."""
    trips = _trips(spark, data_dir).where(DEFAULT.in_area("pickup_lat", "pickup_lon"))
    return trips.select(
        "trip_id", "pickup_ts", F.col("pickup_lat").alias("lat"), F.col("pickup_lon").alias("lon")
    ).dropDuplicates(["trip_id"])


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day slot of every distinct trip: day of month minus one, months folded."""
    trips = _trips(spark, data_dir)
    return trips.select("trip_id", day_slot("pickup_ts", DEFAULT).alias("day_idx")).dropDuplicates(["trip_id"])


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell of every distinct study-area trip: ``trip_id, lat_idx, lon_idx, day_idx``."""
    return C.assign_cells(_trips(spark, data_dir), DEFAULT).dropDuplicates(["trip_id"])


def cell_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """South-west corner of every occupied spatial cell."""
    cells = C.assign_cells(_trips(spark, data_dir), DEFAULT, keep=())
    return cells.select("lat_idx", "lon_idx").distinct().select("lat_idx", "lon_idx", *cell_corner(DEFAULT))


def space_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct study-area trips per occupied cell."""
    return trip_cube(_trips(spark, data_dir))


def densify_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 68,200 cells with their trip counts, 0 when empty."""
    return C.densify(trip_cube(_trips(spark, data_dir)), DEFAULT)


def cube_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the cell counts over all cells."""
    return C.cube_moments(trip_cube(_trips(spark, data_dir)), DEFAULT)


def neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cells ``w`` in the 3 x 3 x 3 neighbourhood of every cell that a trip occupies by its first copy."""
    return trip_cube(first_arrivals(_trips(spark, data_dir))).select(*C.CELL, C.neighbor_count(DEFAULT).alias("w"))


def neighbor_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block sum ``l`` of every cell over its 3 x 3 x 3 neighbourhood."""
    return C.neighbor_sums(trip_cube(_trips(spark, data_dir)), DEFAULT)


def getis_ord(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* score of every cell."""
    return scored_trip_cells(spark, data_dir).select(*C.CELL, "z")


# --- rankings ------------------------------------------------------------------


def top_hotspots(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring cells with their rank."""
    top = C.top_cells(scored_trip_cells(spark, data_dir), k)
    return top.select("rank", *C.CELL, "z").orderBy("rank")


def cold_spots(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` lowest-scoring cells, lowest first."""
    return ranked_hotspots(scored_trip_cells(spark, data_dir), DEFAULT, k, lowest=True)


def significant_hotspots(spark: SparkSession, data_dir: str, z_min: float = 1.96) -> DataFrame:
    """Every cell with ``z`` above ``z_min`` (95% one-sided by default) and its count."""
    scored = scored_trip_cells(spark, data_dir)
    return scored.where(F.col("z") > F.lit(z_min)).select(*C.CELL, "n", "z")


def hotspot_top_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best cells of each day slot."""
    top = C.top_cells_per_day(scored_trip_cells(spark, data_dir), k)
    return top.select("day_idx", "rank", *cell_corner(DEFAULT), "z")


def hotspot_analysis_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 with real dates: slots count from 2024-01-01; pickups outside 31 days drop out."""
    return ranked_hotspots(scored_trip_cells(spark, data_dir, DATED), DATED)


def hotspot_analysis_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 on 0.005 degree cells (80 x 110 x 31)."""
    return ranked_hotspots(scored_trip_cells(spark, data_dir, FINE), FINE)


def dropoff_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cells by drop-off place and time."""
    return ranked_hotspots(scored_trip_cells(spark, data_dir, DEFAULT, DROPOFF), DEFAULT)


def hotspot_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every place, the days on which it is a hot spot and whether its daily pickups rise or fall."""
    scored = C.getis_ord(trip_cube(first_arrivals(_trips(spark, data_dir))), DEFAULT)
    return place_trends(scored, DEFAULT.days)


def hotspot_cube_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* score of every pickup zone and day, the zones that touch a zone being its neighbours."""
    trips = first_arrivals(_trips(spark, data_dir)).select(F.col("pickup_zone_id").alias("zone_id"), day_slot("pickup_ts", DEFAULT).alias("day_idx"))
    counts = trips.groupBy("zone_id", "day_idx").agg(F.count(F.lit(1)).alias("n"))
    zones = zone_boxes(read_table(spark, data_dir, "taxi_zones"))
    return area_hotspots(counts, touching_boxes(zones, "zone_id"), "zone_id", DEFAULT.days)


# --- end-to-end jobs -------------------------------------------------------------


def hotspots_from_trip_table(trips: DataFrame, output: str, spec: CubeSpec = DEFAULT, k: int = 50) -> DataFrame:
    """Rank the hot spots of a typed trip table and write them as one CSV."""
    ranked = ranked_hotspots(C.getis_ord(trip_cube(trips, spec), spec), spec, k)
    write_hotspots(ranked, output)
    return read_hotspots(trips.sparkSession, output)


def hotspots_from_lines(lines: DataFrame, output: str, spec: CubeSpec = DEFAULT, k: int = 50) -> DataFrame:
    """Rank the hot spots of raw trip CSV lines and write them as one CSV.

    Every valid line counts, repeated lines included, since raw lines carry no
    trip identity.
    """
    records = valid_trip_records(parse_trip_lines(lines))
    cells = C.assign_cells(records, spec, "lat", "lon", "pickup_ts", keep=())
    ranked = ranked_hotspots(C.getis_ord(C.count_cells(cells, distinct=None), spec), spec, k)
    write_hotspots(ranked, output)
    return read_hotspots(lines.sparkSession, output)


def hotspot_analysis_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job over the typed trip table, written to a fresh folder and read back."""
    return hotspots_from_trip_table(_trips(spark, data_dir), new_work_dir(spark, "hotspots"))


def hotspot_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job over raw trip CSV lines, written to a fresh folder and read back."""
    lines = read_table(spark, data_dir, "trip_lines")
    return hotspots_from_lines(lines, new_work_dir(spark, "hotspots"))


def main(argv: list[str] | None = None) -> int:
    """``spark-submit -m spacetile.plans.hotspots INPUT OUTPUT``.

    INPUT is a folder of trip CSV files, a Parquet table of lines with
    ``file_name, line_no, line``, or a typed trip table with ``trip_id``
    (Parquet); OUTPUT receives one headerless CSV.
    """
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        print("usage: hotspots INPUT OUTPUT", file=sys.stderr)
        return 2
    src, out = args
    spark = SparkSession.builder.appName("spacetile-hotspots").getOrCreate()
    if src.rstrip("/").endswith(".parquet") and "trip_id" in (trips := spark.read.parquet(src)).columns:
        hotspots_from_trip_table(trips, out)
    else:
        hotspots_from_lines(load_lines(spark, src, numbered=False), out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
