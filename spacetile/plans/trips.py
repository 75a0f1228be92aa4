"""Trip loading, de-duplication, upserts and zone lookups over a folder of tables.

Public functions take ``(spark, data_dir)``; the job functions below them take
explicit input DataFrames and output folders and are what a scheduler runs.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.cells import CubeSpec
from spacetile.functions.geometry import finite_point
from spacetile.operators.medians import exact_medians
from spacetile.operators.zones import locate, zone_boxes
from spacetile.sources.storage import new_work_dir, read_table
from spacetile.sources.trips import (
    TRIP_COLUMNS,
    first_arrivals,
    first_bad_lines,
    latest_arrivals,
    parse_trip_lines,
    rejected_lines,
    valid_trip_records,
)

AREA = CubeSpec()
TYPED = ["file_name", "line_no", "pickup_ts", "lon", "lat"]
QUARANTINE = ["file_name", "line_no", "reason", "line"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


# --- raw lines -----------------------------------------------------------------------


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pickups of every valid raw line."""
    return valid_trip_records(parse_trip_lines(_lines(spark, data_dir)))


def trip_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of every non-header line that fails to parse, with the first reason; written and read back."""
    path = new_work_dir(spark, "rejects")
    rejected = rejected_lines(parse_trip_lines(_lines(spark, data_dir)))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def trip_files_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the first invalid line, its reason and the valid lines above it."""
    return first_bad_lines(parse_trip_lines(_lines(spark, data_dir)))


def trip_line_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, headers, valid, rejected and valid lines in the study area."""
    parsed = parse_trip_lines(_lines(spark, data_dir))
    st = F.col("status")
    in_area = (st == "valid") & AREA.in_area("lat", "lon")

    def n(cond) -> F.Column:
        return F.count(F.when(cond, 1)).cast("long")

    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        n(st == "header").alias("n_header"),
        n(st == "valid").alias("n_valid"),
        n(~st.isin("header", "valid")).alias("n_rejected"),
        n(in_area).alias("n_in_area"),
    )


LOADED = (
    "file_name string, line_no long, pickup_ts timestamp_ntz, lon double, lat double, reason string, line string, "
    "outcome string, part int"
)
# Folders that loaded lines are spread over by file name; a run looks for earlier lines only in those of its own files.
PARTS = 64


def ingest_lines(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Load raw lines into a typed table and a quarantine below ``output``; safe to re-run.

    Lines whose ``(file_name, line_no)`` is already in either output are
    skipped by an anti-join on the key, which reads only the folders that
    lines of the arriving files can be in.  The typed rows and the quarantine
    rows of one run are appended by a single write, partitioned by outcome, so
    a stop leaves either the whole run or nothing.  A run without loadable
    lines changes nothing.  Returns the typed table and the quarantine as they
    stand after the run.
    """
    spark = lines.sparkSession
    part = F.pmod(F.hash("file_name"), F.lit(PARTS)).cast("int")
    parsed = parse_trip_lines(lines).where(F.col("status") != "header").withColumn("part", part)
    if _exists(spark, output):
        own = [r[0] for r in lines.select(part).distinct().collect()]
        loaded = _loaded(spark, output).where(F.col("part").isin(own)).select("file_name", "line_no")
        parsed = parsed.join(loaded, ["file_name", "line_no"], "left_anti")
    out = parsed.select(
        *TYPED,
        F.when(F.col("status") != "valid", F.col("status")).alias("reason"),
        F.when(F.col("status") != "valid", F.col("line")).alias("line"),
        F.when(F.col("status") == "valid", "typed").otherwise("quarantine").alias("outcome"),
        "part",
    )
    out.write.mode("append").partitionBy("outcome", "part").parquet(output)
    return loaded_tables(spark, output)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _loaded(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(LOADED).parquet(output)


def loaded_tables(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` tables written by :func:`ingest_lines`."""
    df = _loaded(spark, output)
    typed = df.where(F.col("outcome") == "typed").select(*TYPED)
    quarantine = df.where(F.col("outcome") == "quarantine").select(*QUARANTINE)
    return typed, quarantine


def trip_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every raw line into a fresh folder; returns the typed table."""
    typed, _ = ingest_lines(_lines(spark, data_dir), new_work_dir(spark, "ingest"))
    return typed


# --- typed trip table --------------------------------------------------------------------


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip, earliest arrival's ``ingest_ts``."""
    return first_arrivals(_trips(spark, data_dir))


def ingest_day_batches(trips: DataFrame) -> DataFrame:
    """``trips`` and ``batch``, the calendar day on which each record arrived."""
    return trips.where(F.col("ingest_ts").isNotNull()).withColumn("batch", F.date_format("ingest_ts", "yyyy-MM-dd"))


def merge_batches(target: str, batches: DataFrame) -> None:
    """Upsert arrival batches, told apart by ``batch``, into the target table at ``target``.

    The target keeps one folder per applied batch, holding that batch's newest
    copy of each trip; readers take the newest copy per ``trip_id`` over all
    folders (merge on read), so applying batches costs their size, not the
    table's, and many are applied by one job.  A batch folder is replaced as a
    whole, so re-applying a batch, or resuming after a stop, changes nothing.
    """
    (
        latest_arrivals(batches, "batch")
        .hint("rebalance", F.col("batch"))  # few files a batch, and large batches in several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(target)
    )


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The target table: newest copy of every trip over all applied batches."""
    return latest_arrivals(spark.read.parquet(target).select(*TRIP_COLUMNS))


def compact(spark: SparkSession, target: str, into: str) -> DataFrame:
    """Rewrite the merged table as a single batch folder at ``into``."""
    merge_batches(into, read_merged(spark, target).withColumn("batch", F.lit("compacted")))
    return read_merged(spark, into)


def merge_trips(trips: DataFrame, target: str) -> DataFrame:
    """Apply the trip feed in batches (one per ingest day) and return the target."""
    merge_batches(target, ingest_day_batches(trips))
    return read_merged(trips.sparkSession, target)


def trip_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole feed into a fresh target; newest copy of every trip."""
    return merge_trips(_trips(spark, data_dir), new_work_dir(spark, "merge"))


# --- zones -------------------------------------------------------------------------------


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def _pickups(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """One pickup per trip: the earliest copy with usable coordinates.

    Copies normally agree; taking the earliest one keeps the answer
    deterministic when they do not.  ``min_by`` reduces copies in each task
    before the shuffle on ``trip_id``.
    """
    trips = _trips(spark, data_dir).where(finite_point("pickup_lon", "pickup_lat"))
    fields = [F.col("pickup_lon").alias("x"), F.col("pickup_lat").alias("y"), *[F.col(c) for c in extra]]
    first = trips.groupBy(F.col("trip_id").alias("point_id")).agg(
        F.min_by(F.struct(*fields), F.col("ingest_ts")).alias("c")
    )
    return first.select("point_id", "c.x", "c.y", *[f"c.{c}" for c in extra])


def trip_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``(trip_id, zone_id)`` whose zone rectangle holds the pickup (closed)."""
    pairs = locate(_pickups(spark, data_dir), zone_boxes(_zones(spark, data_dir)))
    return pairs.select(F.col("point_id").alias("trip_id"), "zone_id")


def zone_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pickups located in each zone with bounds, 0 included."""
    zones = _zones(spark, data_dir)
    pairs = locate(_pickups(spark, data_dir), zone_boxes(zones))
    counts = pairs.groupBy("zone_id").agg(F.count(F.lit(1)).cast("long").alias("n_pickups"))
    listed = zone_boxes(zones).select("zone_id").join(zones.select("zone_id", "borough", "zone_name"), "zone_id")
    return listed.join(counts, "zone_id", "left").select(
        "zone_id", "borough", "zone_name", F.coalesce("n_pickups", F.lit(0)).cast("long").alias("n_pickups")
    )


def zone_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported zone: trips, trips located in some zone, and located trips outside the reported one."""
    pickups = _pickups(spark, data_dir, "pickup_zone_id").where(F.col("pickup_zone_id").isNotNull())
    found = locate(pickups, zone_boxes(_zones(spark, data_dir)), keep=("pickup_zone_id",), how="left")
    # The lookup keeps the trips' partitioning by trip, so this grouping needs no shuffle.
    per_trip = found.groupBy("point_id", "pickup_zone_id").agg(
        F.count("zone_id").alias("n_zones"),
        F.max(F.coalesce(F.col("zone_id") == F.col("pickup_zone_id"), F.lit(False)).cast("int")).alias("in_reported"),
    )
    located = F.col("n_zones") > 0
    return per_trip.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.count(F.when(located, 1)).cast("long").alias("n_located"),
        F.count(F.when(located & (F.col("in_reported") == 0), 1)).cast("long").alias("n_mismatch"),
    )


def zone_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and median travel time between zones, both ends located by coordinates; the lowest zone counts on shared edges."""
    seconds = F.expr("cast(cast(dropoff_ts - pickup_ts as interval second) as decimal(18, 6))").alias("seconds")
    ends = [F.col(f"{end}_{c}").alias(name) for end, names in (("pickup", "xy"), ("dropoff", "uv")) for c, name in zip(("lon", "lat"), names)]
    trips = first_arrivals(_trips(spark, data_dir)).select(F.col("trip_id").alias("point_id"), *ends, seconds)
    boxes = zone_boxes(_zones(spark, data_dir))
    started = locate(trips, boxes, keep=("u", "v", "seconds"), how="left").withColumnsRenamed({"zone_id": "from_zone", "u": "x", "v": "y"})
    ended = locate(started, boxes, keep=("from_zone", "seconds"), how="left")
    # The lookups keep the trips' partitioning by trip, so this grouping needs no shuffle.
    flows = ended.groupBy("point_id").agg(F.min("from_zone").alias("from_zone"), F.min("zone_id").alias("to_zone"), F.min("seconds").alias("seconds"))
    medians = exact_medians(flows, ["from_zone", "to_zone"], "seconds")
    return medians.select("from_zone", "to_zone", F.col("n").alias("n_trips"), F.col("median").cast("double").alias("median_s"))


def main(argv: list[str] | None = None) -> int:
    """``spark-submit -m spacetile.plans.trips INPUT OUTPUT``: ingest raw trip lines, re-runnable."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        print("usage: trips INPUT OUTPUT", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("spacetile-ingest").getOrCreate()
    from spacetile.sources.lines import load_lines

    ingest_lines(load_lines(spark, args[0]), args[1])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
