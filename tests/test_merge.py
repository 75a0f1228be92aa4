"""Arrival batches merged into a trip table."""

from pyspark.sql import functions as F

from spacetile.plans.trips import compact, ingest_day_batches, merge_batches, read_merged
from spacetile.sources.storage import new_work_dir
from spacetile.sources.trips import TRIP_COLUMNS


def test_many_batches_are_merged_at_once(spark):
    # Made-up arrivals: trip 1 on three days and twice on the last, trip 2 on the first day only.
    arrivals = [(1, "2024-01-01 10:00:00"), (1, "2024-01-02 00:00:00"), (1, "2024-01-03 08:00:00"), (1, "2024-01-03 23:59:59"), (2, "2024-01-01 23:59:59")]
    times = spark.createDataFrame(arrivals, "trip_id long, at string").withColumn("ingest_ts", F.col("at").cast("timestamp_ntz"))
    feed = times.select("trip_id", "ingest_ts", *[F.lit(0).alias(c) for c in TRIP_COLUMNS if c not in ("trip_id", "ingest_ts")])
    target = new_work_dir(spark, "merge")
    rows = lambda df: sorted((r.trip_id, str(r.ingest_ts)) for r in df.collect())
    for _ in range(2):  # applying the batches again changes nothing
        merge_batches(target, ingest_day_batches(feed))
        assert spark.read.parquet(target).count() == 4
        assert rows(read_merged(spark, target)) == [(1, "2024-01-03 23:59:59"), (2, "2024-01-01 23:59:59")]
    assert rows(compact(spark, target, new_work_dir(spark, "merge"))) == rows(read_merged(spark, target))
