"""Physical plans: tiled joins avoid nested loops, filters reach the scans, layouts prune tiles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spacetile.operators.join import salted_tile_join, tile_salts
from spacetile.operators.ranking import rank_within
from spacetile.plans import trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_zone_lookup_does_not_shuffle_trips_for_the_join(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(trips.trip_zone_pairs(spark, d))
    assert "BroadcastHashJoin" in plan and "NestedLoopJoin" not in plan


def test_a_tile_with_many_boxes_is_split(spark):
    points = spark.range(2_000).selectExpr("id AS point_id", "0L AS tile_id")
    boxes = spark.range(5_000).selectExpr("0L AS tile_id")
    assert tile_salts(points).first().salts == 1
    assert tile_salts(points, probes_tiled=boxes).first().salts == 20


def test_rows_copied_to_several_tiles_are_not_broadcast(spark):
    points = spark.range(100).selectExpr("id AS point_id", "0D AS x", "0D AS y", "id % 4 AS tile_id")
    copies = points.withColumn("tile_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(3).cast("long"))))
    joined = salted_tile_join(points, copies, F.lit(True))
    assert "SortMergeJoin" in _plan(joined) and "BroadcastHashJoin" not in _plan(joined)
    assert joined.count() == 100 * 100


def test_large_groups_are_ranked_without_shuffling_rows_for_joins(spark):
    rows = spark.range(200).selectExpr("id % 2 AS g", "199 - id AS at")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rows were too many
    try:
        ranked = rank_within(rows, "g", ["at"], rows_per_task=10)
        assert "SortMergeJoin" not in _plan(ranked)
        assert sorted((r.g, r["at"], r["rank"]) for r in ranked.collect()) == sorted((g, 2 * i + 1 - g, i + 1) for g in (0, 1) for i in range(100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
