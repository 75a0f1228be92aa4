"""Exact ranks within groups that may be too large for one task.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends each group to one
task.  For groups above ``rows_per_task`` rows, the group is first cut into
buckets by approximate quantiles of the leading order column; rows with equal
leading values always share a bucket, so ranking inside each (group, bucket)
and adding the number of rows in the group's earlier buckets gives the exact
rank.  Buckets hold about ``rows_per_task`` rows, so no task receives a whole
large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetile.sources.storage import checkpoint

DEFAULT_ROWS_PER_TASK = 1_000_000
MAX_SPLITS = 256
# Rows of a bucket, on average, from which the buckets' bounds are estimated; ranks are exact wherever the bounds lie.
SAMPLED_PER_BUCKET = 1_000


def rank_within(
    df: DataFrame,
    key: str,
    order: list[str],
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_splits: int = MAX_SPLITS,
) -> DataFrame:
    """``df`` plus ``rank``: 1-based position within ``key`` by ``order`` (all ascending, unique)."""
    df = checkpoint(df)
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    heavy = checkpoint(sizes.where(F.col("_n") > rows_per_task).select(
        key, F.least(F.lit(max_splits), F.ceil(F.col("_n") / F.lit(rows_per_task))).cast("int").alias("_splits")
    ))
    if heavy.isEmpty():
        # Every group fits one task: a plain window over the checkpointed rows.
        w = Window.partitionBy(key).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w).cast("long"))
    lead = order[0]
    probs = [i / max_splits for i in range(1, max_splits)]
    sampled = df.sample(min(1.0, SAMPLED_PER_BUCKET / rows_per_task), seed=0)
    cuts = sampled.join(F.broadcast(heavy), key).groupBy(key, "_splits").agg(
        F.percentile_approx(lead, probs, 10_000).alias("_all")
    )
    # Keep every (max_splits / splits)-th cut so a group gets about `splits` buckets.
    step = F.lit(max_splits) / F.col("_splits")
    kept = F.filter("_all", lambda c, i: F.floor((i + F.lit(1)) % step) == 0) if max_splits > 1 else F.col("_all")
    cuts = checkpoint(cuts.select(key, kept.alias("_cuts")))
    # Large groups and their buckets are few, so they are broadcast, and the rows are shuffled once, for their ranks.
    bucketed = df.join(F.broadcast(cuts), key, "left").withColumn(
        "_b",
        F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(
            F.size(F.filter("_cuts", lambda c: c <= F.col(lead)))
        ),
    )
    per_bucket = bucketed.where(F.col("_cuts").isNotNull()).groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_b", F.sum("_c").over(earlier).alias("_off"))
    local = bucketed.drop("_cuts").withColumn(
        "_local", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order))
    )
    ranked = local.join(F.broadcast(offsets), [key, "_b"], "left")
    rank = F.coalesce("_off", F.lit(0)) + F.col("_local")
    return ranked.withColumn("rank", rank.cast("long")).drop("_b", "_local", "_off")
