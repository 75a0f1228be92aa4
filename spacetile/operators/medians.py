"""Exact medians of groups of any size.

Equal values are counted before anything is sorted, in every task and then for
each group and value, so a group that holds a large share of all rows is spread
over the tasks. Only the distinct values of a group meet in one place, where a
running count finds the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``<keys>, n, median``: number and median of the values of each group, null keys being a group of their own.

    For an even number of values the median is the mean of the two in the middle. Null values count in neither.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("times"))
    group = Window.partitionBy(*keys)
    passed = counts.withColumn("upto", F.sum("times").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    passed = passed.withColumn("n", F.sum("times").over(group))
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")  # places of the two middle values
    holds = lambda place: F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("times") < place), F.col(value)))
    return passed.groupBy(*keys).agg(F.max("n").alias("n"), ((holds(low) + holds(high)) / 2).alias("median"))
