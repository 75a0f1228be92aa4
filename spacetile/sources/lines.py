"""Raw text files as numbered lines.

Trip files arrive as CSV text.  Reading them as ``file_name, line_no, line``
keeps every physical line, including headers and junk, for the line parser.
Files are split into blocks by the text reader as usual; line numbers are
rebuilt from the per-block line counts, so no file has to be read by a single
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the text files at ``path``: ``file_name, line_no, line``.

    Lines are split on newline only, so a carriage return before it stays in
    the line.  Within a block the reader yields lines in file order, which
    ``monotonically_increasing_id`` preserves; a line belongs to the block in
    which it starts.  Block line counts, summed in block order per file, give
    each block's first line number.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("pos")
    local = raw.withColumn("i", F.row_number().over(in_block))
    sizes = local.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return local.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("offset") + F.col("i")).cast("long").alias("line_no"), "line"
    )


def load_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Lines from a Parquet table of lines or from a folder of text files.

    Numbering text files shuffles every line; without ``numbered``, their ``line_no`` is null instead.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    if numbered:
        return read_text_lines(spark, path)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )
