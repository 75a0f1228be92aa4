"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has kept. A stage takes ``(spark, docs,
data_dir)`` and returns the columns of ``docs``; the last returns the pieces of
the packed sequences.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.divergence import apply_rules
from spacetile.llm.near_copies import near_copies
from spacetile.llm.packing import pack_documents, read_tokenizer
from spacetile.llm.repeats import remove_repeats
from spacetile.llm.secret_scan import find_secrets, redact
from spacetile.operators.parts import with_place
from spacetile.sources.storage import checkpoint, new_work_dir, read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with changed texts and their lengths."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def for_each_row(stage: Callable) -> Callable:
    """Let a stage tell rows apart by ``doc_id`` even where ids are missing or repeated.

    Such documents get new ids for the stage, in the order of their own, missing ones last, and their own back after it.
    Without such ids, the stage runs as it is.
    """

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
            return stage(spark, docs, data_dir)
        own = _free_name(docs, "own_id")
        placed = checkpoint(with_place(docs.withColumnRenamed("doc_id", own), F.asc_nulls_last(own)))
        done = stage(spark, placed.withColumnRenamed("place", "doc_id"), data_dir)
        return done.drop("doc_id").withColumnRenamed(own, "doc_id").select(docs.columns)

    return run_stage


@for_each_row
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, those without text among them."""
    return _without(docs, apply_rules(docs).where(~F.col("kept")))


@for_each_row
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; documents without words all stay."""
    return _without(docs, near_copies(docs).where("doc_id != component_id"))


@for_each_row
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines and passages that an earlier document has; drop documents of which nothing is left, but keep those that had no text."""
    removed = _free_name(docs, "removed")
    cut = remove_repeats(docs, removed=removed).where((F.size(removed) == 0) | F.col("text").rlike(r"\S"))
    return _with_text(cut, F.col("text")).select(docs.columns)


@for_each_row
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; null and empty texts stay as they are."""
    spans = _free_name(docs, "spans")
    found = find_secrets(docs).where(F.size("spans") > 0).select("doc_id", F.col("spans").alias(spans))
    joined = docs.join(found, "doc_id", "left")
    hidden = F.when(F.col(spans).isNotNull(), redact(F.col("text"), F.col(spans))).otherwise(F.col("text"))
    return _with_text(joined, hidden).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024; a null or empty text is an end alone."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
