"""Where tables live and where jobs keep their own intermediate files.

Tables are Parquet folders named ``<table>.parquet`` under one data folder.
Jobs that must materialise something (a checkpointed cube, a stored layout, a
streaming sink) write below the cluster's shared checkpoint folder, read from
the session's ``spark.checkpoint.dir``, so that every executor sees the files
and they survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder of its
    own; a cluster session without a shared folder is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="spacetile-")
        sc.setCheckpointDir(base)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/spacetile/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder, cutting its lineage.

    The shuffle files behind it are removed as soon as it is written, not when the driver next
    collects garbage, so a job of many steps holds the files of one step at a time.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a plan of its own: ``df`` may be used again
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_FILES, before)
