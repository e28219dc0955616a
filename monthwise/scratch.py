"""Checkpointing, staging and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from monthwise.errors import StoreError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back on a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise StoreError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="monthwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for output that has no caller-specified location.

    All paths of a Spark application are under ``run-<application id>``, so they can be expired
    together.
    """
    run_dir = f"run-{spark.sparkContext.applicationId}"
    return f"{get_scratch_dir(spark)}/{run_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory, truncating the lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and read them back with ``spark``.

    Unlike a checkpoint, the result has size statistics and supports column pruning.
    """
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    Set ``eager`` when the first actions run concurrently, or each would compute the rows itself.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
