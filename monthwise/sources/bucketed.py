"""Copies of monthly tables, bucketed and sorted by series so per-series work avoids a shuffle.

A copy is a snapshot as of one commit, stored at ``<folder>/<commit>/00000001-buckets<n>``. It stays
usable after later upserts: only the upserted rows are shuffled to match the existing buckets.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from monthwise.operators.series import BUCKETED
from monthwise.schemas import MonthlyTable
from monthwise.sources.filesystem import qualified_path
from monthwise.sources.versions import (
    MARK_SUCCESS,
    all_versions,
    committed_versions,
    next_version,
    version_name,
)

KIND = "buckets"


class BucketedCopy(NamedTuple):
    """A table snapshot at ``path`` with ``n_buckets`` buckets, taken at commit ``as_of``."""

    path: str
    n_buckets: int
    as_of: str

    def lacks(self, commit: str) -> bool:
        """Return whether ``commit`` is newer than this copy."""
        return version_name(commit) > self.as_of


def write_bucketed(
    df: DataFrame, table: MonthlyTable, folder: str, commit: str, n_buckets: int
) -> None:
    """Write a bucketed copy of ``df`` as of ``commit``, with one sorted file per bucket."""
    if n_buckets < 1:
        raise ValueError("there must be at least one bucket")
    spark = df.sparkSession
    commit_dir = f"{folder}/{version_name(commit)}"
    path = qualified_path(spark, next_version(spark, commit_dir, f"{KIND}{n_buckets}"))
    writer = df.repartition(n_buckets, table.series).write.bucketBy(
        n_buckets, table.series
    )
    name = _catalog_name(table, path)
    writer.sortBy(*table.keys).saveAsTable(name, "parquet", path=path, **MARK_SUCCESS)


def find_latest_copy(spark: SparkSession, folder: str) -> BucketedCopy | None:
    """Return the latest committed copy in ``folder``, or ``None`` if there is none."""
    for commit_dir in reversed(all_versions(spark, folder)):
        if path := next(committed_versions(spark, commit_dir), None):
            return BucketedCopy(
                path, int(path.rpartition(KIND)[2]), version_name(commit_dir)
            )
    return None


def list_superseded_copies(spark: SparkSession, folder: str) -> list[str]:
    """List the directories of copies older than the one ``find_latest_copy`` returns.

    This excludes any copy that is still being written.
    """
    latest = find_latest_copy(spark, folder)
    if latest is None:
        return []
    commit_dir = f"{folder}/{latest.as_of}"
    older_dirs = [path for path in all_versions(spark, folder) if path < commit_dir]
    return older_dirs + [
        path for path in all_versions(spark, commit_dir) if path < latest.path
    ]


def read_bucketed(
    spark: SparkSession,
    table: MonthlyTable,
    copy: BucketedCopy,
    updates: DataFrame | None = None,
) -> DataFrame:
    """Read a bucketed copy and merge in ``updates``, a file scan of the later commits.

    Spark reads bucketing metadata only from its catalog. The table is registered there if missing,
    so a session with an in-memory catalog can use a copy written by an earlier session.
    """
    path = qualified_path(spark, copy.path)
    name = _catalog_name(table, path)
    if not spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({table.series}) SORTED BY ({', '.join(table.keys)}) "
            f"INTO {copy.n_buckets} BUCKETS LOCATION '{location}'"
        )
    df = _mark_bucketed(spark.table(name), table)
    return df if updates is None else _merge_updates(df, updates, table, copy.n_buckets)


def _mark_bucketed(df: DataFrame, table: MonthlyTable) -> DataFrame:
    return df.withMetadata(table.series, {BUCKETED: True})


def _merge_updates(
    df: DataFrame, updates: DataFrame, table: MonthlyTable, n_buckets: int
) -> DataFrame:
    """Merge ``updates`` into ``df``, keeping the latest row per key.

    Both sides have the same hash partitioning, which the union preserves.
    """
    # File paths sort in commit order.
    versioned_updates = updates.select(
        "*", col("_metadata.file_path").alias("_written")
    )
    combined = df.withColumn("_written", lit("")).unionByName(
        _mark_bucketed(versioned_updates.repartition(n_buckets, table.series), table)
    )
    newest_first = Window.partitionBy(*table.keys).orderBy(desc("_written"))
    ranked = combined.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter(col("_rank") == 1).select(df.columns)


def _catalog_name(table: MonthlyTable, path: str) -> str:
    """Derive a catalog table name from ``path``. Versions are immutable, so it is never stale."""
    return f"{table.name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
