"""Versioned output: each write creates a new numbered directory and keeps the previous ones.

A version is committed once Spark writes its ``_SUCCESS`` marker; readers ignore uncommitted ones.
A failed job thus leaves the previous version current, and active readers never lose their files.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrameWriter, SparkSession

from monthwise.sources.filesystem import exists, list_names

VERSION_NAME = re.compile(r"([0-9]{8})-[a-z]+[0-9]*")
COMMIT_MARKER = "_SUCCESS"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def next_version(spark: SparkSession, folder: str, kind: str) -> str:
    """Return the next unused version path, ``<folder>/<next number>-<kind>``."""
    numbers = [
        int(VERSION_NAME.fullmatch(name)[1]) for name in _version_names(spark, folder)
    ]
    return f"{folder}/{max(numbers, default=0) + 1:08d}-{kind}"


def write_version(
    spark: SparkSession, writer: DataFrameWriter, folder: str, kind: str
) -> str:
    """Write a new version under ``folder`` and return its path."""
    path = next_version(spark, folder, kind)
    writer.options(**MARK_SUCCESS).save(path)
    return path


def all_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return all version paths, including uncommitted ones, oldest first."""
    return [f"{folder}/{name}" for name in _version_names(spark, folder)]


def committed_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the committed version paths, newest first."""
    newest_first = reversed(all_versions(spark, folder))
    return (path for path in newest_first if exists(spark, f"{path}/{COMMIT_MARKER}"))


def version_name(path: str) -> str:
    """Return the ``<number>-<kind>`` part of a version path. Names sort in write order."""
    return path.rpartition("/")[2]


def _version_names(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if VERSION_NAME.fullmatch(name)]
