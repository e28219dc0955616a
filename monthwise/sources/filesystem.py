"""Filesystem helpers built on the Hadoop API, so they support any path that Spark can read."""

import re

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from monthwise.errors import StoreError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, a file's own name, or ``[]`` for a missing path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the directory at ``path`` if needed, raising ``StoreError`` on failure."""
    try:
        filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
        succeeded = filesystem.mkdirs(hadoop_path)
    except (Py4JJavaError, PySparkException) as error:
        raise StoreError(f"cannot reach the folder {path}") from error
    if not succeeded:
        raise StoreError(f"cannot create the folder {path}")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI with scheme and host, so it resolves identically on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the ``qualified_uri`` without percent-encoding, as Spark's readers expect."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
