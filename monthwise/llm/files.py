"""Direct file I/O from Spark tasks, in a folder shared by all executors.

Each task attempt writes uniquely named files and lists them in a manifest that Spark commits.
Orphan files from failed or duplicate attempts are not in the manifest, so they are never read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from monthwise.errors import StoreError
from monthwise.sources.filesystem import ensure_folder, exists, qualified_uri


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its URI for use in tasks. Fail if it already has a manifest."""
    if exists(spark, _manifest_path(folder)):
        raise StoreError(f"{folder} already holds an output; choose a new folder")
    ensure_folder(spark, folder)
    return qualified_uri(spark, folder).rstrip("/")


def unique_attempt_uri(folder_uri: str) -> str:
    """Generate a new file URI in the folder that is unique across all task attempts."""
    return f"{folder_uri}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"


def commit_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks behind ``files_df`` and commit a manifest of the successful attempts."""
    files_df.write.parquet(_manifest_path(folder))
    return files_df.sparkSession.read.schema(files_df.schema).parquet(
        _manifest_path(folder)
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of files committed to ``folder``."""
    return spark.read.parquet(_manifest_path(folder))


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open a new file for uncompressed writing, regardless of its extension."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
