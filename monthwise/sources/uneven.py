"""Read Parquet files with differing schemas as a single table."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StructField, StructType


def read_with_merged_schema(
    spark: SparkSession, *paths: str, **options: str
) -> DataFrame:
    """Read all files with a merged schema, filling missing columns with nulls.

    Schemas are merged from the file footers on the executors. Column types often conflict across
    files, such as when missing values turn integer volumes into floats. These columns are read as
    doubles, and a file with an incompatible type raises an error only if the column is used.
    """
    try:
        return spark.read.options(**options).parquet(*paths, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    return (
        spark.read.options(**options)
        .schema(_infer_merged_schema(spark, list(paths)))
        .parquet(*paths)
    )


def _infer_merged_schema(spark: SparkSession, paths: list[str]) -> StructType:
    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            schema = pq.read_schema(uri.replace("s3a:", "s3:", 1))
            type_names = [
                from_arrow_type(field.type, True).simpleString() for field in schema
            ]
            yield pa.record_batch({"name": schema.names, "kind": type_names})

    files = spark.read.format("binaryFile").load(paths).select("_metadata.file_path")
    column_types = files.mapInArrow(read_schemas, "name string, kind string")
    # An all-null column may have been written without a concrete type.
    has_consistent_type = (F.min("kind") == F.max("kind")) & (F.min("kind") != "void")
    merged_type = when(has_consistent_type, F.min("kind")).otherwise("double")
    fields = sorted(
        column_types.groupBy(lower("name")).agg(F.min("name"), merged_type).collect()
    )
    return StructType(
        [StructField(name, DataType.fromDDL(dtype)) for _, name, dtype in fields]
    )
