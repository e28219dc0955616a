"""Locate and read a job's input tables."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthwise.schemas import MONTHLY_TABLES, MonthlyTable, Table
from monthwise.sources.filesystem import exists, escape_glob
from monthwise.sources.uneven import read_with_merged_schema

# Either a directory with a ``<name>.parquet`` file or subdirectory per table, or a mapping of table
# names to DataFrames for tables stored in a catalog, database or warehouse.
Source = str | os.PathLike | Mapping[str, DataFrame]


def table_path(folder: str | os.PathLike, table: Table) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{os.fspath(folder).rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, source: Source, table: Table) -> bool:
    """Return whether the table exists in the source, even if it is empty."""
    if isinstance(source, Mapping):
        return table.name in source
    return exists(spark, table_path(source, table))


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers.

    Tables marked ``uneven`` use a merged schema, with nulls where a file lacks a column.
    """
    if isinstance(source, Mapping):
        return source[table.name]
    if table.uneven:
        return read_with_merged_schema(spark, table_path(source, table))
    reader = spark.read if table.schema is None else spark.read.schema(table.schema)
    df = reader.parquet(table_path(source, table))
    # Documents compress well, so a few partitions can hold a lot of parsing work. Repartition only
    # when the table has too few partitions to use all the cores.
    cores = spark.sparkContext.defaultParallelism
    if table.documents and df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores, *table.keys)
    return df


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's columns, which the optimizer prunes from plans."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in table.schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def read_monthly_tables(
    spark: SparkSession, source: Source
) -> dict[MonthlyTable, DataFrame]:
    """Read the monthly price, headline rate and sector employment tables."""
    return {table: read_table(spark, source, table) for table in MONTHLY_TABLES}


def stream_table(
    spark: SparkSession,
    folder: str | os.PathLike,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of a landed table that are not yet recorded in the checkpoint."""
    return stream_files(spark, table_path(folder, table), table, files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str | os.PathLike,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the schema of ``table``."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    escaped_path = escape_glob(os.fspath(path).rstrip("/"))
    return reader.parquet(re.sub(r"[^/]+\Z", r"{\g<0>}", escaped_path))
