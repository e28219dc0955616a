"""Lossless reading and writing of monthly tables as CSV files with headers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    get,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    struct,
    when,
)

from monthwise.errors import MissingDataError
from monthwise.functions.binding import with_pushdown_barrier
from monthwise.functions.parsing import coerce
from monthwise.operators.ordering import add_row_number_by_partition
from monthwise.operators.reshape import conform_columns
from monthwise.schemas import MonthlyTable
from monthwise.scratch import staged
from monthwise.sources.csv_records import read_csv_records, has_multiline_records
from monthwise.sources.filesystem import exists
from monthwise.sources.handoff import split_cells
from monthwise.sources.tables import empty_table
from monthwise.sources.versions import all_versions, committed_versions, write_version

# RFC 4180 quoting, preserving leading and trailing whitespace.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# Exported fields may contain newlines, so part files are not splittable and must fit in one task.
ROWS_PER_FILE = 2_000_000
EXPORT = "export"
PART_FILE = r"part-([0-9]+)-.*c([0-9]+)\.csv"


@dataclass(frozen=True)
class CsvExport:
    """Summary of a ``csv_sink`` export. ``path`` is the directory containing the part files."""

    path: str
    n_rows: int
    first_date: date | None
    last_date: date | None


def csv_sink(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> CsvExport:
    """Export a monthly table to ``path`` as CSV part files with headers.

    The files are written as a new version, which atomically replaces the previous export once
    committed. With ``order_by``, rows are globally sorted across the files in file name order.
    """
    metrics = Observation()
    observed = (df.orderBy(*order_by) if order_by else df).observe(
        metrics,
        count("*").alias("n_rows"),
        F.min("period_date").alias("first_date"),
        F.max("period_date").alias("last_date"),
    )
    writer = observed.write.format("csv").options(
        **DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    )
    return CsvExport(
        write_version(df.sparkSession, writer, path, EXPORT), **metrics.get
    )


def csv_scan(
    spark: SparkSession, path: str, table: MonthlyTable, optional: bool = True
) -> DataFrame:
    """Read ``table`` from a CSV file, a directory of part files, or the latest export at ``path``.

    Columns are matched by name and unparseable values become null. Quoted fields may contain
    newlines. A missing column raises ``MissingDataError``. A missing path returns an empty
    DataFrame if ``optional``, and raises ``MissingDataError`` otherwise.
    """
    csv_path = _resolve_export_path(spark, path)
    if csv_path is None:
        if not optional:
            raise MissingDataError(f"there is no CSV at {path}")
        return empty_table(spark, table)
    # External files can be arbitrarily large, so avoid reading one in a single task. Spark can
    # split a file as long as it has no multiline records.
    is_own_export = csv_path.endswith(f"-{EXPORT}")
    if not is_own_export and has_multiline_records(spark, csv_path):
        return csv_rows(spark, csv_path, table, complete=True).select(
            table.schema.names
        )
    # An explicit CSV schema binds by position, so read the fields as strings and cast them by name.
    raw = spark.read.options(
        **DIALECT, multiLine=is_own_export, enforceSchema=False
    ).csv(csv_path)
    conformed = conform_columns(
        raw, table.schema.names, {table.measure: table.measure_alias}
    )
    return conformed.select(
        *(
            coerce(col(f.name), f.dataType.typeName()).alias(f.name)
            for f in table.schema
        )
    )


def csv_scan_in_order(spark: SparkSession, path: str, table: MonthlyTable) -> DataFrame:
    """Read a ``csv_sink`` export, adding a 1-based ``row_position`` across all part files."""
    name = col("_metadata.file_name")
    task_id, file_index = (
        regexp_extract(name, PART_FILE, group).cast("long") for group in (1, 2)
    )
    df = csv_scan(spark, path, table, optional=False).withColumns(
        {
            "_part": shiftleft(task_id, 32) + file_index,
            "_line": monotonically_increasing_id(),
        }
    )
    numbered = add_row_number_by_partition(df, "_part", ["_line"], "row_position")
    return numbered.select("row_position", *table.schema.names)


def csv_rows(
    spark: SparkSession, path: str, table: MonthlyTable, complete: bool = False
) -> DataFrame:
    """Read each data record at ``path`` with its ``file``, ``first_line`` and file ``header``.

    Columns may vary between files. Missing ``table`` columns are null, or raise
    ``MissingDataError`` if ``complete`` is set. Values are parsed as in ``csv_scan``.
    """
    csv_path = _resolve_export_path(spark, path)
    if csv_path is None:
        raise MissingDataError(f"there is no CSV at {path}")
    records = read_csv_records(spark, csv_path)
    headers = staged(spark, _headers_by_split(records))

    def find_column(name: str) -> Column:
        position = array_position("header", name).cast("int")
        if name == table.measure and table.measure_alias:
            return when(position > 0, position).otherwise(
                find_column(table.measure_alias)
            )
        return position

    if complete:
        missing = concat_ws(
            ", ", *(when(find_column(n) == 0, n) for n in table.schema.names)
        )
        invalid = (
            headers.select("file", missing.alias("names")).filter("names != ''").first()
        )
        if invalid:
            raise MissingDataError(
                f"missing columns in {invalid.file}: {invalid.names}"
            )

    df = (
        records.join(headers, ["file", "split"])
        .filter(col("first_line") > col("header_line"))
        .withColumn("cells", with_pushdown_barrier(split_cells(col("text"))))
    )
    typed_columns = (
        coerce(get("cells", find_column(f.name) - 1), f.dataType.typeName()).alias(
            f.name
        )
        for f in table.schema
    )
    return df.select("file", "first_line", "header", *typed_columns)


def _headers_by_split(records: DataFrame) -> DataFrame:
    """Return each file's header once per split, so that no file becomes a hot join key."""
    record = struct("first_line", "text")
    splits = (
        records.filter("may_lead")
        .groupBy("file", "split")
        .agg(F.min(record).alias("top"))
    )
    headers = splits.withColumn("top", F.min("top").over(Window.partitionBy("file")))
    header = split_cells(col("top.text")).alias("header")
    return headers.select(
        "file", "split", col("top.first_line").alias("header_line"), header
    )


def _resolve_export_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed export at ``path``, or ``path`` itself if it is unversioned.

    Returns ``None`` if the path is missing or none of its versions is committed.
    """
    csv_path = (
        next(committed_versions(spark, path), None)
        if all_versions(spark, path)
        else path
    )
    return csv_path if csv_path is not None and exists(spark, csv_path) else None
