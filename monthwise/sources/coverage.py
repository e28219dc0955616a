"""Look up a source's series and date ranges, using metadata instead of a scan where possible."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthwise.operators.reshape import union_all
from monthwise.operators.series import series_date_ranges
from monthwise.schemas import EQUITIES, MonthlyTable
from monthwise.session import clone_session
from monthwise.sources.tables import Source, read_table, table_path
from monthwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    # AQE has no benefit with one row per file, and disabling it lets all tables share one job.
    "spark.sql.adaptive.enabled": "false",
}


def stored_tickers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every ``ticker`` with a stored price, possibly with duplicates.

    For a warehouse, this reads only ``Warehouse.directory`` instead of scanning the table.
    """
    if isinstance(source, Warehouse):
        return source.directory(EQUITIES).select("ticker")
    return read_table(spark, source, EQUITIES).select("ticker")


def date_ranges(
    spark: SparkSession, source: Source, tables: Iterable[MonthlyTable]
) -> dict[str, tuple[date, date]]:
    """Return the min and max ``period_date`` of each non-empty table, keyed by table name.

    Uses footer statistics for Parquet. Other tables and files without statistics are scanned.
    """
    ranges, to_scan = [], list(tables)
    paths_by_table = {
        table: paths for table in to_scan if (paths := _parquet_paths(source, table))
    }
    if paths_by_table:
        try:
            ranges += read_footer_date_ranges(spark, paths_by_table).collect()
            to_scan = [table for table in to_scan if table not in paths_by_table]
        except (Py4JJavaError, PySparkException):
            log.warning("the footers give no range of dates, so the tables are scanned")
    if to_scan:
        ranges += _scan_date_ranges(
            {table: read_table(spark, source, table) for table in to_scan}
        ).collect()
    return {name: (first, last) for first, last, name in ranges if first is not None}


def read_footer_date_ranges(
    spark: SparkSession, paths_by_table: Mapping[MonthlyTable, list[str]]
) -> DataFrame:
    """Read ``(first_date, last_date, table_name)`` from Parquet footers, skipping data pages."""
    session = clone_session(spark, FOOTER_SETTINGS)
    return _scan_date_ranges(
        {
            table: session.read.schema(table.schema).parquet(*paths)
            for table, paths in paths_by_table.items()
        }
    )


def _scan_date_ranges(tables: Mapping[MonthlyTable, DataFrame]) -> DataFrame:
    return union_all(
        series_date_ranges(df, []).withColumn("table_name", lit(table.name))
        for table, df in tables.items()
    )


def _parquet_paths(source: Source, table: MonthlyTable) -> list[str]:
    if isinstance(source, Warehouse):
        return source.parquet_paths(table)
    return [] if isinstance(source, Mapping) else [table_path(source, table)]
