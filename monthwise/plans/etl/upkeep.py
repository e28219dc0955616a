"""Warehouse maintenance, to be scheduled between loads."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthwise.schemas import EQUITIES, MONTHLY_TABLES, MonthlyTable
from monthwise.session import run_concurrently
from monthwise.sources.tables import Source
from monthwise.sources.warehouse import MAX_LAG, Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "table_name string, partitions_compacted long, superseded_folders array<string>"
)


def maintain_warehouse(
    spark: SparkSession,
    source: Source,
    *,
    price_buckets: int | None = None,
    max_lag: float = MAX_LAG,
) -> DataFrame:
    """Compact the year partitions changed by upserts, and list the folders that can be expired.

    Compaction removes the need to merge on read. If ``price_buckets`` is set, the bucketed price
    table is created, or rebuilt if later commits exceed ``max_lag`` times its row count. Nothing is
    deleted: expire the ``superseded_folders`` once all jobs started before this one have finished.
    Concurrent writers are not supported. The job is idempotent, so a rerun writes nothing. If the
    source is not a warehouse, it logs a warning and returns an empty report.
    """
    if not isinstance(source, Warehouse):
        log.warning("the source is not a warehouse, so there is nothing to maintain")
        return spark.createDataFrame([], REPORT_SCHEMA)

    def maintain_table(table: MonthlyTable) -> tuple[str, int, list[str]]:
        n_compacted = source.compact(table)
        if price_buckets and table is EQUITIES:
            source.bucket(table, price_buckets, max_lag)
        return table.name, n_compacted, source.superseded_folders(table)

    results = run_concurrently(
        spark, {table.name: partial(maintain_table, table) for table in MONTHLY_TABLES}
    )
    return spark.createDataFrame(list(results.values()), REPORT_SCHEMA)
