"""Read a directory of wide price panels in which each Parquet file has its own ticker columns."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from monthwise.errors import MissingDataError
from monthwise.operators.reshape import union_all
from monthwise.schemas import PRICE_PANELS
from monthwise.sources.filesystem import exists, escape_glob
from monthwise.sources.panel_readers import (
    CELLS,
    LISTINGS,
    MergedSchemaReader,
    PerFileReader,
    panel_cells,
)
from monthwise.sources.tables import Source, empty_table, read_table, table_path

# Merge schemas for up to this many files, which widens the schema by at most the same factor.
MERGED_FILES = 16
# Maximum size of a file that is read whole by a single task.
WHOLE_FILE_BYTES = 32 << 20


class PanelFolder:
    """A directory of price panels. Tasks discover the tickers, so no ticker list is required.

    Merging the schemas of thousands of files would give every row a column for every ticker. When
    there are many files, those up to ``whole_file_bytes`` are therefore read with their own schemas,
    and only larger files, which must be split, use a merged schema. Both produce the same rows.

    A missing path raises ``MissingDataError``. A directory with no files or tickers yields no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> None:
        self.spark, path = spark, os.fspath(path)
        if not exists(spark, path):
            raise MissingDataError(f"there are no price panels at {path}")
        files = spark.read.format("binaryFile").load(path)
        n_files = files.limit(MERGED_FILES + 1).count()
        if n_files <= MERGED_FILES:
            self._readers = [MergedSchemaReader(spark, [path])] if n_files else []
            return
        is_small = col("length") <= whole_file_bytes
        self._readers = [PerFileReader(files.filter(is_small))]
        # Collecting these paths is safe: Spark already holds the file listing on the driver.
        large_paths = [
            escape_glob(name) for (name,) in files.filter(~is_small)[["path"]].collect()
        ]
        if large_paths:
            self._readers.append(MergedSchemaReader(spark, large_paths, basePath=path))

    def cells(self, field: str = "close", ticker: str | None = None) -> DataFrame:
        """Return ``(panel_id, trade_date, ticker, price)`` for each non-null, non-NaN cell."""
        cell_dfs = (reader.cells(field, ticker) for reader in self._readers)
        return union_all([empty_table(self.spark, CELLS), *cell_dfs])

    def has_field(self, field: str, ticker: str | None = None) -> bool:
        """Return whether any file has a column for ``field``, even if it is all null."""
        return any(reader.has_field(field, ticker) for reader in self._readers)

    def listings(self) -> DataFrame:
        """Return one ``(panel_id, ticker)`` row per close column of a panel, even if it is all null.

        A missing ``panel_id`` defaults to 0.
        """
        listing_dfs = (reader.listings() for reader in self._readers)
        return (
            union_all([empty_table(self.spark, LISTINGS), *listing_dfs])
            .fillna(0)
            .distinct()
        )


def read_panel_cells(
    spark: SparkSession, source: Source, field: str = "close", ticker: str | None = None
) -> DataFrame:
    """Read ``field`` from wide panels in long format. Raise ``MissingDataError`` if none has it."""
    if not isinstance(source, str | os.PathLike):
        return panel_cells(read_table(spark, source, PRICE_PANELS), field, ticker)
    folder = PanelFolder(spark, table_path(source, PRICE_PANELS))
    if not folder.has_field(field, ticker):
        raise MissingDataError(
            f"the panels need {field}_<ticker> columns, or a {field} column and a ticker for it"
        )
    return folder.cells(field, ticker)
