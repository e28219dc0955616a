"""Readers that unpivot wide price files using either a merged schema or per-file schemas."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from monthwise.operators.reshape import price_columns, select_price_field, unpivot_panel
from monthwise.schemas import DATE, DOUBLE, LONG, STRING, Table, columns
from monthwise.sources.tables import empty_table
from monthwise.sources.uneven import read_with_merged_schema

PANEL_KEYS = columns(panel_id=LONG, trade_date=DATE)
CELLS = Table(
    "cells", columns(panel_id=LONG, trade_date=DATE, ticker=STRING, price=DOUBLE)
)
LISTINGS = Table("listings", columns(panel_id=LONG, ticker=STRING))
# Marks a column that is missing from a file. No real close price has this value.
MISSING_SENTINEL = -sys.float_info.max
CELLS_AT_ONCE = 1 << 18


def panel_cells(
    panel: DataFrame, field: str = "close", ticker: str | None = None
) -> DataFrame:
    """Unpivot a wide panel's populated cells, adding a null ``panel_id`` if the column is missing."""
    if "panel_id" not in map(str.lower, panel.columns):
        panel = panel.withColumn("panel_id", lit(None).cast(LONG))
    return unpivot_panel(panel, PANEL_KEYS.names, field, ticker)


class MergedSchemaReader:
    """Read files as one splittable table. Every row carries the columns of all the files."""

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], **options: str
    ) -> None:
        self.spark = spark
        self.paths = paths
        self.options = options
        self.rows = read_with_merged_schema(spark, *paths, **options)

    def has_field(self, field: str, ticker: str | None) -> bool:
        return bool(price_columns(self.rows.columns, field, ticker))

    def cells(self, field: str, ticker: str | None) -> DataFrame:
        if not self.has_field(field, ticker):
            return empty_table(self.spark, CELLS)
        return panel_cells(self.rows, field, ticker)

    def listings(self) -> DataFrame:
        names = price_columns(self.rows.columns, "close")
        if not names:
            return empty_table(self.spark, LISTINGS)
        # Spark applies the default when a file lacks the column, but not when a value is null.
        metadata = {"EXISTS_DEFAULT": f"{MISSING_SENTINEL!r}D"}
        close_fields = [
            StructField(name, DOUBLE, metadata=metadata) for name in names.values()
        ]
        reader = self.spark.read.options(**self.options)
        df = reader.schema(StructType([PANEL_KEYS[0], *close_fields])).parquet(
            *self.paths
        )
        tickers = (
            when(~close.eqNullSafe(MISSING_SENTINEL), ticker)
            for ticker, close in select_price_field(df).items()
        )
        panel_tickers = df.select(
            "panel_id", array(*tickers).alias("tickers")
        ).distinct()
        exploded = panel_tickers.select("panel_id", explode("tickers").alias("ticker"))
        return exploded.dropna(subset="ticker")


class PerFileReader:
    """Decode ``binaryFile`` rows on the executors. Each row carries only its own file's columns."""

    def __init__(self, files: DataFrame) -> None:
        # Keys can also come from partition directories, such as ``panel_id=7``.
        partition_keys = (key for key in PANEL_KEYS if key.name in files.columns)
        self.files = files.select(
            "content", *(col(key.name).cast(key.dataType) for key in partition_keys)
        )

    def has_field(self, field: str, ticker: str | None) -> bool:
        def detect_field(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if next(_iter_panel_files(batches, field, ticker), None):
                yield pa.record_batch({"seen": [True]})

        return not self.files.mapInArrow(detect_field, "seen boolean").isEmpty()

    def cells(self, field: str, ticker: str | None) -> DataFrame:
        def unpivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for panel_file in _iter_panel_files(batches, field, ticker):
                yield from panel_file.cells()

        return self.files.mapInArrow(unpivot, CELLS.schema)

    def listings(self) -> DataFrame:
        def extract_listings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for panel_file in _iter_panel_files(batches, "close"):
                yield from panel_file.listings()

        return self.files.mapInArrow(extract_listings, LISTINGS.schema)


class _PanelFile:
    """Read a file's columns for one price field, in batches with a bounded number of cells."""

    KEYS = to_arrow_schema(PANEL_KEYS)

    def __init__(self, file: pa.RecordBatch, field: str, ticker: str | None) -> None:
        self.file = file
        self.parquet = pq.ParquetFile(pa.BufferReader(file["content"][0].as_buffer()))
        self.names = self.parquet.schema_arrow.names
        self.prices = price_columns(self.names, field, ticker)
        self.tickers = pa.array(self.prices.keys(), pa.string())

    def cells(self) -> Iterator[pa.RecordBatch]:
        for batch in self._read([*self.KEYS.names, *self.prices.values()]):
            arrays = (
                batch[name].cast(pa.float64(), safe=False)
                for name in self.prices.values()
            )
            prices = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in arrays]
            )
            ticker_idx, row_idx = np.nonzero(~np.isnan(prices))
            keys = (self._key(batch, key).take(row_idx) for key in self.KEYS)
            output_columns = [
                *keys,
                self.tickers.take(ticker_idx),
                prices[ticker_idx, row_idx],
            ]
            yield pa.record_batch(output_columns, CELLS.schema.names)

    def listings(self) -> Iterator[pa.RecordBatch]:
        for batch in self._read(self.KEYS.names):
            panel_ids = self._key(batch, self.KEYS[0]).unique()
            panel_idx, ticker_idx = np.indices(
                (len(panel_ids), len(self.tickers))
            ).reshape(2, -1)
            output_columns = [panel_ids.take(panel_idx), self.tickers.take(ticker_idx)]
            yield pa.record_batch(output_columns, LISTINGS.schema.names)

    def _read(self, names: Sequence[str]) -> Iterator[pa.RecordBatch]:
        requested = {name.lower() for name in names}
        selected = [name for name in self.names if name.lower() in requested]
        batch_size = CELLS_AT_ONCE // len(self.prices) + 1
        return self.parquet.iter_batches(
            batch_size, columns=selected, use_threads=False
        )

    def _key(self, batch: pa.RecordBatch, key: pa.Field) -> pa.Array:
        if key.name in self.file.schema.names:
            return pa.repeat(self.file[key.name][0], len(batch))
        matches = [name for name in batch.schema.names if name.lower() == key.name]
        return (
            batch[matches[0]].cast(key.type)
            if matches
            else pa.nulls(len(batch), key.type)
        )


def _iter_panel_files(
    batches: Iterator[pa.RecordBatch], field: str, ticker: str | None = None
) -> Iterator[_PanelFile]:
    """Iterate over the files that have a column for ``field``."""
    files = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    return (
        panel
        for panel in (_PanelFile(file, field, ticker) for file in files)
        if panel.prices
    )
