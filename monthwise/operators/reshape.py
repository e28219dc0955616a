"""DataFrame reshaping operations. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from monthwise.defaults import HEADLINE_SERIES
from monthwise.errors import MissingDataError
from monthwise.schemas import MonthlyTable

# Common schema for stacked monthly tables, excluding the leading ``table_name`` column.
STACKED_TYPES = {
    "series_key": "string",
    "period_date": "date",
    "sector_name": "string",
    "measure": "double",
    "monthly_return": "double",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_columns(
    df: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Select exactly ``columns``, falling back to an alias only when a column is missing."""
    sources = {
        name: name if name in df.columns else (aliases or {}).get(name)
        for name in columns
    }
    missing = [name for name, source in sources.items() if source not in df.columns]
    if missing:
        raise MissingDataError(f"missing columns: {', '.join(missing)}")
    return df.select(
        *(_quoted_col(source).alias(name) for name, source in sources.items())
    )


def price_columns(
    names: Sequence[str], field: str, ticker: str | None = None
) -> dict[str, str]:
    """Map each upper-cased ticker to its ``<field>_<ticker>`` column name.

    If ``ticker`` is given and a bare ``<field>`` column exists, it maps to that column. Both forms
    are matched because a directory may mix single-ticker and multi-ticker downloads.
    """
    prefix = f"{field}_".lower()
    found = {
        name[len(prefix) :].upper(): name
        for name in names
        if name.lower().startswith(prefix)
    }
    bare_names = [name for name in names if name.lower() == field.lower()]
    return (
        found | {ticker: bare_names[0]} if bare_names and ticker is not None else found
    )


def select_price_field(
    panel: DataFrame, field: str = "close", ticker: str | None = None
) -> dict[str, Column]:
    """Return the columns for one field of a wide panel, keyed by ticker.

    A multi-ticker panel names them ``<field>_<ticker>``. A single-ticker panel has a bare
    ``<field>`` column, which is keyed by ``ticker``.
    """
    names = price_columns(panel.columns, field, ticker)
    if not names:
        raise MissingDataError(
            f"the panel needs {field}_<ticker> columns, or a {field} column and a ticker for it"
        )
    columns = {symbol: _quoted_col(name) for symbol, name in names.items()}
    suffixed_name = price_columns(panel.columns, field).get(ticker)
    if suffixed_name not in (None, names.get(ticker)):
        columns[ticker] = coalesce(columns[ticker], _quoted_col(suffixed_name))
    return columns


def unpivot_panel(
    panel: DataFrame,
    id_cols: Sequence[str],
    field: str = "close",
    ticker: str | None = None,
) -> DataFrame:
    """Unpivot ``field`` into ``(*id_cols, ticker, price)`` rows, dropping null and NaN prices."""
    price_structs = [
        struct(lit(symbol).alias("ticker"), column.cast("double").alias("price"))
        for symbol, column in select_price_field(panel, field, ticker).items()
    ]
    return panel.select(*id_cols, inline(array(*price_structs))).dropna(subset="price")


def stacked_column_names(table: MonthlyTable) -> dict[str, str]:
    """Map each column of a monthly table to its name in the stacked schema."""
    renames = {table.series: "series_key", table.measure: "measure"}
    return {column: renames.get(column, column) for column in table.schema.names}


def stack(dfs_by_table: Mapping[MonthlyTable, DataFrame]) -> DataFrame:
    """Union monthly tables under a common schema so that one query plan can process them all."""

    def to_stacked_schema(table: MonthlyTable, df: DataFrame) -> DataFrame:
        columns = {name: lit(None).cast(dtype) for name, dtype in STACKED_TYPES.items()}
        columns["series_key"] = lit(HEADLINE_SERIES)
        columns |= {
            name: col(original)
            for original, name in stacked_column_names(table).items()
        }
        return df.select(
            lit(table.name).alias("table_name"),
            *(column.alias(name) for name, column in columns.items()),
        )

    return union_all(to_stacked_schema(table, df) for table, df in dfs_by_table.items())


def unstack(stacked_df: DataFrame, table: MonthlyTable) -> DataFrame:
    """Extract one table's rows from a stacked DataFrame and restore its original schema."""
    return stacked_df.filter(col("table_name") == table.name).select(
        *(
            col(name).alias(original)
            for original, name in stacked_column_names(table).items()
        )
    )


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, since tickers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")
