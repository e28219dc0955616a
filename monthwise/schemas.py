"""Schemas for the raw feeds, the three monthly tables and the lookup tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for ``<name>=<number>`` directories.

    Rows are partitioned by the year of a date ``column``, or hashed into ``shards`` partitions.
    """

    name: str
    column: str
    shards: int | None = None


BY_YEAR = Partitioning("year", "period_date")


@dataclass(frozen=True)
class Table:
    """A table definition. If ``schema`` is ``None``, it is inferred from the files.

    ``documents`` means each row holds an entire unparsed response or file. ``uneven`` means the
    schema varies between files. ``partitioning`` sets the warehouse layout and must be derived
    from the key columns.
    """

    name: str
    schema: StructType | None
    keys: tuple[str, ...] = ()
    documents: bool = False
    uneven: bool = False
    partitioning: Partitioning | None = None


@dataclass(frozen=True, kw_only=True)
class MonthlyTable(Table):
    """A long-format table of monthly series, with one row per series and ``period_date``.

    The date is part of the key, so a series has at most one row per calendar day. This bound makes
    windows partitioned by series safe at any table size.
    """

    series: str | None
    measure: str
    file_name: str
    measure_alias: str | None = None


DAILY_PRICES = Table(
    "daily_prices",
    columns(
        download_id=LONG,
        fetched_at=TIMESTAMP_NTZ,
        trade_date=DATE,
        ticker=STRING,
        open_price=DOUBLE,
        close_price=DOUBLE,
        volume=LONG,
    ),
)
PRICE_PANELS = Table("price_panels", None, uneven=True)
SERIES_RESPONSES = Table(
    "series_responses",
    columns(response_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING),
    ("response_id",),
    documents=True,
)
SERIES_ARCHIVE = replace(SERIES_RESPONSES, name="series_archive")
CSV_FILES = Table(
    "csv_files",
    columns(file_id=LONG, file_name=STRING, written_at=TIMESTAMP_NTZ, file_text=STRING),
    ("file_id",),
    documents=True,
)

EQUITIES = MonthlyTable(
    "equities_monthly",
    columns(period_date=DATE, ticker=STRING, adj_close=DOUBLE, monthly_return=DOUBLE),
    ("ticker", "period_date"),
    partitioning=BY_YEAR,
    series="ticker",
    measure="adj_close",
    file_name="equities_monthly.csv",
)
HEADLINE = MonthlyTable(
    "unemployment_headline",
    columns(period_date=DATE, unemployment_rate=DOUBLE),
    ("period_date",),
    series=None,
    measure="unemployment_rate",
    file_name="bls_unemployment.csv",
    measure_alias="value",
)
SECTORS = MonthlyTable(
    "employment_sector",
    columns(
        period_date=DATE,
        sector_code=STRING,
        sector_name=STRING,
        employment_thousands=DOUBLE,
    ),
    ("sector_code", "period_date"),
    partitioning=BY_YEAR,
    series="sector_code",
    measure="employment_thousands",
    file_name="bls_ces_supersectors.csv",
)
MONTHLY_TABLES = (EQUITIES, HEADLINE, SECTORS)

SECTOR_LABELS = Table(
    "sector_labels", columns(sector_code=STRING, sector_name=STRING), ("sector_code",)
)
ETF_UNIVERSE = Table(
    "etf_universe", columns(ticker=STRING, list_position=LONG), ("ticker",)
)
ETF_SECTORS = Table(
    "etf_sectors", columns(ticker=STRING, sector_name=STRING), ("ticker",)
)
SELECTIONS = Table(
    "dashboard_selections",
    columns(selection_id=LONG, ticker=STRING, start_date=DATE, end_date=DATE),
    ("selection_id",),
)

ALL_TABLES = (
    DAILY_PRICES,
    PRICE_PANELS,
    SERIES_RESPONSES,
    SERIES_ARCHIVE,
    CSV_FILES,
    *MONTHLY_TABLES,
    SECTOR_LABELS,
    ETF_UNIVERSE,
    ETF_SECTORS,
    SELECTIONS,
)
