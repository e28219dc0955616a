"""Ingest jobs: transform a raw feed into a monthly table and export it as CSV.

The ``export_*`` functions take a feed as a DataFrame, write ``<out_dir>/<the table's file name>``
and return an ``IngestReport``. The ``ingest_*`` jobs run them on the landing tables with the
settings of a scheduled run.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from monthwise.defaults import (
    FIRST_LABOUR_YEAR,
    FIRST_TRADE_DATE,
    HEADLINE_SERIES,
    LAST_LABOUR_YEAR,
    PINNED_RUN_DATE,
)
from monthwise.operators.filters import SeriesList
from monthwise.plans.etl.batches import (
    equity_rows,
    headline_rows,
    is_headline,
    report_rejections,
    sector_rows,
    sift_responses,
)
from monthwise.schemas import (
    DAILY_PRICES,
    EQUITIES,
    HEADLINE,
    SECTOR_LABELS,
    SECTORS,
    SERIES_RESPONSES,
    MonthlyTable,
)
from monthwise.scratch import cached, new_scratch_path
from monthwise.sources.csv_folder import CsvExport, csv_scan, csv_sink
from monthwise.sources.panel_files import read_panel_cells
from monthwise.sources.prices import (
    before_run_date,
    has_valid_close,
    month_end_closes,
    panel_quotes,
    select_quotes,
)
from monthwise.sources.tables import Source, read_table

log = logging.getLogger(__name__)

# The last window operation already sorts prices by ticker and date; they need no global sort.
EXPORT_SORT_COLUMNS = {
    HEADLINE: ("period_date",),
    SECTORS: ("sector_name", "period_date", "sector_code"),
    EQUITIES: (),
}


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingest: the CSV export, rejected responses and skipped row counts."""

    export: CsvExport
    rejected_responses: DataFrame | None = None
    unpriced_rows: int = 0
    rows_not_due: int = 0


def export_headline(
    responses: DataFrame,
    out_dir: str,
    start_year: int = FIRST_LABOUR_YEAR,
    end_year: int | None = None,
    strict: bool = False,
    series_id: str = HEADLINE_SERIES,
) -> IngestReport:
    """Export the unemployment rate sorted by date. ``end_year`` defaults to the current year."""
    with cached(
        sift_responses(responses, start_year, end_year, is_headline(series_id))
    ) as parsed_df:
        rejected_df = report_rejections(parsed_df, out_dir, strict)
        return IngestReport(
            export_table_csv(headline_rows(parsed_df, series_id), HEADLINE, out_dir),
            rejected_df,
        )


def export_sectors(
    responses: DataFrame,
    labels: DataFrame,
    out_dir: str,
    start_year: int = FIRST_LABOUR_YEAR,
    end_year: int | None = None,
    strict: bool = False,
    series: SeriesList = None,
) -> IngestReport:
    """Export sector employment sorted by name and date. ``end_year`` defaults to the current year."""
    with cached(
        sift_responses(responses, start_year, end_year, ~is_headline())
    ) as parsed_df:
        rejected_df = report_rejections(parsed_df, out_dir, strict)
        sectors_df = sector_rows(parsed_df, labels, series)
        return IngestReport(export_table_csv(sectors_df, SECTORS, out_dir), rejected_df)


def export_equities(
    quotes: DataFrame,
    out_dir: str,
    start: date = FIRST_TRADE_DATE,
    run_date: date | None = None,
    tickers: SeriesList = None,
) -> IngestReport:
    """Export month-end prices and returns. ``run_date`` defaults to today."""
    selected_quotes = select_quotes(quotes, start, date.max, tickers)
    is_due = before_run_date(run_date)
    count_exprs = (
        (count_if(is_due) - count_if(is_due & has_valid_close())).alias(
            "unpriced_rows"
        ),
        count_if(~is_due).alias("rows_not_due"),
    )
    observation = Observation()
    due_quotes = selected_quotes.observe(observation, *count_exprs).filter(is_due)
    export = export_table_csv(
        equity_rows(month_end_closes(due_quotes)), EQUITIES, out_dir
    )
    # If no quote has a price, Spark prunes the empty stage along with its observed metrics.
    skipped_counts = (
        observation.get
        if export.n_rows
        else selected_quotes.agg(*count_exprs).first().asDict()
    )
    log.info("%s: quotes left out: %s", EQUITIES.name, skipped_counts)
    return IngestReport(export, **skipped_counts)


def ingest_headline(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    start_year: int = FIRST_LABOUR_YEAR,
    end_year: int | None = LAST_LABOUR_YEAR,
    strict: bool = False,
    series_id: str = HEADLINE_SERIES,
) -> DataFrame:
    """Build the monthly unemployment rate from the raw responses and export it as CSV.

    Each month takes its value from the latest successful response that has a valid one.
    """
    responses = read_table(spark, source, SERIES_RESPONSES)
    out_dir = out_dir or new_scratch_path(spark, "handoff")
    report = export_headline(
        responses, out_dir, start_year, end_year, strict, series_id
    )
    return read_export(spark, report.export, HEADLINE)


def ingest_sectors(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    start_year: int = FIRST_LABOUR_YEAR,
    end_year: int | None = LAST_LABOUR_YEAR,
    strict: bool = False,
    series: SeriesList = None,
) -> DataFrame:
    """Build labelled monthly sector employment from the raw responses and export it as CSV.

    ``series`` defaults to all series except the headline rate. Unlabelled series use their code as
    the name. Invalid responses are reported and skipped, or fail the run in ``strict`` mode.
    """
    responses = read_table(spark, source, SERIES_RESPONSES)
    labels = read_table(spark, source, SECTOR_LABELS)
    out_dir = out_dir or new_scratch_path(spark, "handoff")
    report = export_sectors(
        responses, labels, out_dir, start_year, end_year, strict, series
    )
    return read_export(spark, report.export, SECTORS)


def ingest_equities(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    start: date = FIRST_TRADE_DATE,
    run_date: date | None = PINNED_RUN_DATE,
    tickers: SeriesList = None,
) -> DataFrame:
    """Aggregate daily quotes into month-end prices and returns and export them as CSV.

    Returns are relative to the ticker's previous month with a price, so they span any gaps.
    """
    quotes = read_table(spark, source, DAILY_PRICES)
    out_dir = out_dir or new_scratch_path(spark, "handoff")
    report = export_equities(quotes, out_dir, start, run_date, tickers)
    return read_export(spark, report.export, EQUITIES)


def ingest_equities_wide(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    start: date = FIRST_TRADE_DATE,
    run_date: date | None = PINNED_RUN_DATE,
    ticker: str | None = None,
) -> DataFrame:
    """Aggregate wide-format price panels into month-end prices and returns and export them as CSV.

    Tickers are parsed from the column names. Pass ``ticker`` for a single-ticker panel, whose close
    column name does not include one.
    """
    quotes = panel_quotes(read_panel_cells(spark, source, "close", ticker))
    out_dir = out_dir or new_scratch_path(spark, "handoff")
    return read_export(
        spark, export_equities(quotes, out_dir, start, run_date).export, EQUITIES
    )


def export_table_csv(df: DataFrame, table: MonthlyTable, out_dir: str) -> CsvExport:
    """Overwrite a table's CSV export in ``out_dir`` and log its row count and date range."""
    export = csv_sink(df, f"{out_dir}/{table.file_name}", EXPORT_SORT_COLUMNS[table])
    log.info(
        "%s: %d rows from %s to %s written to %s",
        table.name,
        export.n_rows,
        export.first_date,
        export.last_date,
        export.path,
    )
    return export


def read_export(
    spark: SparkSession, export: CsvExport, table: MonthlyTable
) -> DataFrame:
    """Read a CSV export. Ingested strings are never null, so empty cells become empty strings."""
    return csv_scan(spark, export.path, table).fillna("")
