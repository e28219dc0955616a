"""Data quality checks and profiling for hand-off CSV files before they are loaded.

Each file is a single row and lines are only compared within a file, so the comparisons need no
shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from monthwise.defaults import BENCHMARK_SYMBOLS
from monthwise.functions.binding import let
from monthwise.schemas import CSV_FILES, EQUITIES, MONTHLY_TABLES
from monthwise.scratch import cached, new_scratch_path
from monthwise.sources.handoff import filter_files_for_tables, parse_files
from monthwise.sources.reports import write_report
from monthwise.sources.tables import Source, read_table

SAMPLE_LINES = 8


def csv_faulty_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines with a missing measure or an invalid key, with their location and the reason.

    On load, a ``no_measure`` line is only dropped, while a ``null_key`` or ``repeated_key`` causes
    the whole file to be rejected. ``line_no`` matches the line number shown in an editor.
    """
    files_df = filter_files_for_tables(
        read_table(spark, source, CSV_FILES), MONTHLY_TABLES
    )
    parsed_df = parse_files(
        files_df, ["line_no", "line_text", "series_key", "period_date", "measure"]
    )

    def build_dedup_key(line: Column) -> Column:
        return struct(line["measure"].isNull(), line["series_key"], line["period_date"])

    line = col("line")
    reason = (
        when(line["measure"].isNull(), "no_measure")
        .when(line["series_key"].isNull() | line["period_date"].isNull(), "null_key")
        .when(isnotnull("previous"), "repeated_key")
    )
    return (
        parsed_df.select(
            "file_id", inline(_with_previous(col("lines"), build_dedup_key))
        )
        .select("file_id", "line.line_no", reason.alias("reason"), "line.line_text")
        .filter(isnotnull("reason"))
    )


def order_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether dates are non-decreasing for each price file and ticker.

    Lines are checked in their original file order, since sorting by date would hide violations.
    """
    parsed_df = _parse_price_files(
        spark, source, "line_no", "series_key", "period_date"
    )
    line_pairs_df = parsed_df.select(
        "file_id", explode(_consecutive_dated_lines(col("lines"))).alias("step")
    )
    return (
        line_pairs_df.groupBy("file_id", col("step.line.series_key").alias("ticker"))
        .agg(
            count("*").alias("n_dates"),
            count_if(_is_out_of_order(col("step"))).alias("n_descents"),
        )
        .withColumn("in_order", col("n_descents") == 0)
    )


def profile_equity_files(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Profile each price file: shape, tickers, date range, duplicate keys, null returns and order.

    Writes the result to ``out_dir`` as ``file_profiles``, along with two more per-file reports:
    ``file_tickers`` has each ticker's date coverage and null return count, and ``benchmark_lines``
    has the benchmark's first ``SAMPLE_LINES`` lines.
    """
    out_dir = out_dir or new_scratch_path(spark, "profile")
    fields = ("line_no", "series_key", "period_date", "measure", "monthly_return")
    with cached(_parse_price_files(spark, source, *fields)) as parsed_df:
        write_report(_ticker_profiles(parsed_df), out_dir, "file_tickers")
        write_report(_benchmark_lines(parsed_df), out_dir, "benchmark_lines")
        return write_report(_file_profiles(parsed_df), out_dir, "file_profiles")


def _parse_price_files(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    return parse_files(
        filter_files_for_tables(read_table(spark, source, CSV_FILES), [EQUITIES]),
        fields,
    )


def _file_profiles(parsed_df: DataFrame) -> DataFrame:
    def count_elements(array_col: Column | str) -> Column:
        return size(array_col).cast("long")

    def format_key(line: Column) -> Column:
        return concat_ws(
            "", line["period_date"].cast("string"), lit(" "), line["series_key"]
        )

    return parsed_df.select(
        "file_id",
        count_elements("lines").alias("n_rows"),
        size("header").alias("n_columns"),
        array_join("header", ",").alias("column_names"),
        count_elements(array_compact(array_distinct("lines.series_key"))).alias(
            "n_tickers"
        ),
        array_min("lines.period_date").alias("first_date"),
        array_max("lines.period_date").alias("last_date"),
        (
            count_elements("lines")
            - count_elements(array_distinct(transform("lines", format_key)))
        ).alias("duplicate_rows"),
        (
            count_elements("lines")
            - count_elements(array_compact("lines.monthly_return"))
        ).alias("null_returns"),
        (~exists(_consecutive_dated_lines(col("lines")), _is_out_of_order)).alias(
            "dates_sorted"
        ),
    )


def _ticker_profiles(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.select("file_id", inline("lines"))
        .filter(isnotnull("series_key"))
        .groupBy("file_id", col("series_key").alias("ticker"))
        .agg(
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
            count("period_date").alias("n_dates"),
            count_if(isnull("monthly_return")).alias("null_returns"),
        )
    )


def _benchmark_lines(parsed_df: DataFrame) -> DataFrame:
    benchmark_lines = F.filter(
        "lines", lambda line: line["series_key"] == BENCHMARK_SYMBOLS[0]
    )
    sample_df = parsed_df.select(
        "file_id", inline(F.slice(benchmark_lines, 1, SAMPLE_LINES))
    )
    return sample_df.withColumnsRenamed(
        {"series_key": "ticker", "measure": "adj_close"}
    )


def _consecutive_dated_lines(lines: Column) -> Column:
    """Drop lines with a null ticker or date, then pair each line with its ticker's previous one."""
    dated_lines = F.filter(
        lines,
        lambda line: line["series_key"].isNotNull() & line["period_date"].isNotNull(),
    )
    return _with_previous(dated_lines, lambda line: line["series_key"])


def _is_out_of_order(step: Column) -> Column:
    is_before_previous = step["line"]["period_date"] < step["previous"]["period_date"]
    return coalesce(is_before_previous, lit(False))


def _with_previous(lines: Column, key_func: Callable[[Column], Column]) -> Column:
    """Pair each ``line`` with the ``previous`` line that has the same key, or null if none exists.

    The lines must have ``line_no`` as their first field, so that equal keys sort in file order.
    """

    def build_pairs(sorted_entries: Column) -> Column:
        def pair_with_previous(entry: Column, index: Column) -> Column:
            previous_entry = get(sorted_entries, index - 1)
            previous_line = when(
                previous_entry["key"] == entry["key"], previous_entry["line"]
            )
            return struct(entry["line"].alias("line"), previous_line.alias("previous"))

        return transform(sorted_entries, pair_with_previous)

    keyed_lines = transform(
        lines, lambda line: struct(key_func(line).alias("key"), line.alias("line"))
    )
    return let(sort_array(keyed_lines), build_pairs)
