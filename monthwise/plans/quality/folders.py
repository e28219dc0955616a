"""Profile price CSV files on disk as a single dataset."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lead,
    sort_array,
    struct,
    when,
)

from monthwise.defaults import BENCHMARK_SYMBOLS
from monthwise.operators.series import series_window
from monthwise.plans.quality.files import SAMPLE_LINES
from monthwise.schemas import EQUITIES
from monthwise.scratch import new_scratch_path, staged
from monthwise.sources.csv_folder import csv_rows
from monthwise.sources.reports import write_report


def profile_csv_folder(
    spark: SparkSession, source: str | os.PathLike, *, out_dir: str | None = None
) -> DataFrame:
    """Profile price CSV data per ticker: dates, duplicates, null returns and sort order.

    ``source`` is the path to a file, folder or export. Lines are treated as one sequence, ordered
    by file name and line number, and null tickers are grouped into one row. Two reports are written
    to ``out_dir``: ``shape`` has the line count and column names, and ``benchmark_lines`` has the
    first eight benchmark lines.
    """
    out_dir = out_dir or new_scratch_path(spark, "profile")
    rows = csv_rows(spark, os.fspath(source), EQUITIES)
    lines = staged(spark, rows.withColumn("place", struct("file", "first_line")))
    column_names = array_distinct(flatten(sort_array(collect_set("header"))))
    shape = lines.agg(count("*").alias("n_rows"), column_names.alias("column_names"))
    write_report(shape, out_dir, "shape")
    benchmark = lines.filter(col("ticker") == BENCHMARK_SYMBOLS[0]).drop("header")
    write_report(
        benchmark.orderBy("place").limit(SAMPLE_LINES), out_dir, "benchmark_lines"
    )
    return _ticker_profiles(lines)


def _ticker_profiles(lines: DataFrame) -> DataFrame:
    """Profile each ticker, pre-aggregating by date because lines per ticker are unbounded."""
    date_stats = lines.groupBy("ticker", "period_date").agg(
        count("*").alias("n"),
        count_if(isnull("monthly_return")).alias("null_returns"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    # Lines are sorted by date if and only if each date's last line precedes the next date's first.
    next_position = lead("first_place").over(series_window(["ticker"], "period_date"))
    has_date = isnotnull("period_date")
    profiles = (
        date_stats.withColumn(
            "overtaken", has_date & (col("last_place") > next_position)
        )
        .groupBy("ticker")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(has_date, col("n")).otherwise(0)).alias("n_dates"),
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
            F.sum(col("n") - 1).alias("duplicate_rows"),
            F.sum("null_returns").alias("null_returns"),
            (count_if("overtaken") == 0).alias("dates_sorted"),
        )
    )
    file_counts = lines.groupBy(col("ticker").alias("of")).agg(
        count_distinct("file").alias("n_files")
    )
    joined = profiles.join(file_counts, col("ticker").eqNullSafe(col("of")))
    return joined.select("ticker", "n_files", *profiles.columns[1:])
