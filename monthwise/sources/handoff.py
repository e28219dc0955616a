"""Parse and validate hand-off CSV files landed in ``csv_files``, one whole file per row.

Every file has its own header, which Spark's CSV reader cannot honour across many files. Since each
file is a single column value, it is parsed and validated with array functions and no shuffle. The
output uses the stacked layout, so a single pass covers all three tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    unix_date,
    when,
)

from monthwise.defaults import HEADLINE_SERIES
from monthwise.functions.binding import with_pushdown_barrier, let
from monthwise.functions.parsing import coerce
from monthwise.operators.reshape import STACKED_TYPES, stacked_column_names
from monthwise.schemas import MONTHLY_TABLES, MonthlyTable
from monthwise.sources.csv_records import ends_in_quotes

# Matches one cell and its trailing comma. The cell is unquoted, or quoted with inner quotes doubled.
CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Matches one record and its line ending. Line breaks are allowed only in fully quoted cells, so a
# line truncated inside quotes does not consume the following lines up to the next quoted cell.
_LENIENT_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z))?+[^,\n]*+'
RECORD_PATTERN = rf"(?:{_LENIENT_CELL_PATTERN},)*+{_LENIENT_CELL_PATTERN}\n?+"
REJECTION_REASONS = ("bad_header", "bad_keys")


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unescaped).otherwise(cell)

    cells = transform(
        regexp_extract_all(concat(line, lit(",")), lit(CELL_PATTERN), 1), unquote
    )
    return when(line.contains('"'), cells).otherwise(split(line, ","))


def filter_files_for_tables(
    files: DataFrame, tables: Sequence[MonthlyTable]
) -> DataFrame:
    """Return the files whose ``file_name`` matches one of ``tables``."""
    return files.filter(col("file_name").isin([table.file_name for table in tables]))


def parse_files(
    files: DataFrame, fields: Sequence[str] = tuple(STACKED_TYPES)
) -> DataFrame:
    """Parse each file into ``(file_id, table_name, header, header_ok, lines)``.

    ``table_name`` is null if the file name matches no table. ``lines`` holds the non-blank lines
    after the header, with the requested ``fields``: stacked columns, ``line_no`` or ``line_text``.
    Empty, missing or unparseable cells become null. A record with quoted line breaks counts as one
    entry and takes the number of its first line.
    """
    first_line = regexp_replace(substring_index("file_text", "\n", 1), r"\r\z", "")
    first_record = _strip_line_ending(regexp_extract("file_text", RECORD_PATTERN, 0))
    header_text = when(ends_in_quotes(first_line), first_record).otherwise(first_line)
    header = let(
        header_text, lambda text: when(text != "", split_cells(text)).otherwise(array())
    )
    with_header = files.withColumn("header", with_pushdown_barrier(header))
    with_layout = with_header.withColumn(
        "layout", with_pushdown_barrier(_resolve_header_layout(col("header")))
    )

    def parse_line(text: Column, index: Column) -> Column:
        def extract_field(field: str, cells: Column) -> Column:
            if field not in STACKED_TYPES:
                return {"line_no": (index + 1).cast("long"), "line_text": text}[field]
            value = coerce(get(cells, col("layout")[field]), STACKED_TYPES[field])
            return (
                coalesce("layout.only_series", value)
                if field == "series_key"
                else value
            )

        def build_row(cells: Column) -> Column:
            return struct(
                *(extract_field(field, cells).alias(field) for field in fields)
            )

        return when((index > 0) & (text != ""), let(split_cells(text), build_row))

    content = when(isnotnull("layout"), col("file_text")).otherwise("")
    records = _records_by_start_line(content)
    return with_layout.select(
        "file_id",
        "layout.table_name",
        "header",
        "layout.header_ok",
        with_pushdown_barrier(array_compact(transform(records, parse_line))).alias(
            "lines"
        ),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return ``(file_id, table_name, outcome, rows_read, rows_dropped, rows)`` for each file.

    Lines with a null measure are dropped. Each file is then accepted or rejected as a whole:
    ``outcome`` is ``skipped`` (no matching table), ``bad_header``, ``bad_keys`` (a null or duplicate
    key), ``no_rows`` or ``loaded``. ``rows`` is populated only for loaded files.
    """
    rows_with_measure = F.filter("lines", lambda line: line["measure"].isNotNull())
    parsed = parse_files(files).withColumn(
        "rows", with_pushdown_barrier(rows_with_measure)
    )

    # Use string keys: Spark deduplicates strings by hashing but compares structs pairwise.
    keys = transform(
        "rows",
        lambda row: concat(unix_date(row["period_date"]), lit(" "), row["series_key"]),
    )
    outcome = (
        when(isnull("table_name"), "skipped")
        .when(~col("header_ok"), "bad_header")
        .when(size(array_distinct(array_compact(keys))) < size("rows"), "bad_keys")
        .when(size("rows") == 0, "no_rows")
        .otherwise("loaded")
    )

    def zero_if_bad_header(count: Column) -> Column:
        return when(col("header_ok"), count).otherwise(0).cast("long")

    return parsed.withColumn("outcome", with_pushdown_barrier(outcome)).select(
        "file_id",
        "table_name",
        "outcome",
        zero_if_bad_header(size("lines")).alias("rows_read"),
        zero_if_bad_header(size("lines") - size("rows")).alias("rows_dropped"),
        when(col("outcome") == "loaded", col("rows")).alias("rows"),
    )


def _records_by_start_line(content: Column) -> Column:
    """Return one element per line: the record that starts there, or an empty string if none does."""

    def pad_to_line_count(record: Column) -> Column:
        n_breaks = regexp_count(record, lit("\n"))
        return array_prepend(array_repeat(lit(""), n_breaks), record)

    records = transform(
        regexp_extract_all(content, lit(RECORD_PATTERN), 0), _strip_line_ending
    )
    padded = flatten(transform(records, pad_to_line_count))
    lines = split(replace(content, lit("\r\n"), lit("\n")), "\n")
    return let(
        lines, lambda arr: when(exists(arr, ends_in_quotes), padded).otherwise(arr)
    )


def _strip_line_ending(record: Column) -> Column:
    return regexp_replace(record, r"\r?\n\z", "")


def _resolve_header_layout(header: Column) -> Column:
    """Resolve the target table by file name, and each field's column index (-1 if missing)."""

    def index_of(name: str | None) -> Column:
        return (
            lit(-1) if name is None else (array_position(header, name) - 1).cast("int")
        )

    def build_layout(table: MonthlyTable) -> Column:
        indexes = {
            field: index_of(column)
            for column, field in stacked_column_names(table).items()
        }
        indexes["measure"] = when(
            indexes["measure"] >= 0, indexes["measure"]
        ).otherwise(index_of(table.measure_alias))
        layout = struct(
            lit(table.name).alias("table_name"),
            (least(*indexes.values()) >= 0).alias("header_ok"),
            lit(None if table.series else HEADLINE_SERIES)
            .cast("string")
            .alias("only_series"),
            *(
                indexes.get(field, index_of(None)).alias(field)
                for field in STACKED_TYPES
            ),
        )
        return when(col("file_name") == table.file_name, layout)

    return coalesce(*map(build_layout, MONTHLY_TABLES))
