"""Test data builders. All tickers, series, names and values in the tests are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.schemas import ALL_TABLES, Table

NOON = datetime(2024, 7, 1, 12)


def arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates may be given as ISO strings."""
    fields = to_arrow_schema(schema)

    def coerce(value: object, field: pa.Field) -> object:
        is_date_string = pa.types.is_date(field.type) and isinstance(value, str)
        return date.fromisoformat(value) if is_date_string else value

    records = [
        {f.name: coerce(v, f) for v, f in zip(row, fields, strict=True)} for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows, using a table's schema or a DDL string."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_source(
    spark: SparkSession, tables: Mapping[Table, Iterable[Sequence]]
) -> dict[str, DataFrame]:
    """Build a job source from the given rows. Other tables with a declared schema are empty."""
    declared_tables = (table for table in ALL_TABLES if table.schema)
    return {
        table.name: make_df(spark, table, tables.get(table, []))
        for table in declared_tables
    }


def land_file(folder: Path, table: Table, rows: Iterable[Sequence] | pa.Table) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    content = rows if isinstance(rows, pa.Table) else arrow_table(table.schema, rows)
    pq.write_table(
        content, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def body(
    *series: tuple[str | None, Iterable[Sequence]], status: str = "REQUEST_SUCCEEDED"
) -> str:
    """Build a JSON response body from ``(series id, [(year, period, value), ...])`` pairs."""
    series_payloads = [
        {
            "seriesID": name,
            "data": [dict(zip(("year", "period", "value"), item)) for item in data],
        }
        for name, data in series
    ]
    return json.dumps(
        {"status": status, "responseTime": 7, "Results": {"series": series_payloads}}
    )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted tuples, nulls first, with ISO dates and doubles rounded to six decimals."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return round(value, 6)
        return value.isoformat() if isinstance(value, date) else value

    rows = [tuple(map(normalize, row)) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[int]:
    """Temporarily corrupt the files so that any read fails, and yield the file count."""
    originals = {file: file.read_bytes() for file in files}
    for file, content in originals.items():
        file.write_bytes(b"?" * len(content))
    try:
        yield len(originals)
    finally:
        for file, content in originals.items():
            file.write_bytes(content)
