import csv
import io
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error

from monthwise.errors import MissingDataError
from monthwise.schemas import EQUITIES, HEADLINE, SECTORS
from monthwise.scratch import checkpoint_to_scratch, new_scratch_path
from monthwise.sources import csv_folder
from monthwise.sources.csv_folder import csv_scan, csv_scan_in_order, csv_sink
from monthwise.sources.handoff import split_cells
from tests.builders import body, make_df, sorted_tuples

CELLS = st.lists(st.text(alphabet='a," é\\', max_size=5), min_size=2, max_size=5)
QUOTING = st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(CELLS, min_size=30, max_size=30), QUOTING)
def test_split_cells_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = make_df(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert [
        row[0] for row in lines_df.select(split_cells(col("line"))).collect()
    ] == records


def test_csv_scan_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "rates.csv"
    # Synthetic data with a deliberately invalid number and date.
    lines = [
        "remark,value,period_date",
        '"a,b",4.5,2020-01-01',
        "",
        "c,4.1d,2020-02-30",
    ]
    path.write_text("\r\n".join(lines))
    assert sorted_tuples(csv_scan(spark, str(path), HEADLINE)) == [
        (None, None),
        ("2020-01-01", 4.5),
    ]
    with pytest.raises(MissingDataError, match="ticker"):
        csv_scan(spark, str(path), EQUITIES)


def test_missing_csv_reads_as_empty_unless_required(spark, tmp_path):
    assert csv_scan(spark, str(tmp_path / "none.csv"), HEADLINE).collect() == []
    with pytest.raises(MissingDataError):
        csv_scan(spark, str(tmp_path / "none.csv"), HEADLINE, optional=False)


def test_sorted_export_spans_part_files_and_overwrites_previous_export(
    spark, tmp_path, unmerged_partitions, monkeypatch
):
    monkeypatch.setattr(csv_folder, "ROWS_PER_FILE", 3)
    path = tmp_path / "export"
    csv_sink(make_df(spark, SECTORS, [("1999-01-01", "OLD", "Old", 1.0)]), str(path))
    rows = [
        (date(2020, 1, 1 + n % 9), f"C{n:02d}", "Name", float(n)) for n in range(40)
    ]
    export = csv_sink(make_df(spark, SECTORS, rows[::-1]), str(path), ["sector_code"])

    assert (export.n_rows, export.first_date.day, export.last_date.day) == (40, 1, 9)
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(export.path).glob("part-*"))
    ]
    assert len(parts) > 8
    assert {part[0] for part in parts} == {",".join(SECTORS.schema.names)}
    assert [line.split(",")[1] for part in parts for line in part[1:]] == [
        row[1] for row in rows
    ]
    numbered_rows = sorted_tuples(
        csv_scan_in_order(spark, str(path), SECTORS), "row_position", "sector_code"
    )
    assert numbered_rows == [(n + 1, row[1]) for n, row in enumerate(rows)]


def test_failed_export_preserves_previous_export_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    rates_df = make_df(spark, HEADLINE, [("2020-01-01", 4.5)])
    csv_sink(rates_df, str(tmp_path))
    failing_df = rates_df.repartition(2).withColumn(
        "unemployment_rate", raise_error("stopped") + 1.0
    )
    with pytest.raises(Exception, match="stopped"):
        csv_sink(failing_df, str(tmp_path))
    assert sorted_tuples(csv_scan(spark, str(tmp_path), HEADLINE)) == [
        ("2020-01-01", 4.5)
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    run_dir = f"{checkpoint_dir}/run-{spark.sparkContext.applicationId}/"
    assert new_scratch_path(spark, "trial").startswith(run_dir)
    assert checkpoint_to_scratch(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
