"""Compare multiline CSV parsing across input splits with Python's csv reader."""

import csv
import io
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, inline, substring_index

from monthwise.errors import MalformedFileError, MissingDataError
from monthwise.schemas import CSV_FILES, EQUITIES, HEADLINE, SECTORS
from monthwise.session import clone_session
from monthwise.sources.csv_folder import csv_rows, csv_scan
from monthwise.sources.csv_records import LATER, read_csv_records
from monthwise.sources.handoff import parse_files, split_cells
from tests.builders import NOON, make_df, sorted_tuples, unreadable
from tests.compare import get_physical_plan


def session_with_split_size(spark, n_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.files.maxPartitionNum": 4,
    }
    return clone_session(spark, {name: str(value) for name, value in settings.items()})


def plain_records(text):
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    first_line = 1
    for cells in reader:
        records += [(first_line, cells)] if cells else []
        first_line = reader.line_num + 1
    return records


def make_edge_case_csv(seed):
    """Generate synthetic CSV with stray quotes, blank lines and a cell spanning many splits."""
    rng, buffer = random.Random(seed), io.StringIO()
    for row_index in range(40):
        cells = [
            "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "a "], k=n))
            for n in (4, 0, 7)
        ]
        cells[1] = "long\n\n" * 60 if row_index == 20 else cells[1]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        eol = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=eol).writerow(cells)
        buffer.write(
            rng.choice(["", "", eol, f'5" disk,x{eol}', f'a"b,"c\nd",e"{eol}'])
        )
    return buffer.getvalue() + '"last\nline",has no end'


@pytest.mark.parametrize("split_bytes", [13, 100, 1 << 20])
def test_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    texts = {f"{seed}.csv": make_edge_case_csv(seed) for seed in range(3)}
    for name, text in (texts | {"empty.csv": ""}).items():
        (tmp_path / name).write_bytes(text.encode())
    records = read_csv_records(
        session_with_split_size(spark, split_bytes), str(tmp_path)
    )
    name = substring_index("file", "/", -1)
    result = records.select(name, "first_line", split_cells(records.text))
    expected = [
        (name, *record)
        for name, text in texts.items()
        for record in plain_records(text)
    ]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("split_bytes", [11, 90, 1 << 20])
def test_edge_case_headers_and_rows_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    header = ",".join(SECTORS.schema.names)
    # Synthetic files with duplicate rows, empty cells, and blank lines before and after a header.
    texts = {
        "breaks.csv": f"{header}\n" + '2020-01-01,K,"Mining\n",1\n' * 12,
        "unquoted.csv": f"{header}\r\n" + ",,,\r\n\r\n2020-01-01,K,Mining,1\r\n" * 6,
        "late.csv": "\r\n\n" * 50
        + f'{header},"a\nnote"\n\n2020-01-01,,"",1,x\n'
        + "\n" * 100,
        "header.csv": header,
        "blank.csv": "\n" * 30,
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    session = clone_session(
        session_with_split_size(spark, split_bytes),
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"},
    )
    df = csv_rows(session, str(tmp_path), SECTORS, complete=True)
    name = substring_index("file", "/", -1)
    assert sorted_tuples(df, name, "first_line", "sector_code", "sector_name") == [
        (name, first_line, cells[1] or None, cells[2] or None)
        for name, text in sorted(texts.items())
        for first_line, cells in plain_records(text)[1:]
    ]


def write_notes(path, n_records):
    return path.write_text(
        "period_date,value,note\n" + '2020-01-01,4,"two\nlines"\n' * n_records
    )


def test_only_multi_split_files_are_read_twice(spark, tmp_path):
    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    large_bytes = write_notes(tmp_path / "large.csv", 12_000)
    small_bytes = sum(write_notes(tmp_path / f"{n}.csv", 9_000) for n in range(10))
    session = session_with_split_size(spark, 250_000)
    session.read.text(str(tmp_path))
    bytes_before = get_bytes_read()
    records = read_csv_records(session, str(tmp_path))
    assert get_bytes_read() - bytes_before < 2 * large_bytes + 1.5 * small_bytes
    assert records.count() == 12_001 + 10 * 9_001


def test_finds_first_record_per_split_without_full_scan(spark, tmp_path):
    write_notes(tmp_path / "long.csv", 500)
    records = read_csv_records(session_with_split_size(spark, 3000), str(tmp_path))
    first_records = set(sorted_tuples(records.groupBy("split").min("first_line")))
    files = (Path(urlparse(uri).path) for uri in records.inputFiles())
    with unreadable(
        file for file in files if file.parent.name == f"kind={LATER}"
    ) as n_files:
        candidates = set(
            sorted_tuples(records.filter("may_lead"), "split", "first_line")
        )
    assert (
        n_files
        and first_records <= candidates
        and len(candidates) <= 2 * len(first_records)
    )


def test_header_is_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '"a\nnote",value,period_date\n"x\ny",4.5,2020-01-01\n'
    )
    header_with_alias = "period_date,unemployment_rate,value"
    (tmp_path / "b.csv").write_text(f"{header_with_alias}\n2020-02-01,5,9\n2020-03-01")
    result = csv_rows(spark, str(tmp_path), HEADLINE, complete=True)
    assert sorted_tuples(result, *HEADLINE.schema.names, "first_line") == [
        ("2020-01-01", 4.5, 3),
        ("2020-02-01", 5, 2),
        ("2020-03-01", None, 3),
    ]
    with pytest.raises(MissingDataError, match="ticker, adj_close"):
        csv_scan(spark, str(tmp_path), EQUITIES)


def test_rejects_file_with_unterminated_quote(spark, tmp_path):
    (tmp_path / "cut.csv").write_text(
        'period_date,value,note\n2020-01-01,4,"never\nclosed\n'
    )
    with pytest.raises(MalformedFileError, match="cut.csv"):
        csv_scan(spark, str(tmp_path), HEADLINE)


def test_rejects_multi_split_file_with_unterminated_quote(spark, tmp_path):
    write_notes(tmp_path / "sound.csv", 1)
    (tmp_path / "cut.csv").write_text(
        'period_date,value,note\n2020-01-01,4,"' + "open\n" * 50
    )
    with pytest.raises(MalformedFileError, match="cut.csv"):
        read_csv_records(session_with_split_size(spark, 60), str(tmp_path))


def test_single_line_records_are_read_without_shuffle(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        'period_date,value,note\n2020-01-01,4,"a, ""b"""\n'
    )
    df = csv_scan(spark, str(tmp_path), HEADLINE)
    assert "FileScan csv" in get_physical_plan(
        df
    ) and "Exchange" not in get_physical_plan(df)


def landed_lines(spark, *texts):
    files = make_df(
        spark, CSV_FILES, [(n, SECTORS.file_name, NOON, t) for n, t in enumerate(texts)]
    )
    parsed = parse_files(files, ["line_no", "line_text"])
    return parsed.select("file_id", "header", inline("lines")).orderBy(
        "file_id", "line_no"
    )


def test_parsing_file_content_column_matches_python_csv_reader(spark):
    texts = [make_edge_case_csv(seed) for seed in range(5)]
    lines = landed_lines(spark, *texts).withColumn(
        "line_text", split_cells(col("line_text"))
    )
    expected = [
        (file_id, header, *record)
        for file_id, ((_, header), *records) in enumerate(map(plain_records, texts))
        for record in records
    ]
    assert list(map(tuple, lines.collect())) == expected


def test_unterminated_quote_in_landed_file_does_not_consume_next_lines(spark):
    lines = [
        '2020-01-01,K,"Mining, an',
        "2020-02-01,K,Mining,2",
        '2020-03-01,K,"Mining, oil",3',
    ]
    result = landed_lines(spark, "\n".join([",".join(SECTORS.schema.names), *lines]))
    assert sorted_tuples(result, "line_no", "line_text") == list(enumerate(lines, 2))
