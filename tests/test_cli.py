from datetime import date
from pathlib import Path

import pytest

from monthwise import cli
from monthwise.catalog import JOBS
from monthwise.cli import build_parser, main
from monthwise.schemas import EQUITIES
from monthwise.sources.warehouse import Warehouse
from tests.builders import make_df, sorted_tuples, unreadable


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_help_lists_every_job():
    usage = build_parser().format_help()
    assert all(name in usage for name in JOBS)


def test_options_match_job_parameters():
    parse = build_parser().parse_args
    args = parse(["kpi_summary", "in", "--start", "2020-01-01", "--funds", "A", "B"])
    assert (args.start, args.funds) == (date(2020, 1, 1), ["A", "B"])
    assert "end" not in args
    assert parse(
        ["parameterized_query", "in", "--parameters", '{"n": 1}']
    ).parameters == {"n": 1}
    assert parse(["nightly_refresh", "in", "--strict"]).run_date is None


def test_known_error_prints_message_and_exits_nonzero(empty_dir, capsys):
    assert main(["dashboard_controls", empty_dir]) == 1
    assert "holds no prices" in capsys.readouterr().err


def test_nonexistent_warehouse_dir_fails(awkward_dir, tmp_path):
    assert (
        main(["table_overview", awkward_dir, "--warehouse-dir", f"{tmp_path}/typo"])
        == 1
    )


def test_maintenance_is_idempotent_and_lists_only_superseded_folders(
    spark, empty_dir, tmp_path
):
    root = tmp_path / "warehouse"
    rows = [(f"{y}-01-31", "A", 1.0, None) for y in (2019, 2020)]
    warehouse = Warehouse(spark, root)
    warehouse.upsert(EQUITIES, make_df(spark, EQUITIES, rows))
    warehouse.bucket(EQUITIES, 2)
    rows[1] = ("2020-01-31", "A", 2.0, 1.0)
    warehouse.upsert(EQUITIES, make_df(spark, EQUITIES, rows))

    def run_maintenance(output):
        options = [
            "--warehouse-dir",
            str(root),
            "--price-buckets",
            "2",
            "--output",
            str(output),
        ]
        assert main(["maintain_warehouse", empty_dir, *options]) == 0
        report = {
            row.table_name: row for row in spark.read.parquet(str(output)).collect()
        }
        return report[EQUITIES.name], set(root.rglob("*.parquet"))

    (first, first_files), (second, second_files) = run_maintenance(
        tmp_path / "a"
    ), run_maintenance(tmp_path / "b")
    assert (first.partitions_compacted, second.partitions_compacted, first_files) == (
        1,
        0,
        second_files,
    )
    names = (
        "00000001-snapshot/year=2020",
        "00000002-changes",
        "_buckets/00000001-snapshot",
    )
    assert first.superseded_folders == [
        f"{root}/{EQUITIES.name}/{name}" for name in names
    ]
    expired = (
        file
        for path in first.superseded_folders
        for file in Path(path).rglob("*.parquet")
    )
    with unreadable(expired):
        assert sorted_tuples(warehouse.read(EQUITIES)) == rows
        assert sorted_tuples(warehouse.read(EQUITIES, [2020])) == rows[1:]
    assert main(["maintain_warehouse", empty_dir]) == 1
