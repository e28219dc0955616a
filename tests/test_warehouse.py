from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monthwise.errors import InvalidKeysError, StoreError
from monthwise.operators.merge import insert_if_absent, upsert
from monthwise.plans.panel import Panel, Period
from monthwise.schemas import EQUITIES, LONG, STRING, Table, columns
from monthwise.sources import warehouse as warehouse_module
from monthwise.sources.warehouse import Warehouse
from tests.builders import make_df, sorted_tuples

NOTES = Table("notes", columns(k=LONG, a=LONG, b=STRING), ("k",))
STORED_ROWS = [(1, 10, "x"), (2, 20, "y")]
CASES = [
    (
        "b string, a long, k long",
        [("z", None, 2), ("w", 30, 3)],
        [(1, 10, "x"), (2, None, "z"), (3, 30, "w")],
    ),
    (
        "k long, a long",
        [(2, None), (3, 30)],
        [(1, 10, "x"), (2, None, "y"), (3, 30, None)],
    ),
    ("k long", [(2,), (3,)], [*STORED_ROWS, (3, None, None)]),
    ("k long, a long", [], STORED_ROWS),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    populated_warehouse = Warehouse(spark, tmp_path)
    populated_warehouse.upsert(NOTES, make_df(spark, NOTES, STORED_ROWS))
    return populated_warehouse


def commits(warehouse):
    return sorted(path.name for path in Path(warehouse.root, NOTES.name).iterdir())


@pytest.mark.parametrize(("shape", "rows", "expected"), CASES)
def test_upsert(spark, warehouse, shape, rows, expected):
    batch_df = make_df(spark, shape, rows)
    assert (
        sorted_tuples(upsert(make_df(spark, NOTES, STORED_ROWS), batch_df, ["k"]))
        == expected
    )
    for _ in range(2):
        assert warehouse.upsert(NOTES, batch_df) == len(rows)
        assert sorted_tuples(warehouse.read(NOTES)) == expected


def test_insert_if_absent_preserves_existing_rows(spark):
    batch_df = make_df(spark, NOTES, [(2, 0, "new"), (3, 30, "w")])
    merged_df = insert_if_absent(make_df(spark, NOTES, STORED_ROWS), batch_df, ["k"])
    assert sorted_tuples(merged_df) == [*STORED_ROWS, (3, 30, "w")]


@pytest.mark.parametrize("rows", [[(2, 1), (2, 1)], [(None, 1)]])
def test_upsert_rejects_duplicate_or_null_keys_without_writing(spark, warehouse, rows):
    with pytest.raises(InvalidKeysError):
        warehouse.upsert(NOTES, make_df(spark, "k long, a long", rows))
    assert commits(warehouse) == ["00000001-snapshot"]


def test_upsert_rejects_unknown_columns(spark, warehouse):
    with pytest.raises(ValueError, match="typo"):
        warehouse.upsert(NOTES, make_df(spark, "k long, typo long", [(1, 1)]))


def test_incomplete_commit_is_ignored_by_reads_and_later_upserts(spark, warehouse):
    warehouse.upsert(NOTES, make_df(spark, NOTES, [(1, 0, "lost")]))
    Path(warehouse.root, NOTES.name, "00000002-changes", "_SUCCESS").unlink()
    assert sorted_tuples(warehouse.read(NOTES)) == STORED_ROWS
    warehouse.upsert(NOTES, make_df(spark, NOTES, [(3, 30, "w")]))
    assert sorted_tuples(warehouse.read(NOTES)) == [*STORED_ROWS, (3, 30, "w")]


def test_small_upsert_writes_only_batch_rows(spark, warehouse):
    before_df = warehouse.read(NOTES)
    warehouse.upsert(NOTES, make_df(spark, NOTES, [(2, 0, "z")]))
    assert spark.read.parquet(f"{warehouse.root}/notes/00000002-changes").count() == 1
    assert sorted_tuples(before_df) == STORED_ROWS


def test_upsert_commits_only_changed_rows_using_null_safe_equality(spark, warehouse):
    batch_df = make_df(spark, NOTES, [*STORED_ROWS, (3, None, None)])
    for _ in range(2):
        assert warehouse.upsert(NOTES, batch_df) == 3
    assert commits(warehouse) == ["00000001-snapshot", "00000002-changes"]
    committed_df = spark.read.parquet(f"{warehouse.root}/notes/00000002-changes")
    assert sorted_tuples(committed_df) == [(3, None, None)]


def test_date_range_read_prunes_year_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for close in (1.0, 2.0):
        rows = [(f"{year}-06-30", "AAA", close, None) for year in (2019, 2020, 2021)]
        warehouse.upsert(EQUITIES, make_df(spark, EQUITIES, rows))
    excluded_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != "year=2020"
    ]
    assert sum(file.parent.name.startswith("year=") for file in excluded_files) == 4
    for file in excluded_files:
        file.write_text("deliberately corrupted, so that opening it would fail")
    equities_2020_df = Panel(spark, warehouse, Period("2020-01-01", "2020-12-31")).rows(
        EQUITIES
    )
    assert sorted_tuples(equities_2020_df) == [("2020-06-30", "AAA", 2.0, None)]


def test_reads_unpartitioned_snapshot(spark, tmp_path):
    rows = [(f"{year}-06-30", "AAA", 1.0, None) for year in (2019, 2020)]
    make_df(spark, EQUITIES, rows).write.parquet(
        f"{tmp_path}/{EQUITIES.name}/00000001-snapshot"
    )
    assert (
        sorted_tuples(Warehouse(spark, tmp_path).read(EQUITIES, range(2020, 2021)))
        == rows[1:]
    )


def test_changes_are_compacted_into_new_snapshot(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "CHANGES_PER_PARTITION", 2)
    for version in range(3):
        warehouse.upsert(NOTES, make_df(spark, "k long, a long", [(1, version)]))
    assert commits(warehouse)[-1] == "00000004-snapshot"
    superseded = [Path(path).name for path in warehouse.superseded_folders(NOTES)]
    assert superseded == commits(warehouse)[:3]
    assert sorted_tuples(warehouse.read(NOTES)) == [(1, 2, "x"), (2, 20, "y")]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 4), st.none() | st.integers(0, 9)), max_size=4
    )
)
def test_upsert_sequence_matches_dict_updates(spark, batches):
    warehouse, expected = Warehouse(spark), {}
    for batch in batches:
        warehouse.upsert(NOTES, make_df(spark, "k long, a long", batch.items()))
        expected |= batch
    assert dict(sorted_tuples(warehouse.read(NOTES), "k", "a")) == expected


def test_table_is_initialized_from_seed_data(spark, tmp_path):
    seed = {EQUITIES.name: make_df(spark, EQUITIES, [("2020-01-31", "AAA", 1.0, None)])}
    warehouse = Warehouse(spark, tmp_path, seed)
    warehouse.upsert(
        EQUITIES, make_df(spark, EQUITIES, [("2020-02-29", "AAA", 2.0, 1.0)])
    )
    assert Warehouse(spark, tmp_path)[EQUITIES.name].count() == 2


def test_inaccessible_root_raises_store_error(spark, tmp_path):
    (tmp_path / "file").write_text("")
    for root in (tmp_path / "file", "unknown://store"):
        with pytest.raises(StoreError):
            Warehouse(spark, root)
