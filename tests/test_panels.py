"""Tests for ingesting wide-format price files with different ticker columns."""

import math
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from monthwise.errors import MissingDataError
from monthwise.plans.etl.ingest import ingest_equities_wide
from monthwise.plans.etl.panels import refresh_from_panel_files
from monthwise.schemas import EQUITIES, PRICE_PANELS
from monthwise.sources import panel_files
from monthwise.sources.panel_files import PanelFolder
from monthwise.sources.warehouse import Warehouse
from tests.builders import land_file, sorted_tuples
from tests.compare import get_physical_plan


@pytest.fixture(autouse=True, params=["merged", "separate"])
def reading(request, monkeypatch):
    """Run each test once with a merged schema and once with per-file schemas."""
    monkeypatch.setattr(
        panel_files, "MERGED_FILES", 100 if request.param == "merged" else 0
    )
    return request.param


@pytest.fixture
def source(tmp_path):
    panels = [
        {"close_aaa": 10.0, "open_aaa": 9.0},
        {"close_aaa": 15.0, "close_b.b": 4.0, "close_blank": None},
        {"close_b.b": 5.0, "close_nan": float("nan")},
        {},
    ]
    for panel_id, prices in enumerate(panels, 1):
        price_cols = {
            name: pa.array([price], pa.float64()) for name, price in prices.items()
        }
        key_cols = {"panel_id": [panel_id], "trade_date": [date(2020, panel_id, 15)]}
        land_file(tmp_path / "source", PRICE_PANELS, pa.table(key_cols | price_cols))
    existing_rows = [("2020-01-31", "AAA", 1.0, 0.5), ("2021-01-31", "B.B", 2.0, None)]
    land_file(
        tmp_path / "source",
        EQUITIES,
        [*existing_rows, ("2020-01-31", "OTHER", 3.0, None)],
    )
    return tmp_path / "source"


def test_refresh_reports_every_ticker_and_is_idempotent(spark, source, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    assert sorted_tuples(
        refresh_from_panel_files(spark, source, warehouse_dir=warehouse_dir)
    ) == [
        ("AAA", 2, 1, 2, 1, 1, "2020-02-29", 15),
        ("B.B", 2, 2, 3, 2, 0, "2021-01-31", 2),
        ("BLANK", 1, 2, 2, 0, 0, None, None),
        ("NAN", 1, 3, 3, 0, 0, None, None),
    ]
    rerun_df = refresh_from_panel_files(spark, source, warehouse_dir=warehouse_dir)
    assert sorted_tuples(rerun_df, "rows_inserted", "rows_updated") == [
        (0, 0),
        (0, 0),
        (0, 2),
        (0, 2),
    ]
    assert len(list((warehouse_dir / EQUITIES.name).iterdir())) == 1
    assert sorted_tuples(Warehouse(spark, warehouse_dir).read(EQUITIES, [2020]))[
        :2
    ] == [
        ("2020-01-31", "AAA", 10, None),
        ("2020-01-31", "OTHER", 3, None),
    ]


def test_refresh_handles_mismatched_column_types_and_casing(spark, tmp_path):
    source_dir = tmp_path / "wide downloads"
    panels = [
        {
            "close_aaa": pa.array([2], pa.float32()),
            "volume_aaa": [7],
            "close_bbb": pa.nulls(1),
        },
        {"Close_AAA": [3.0], "volume_aaa": [float("nan")], "close_bbb": [5.0]},
    ]
    for panel_id, value_cols in enumerate(panels, 1):
        key_cols = {"panel_id": [panel_id], "trade_date": [date(2020, panel_id, 15)]}
        land_file(source_dir, PRICE_PANELS, pa.table(key_cols | value_cols))
    assert sorted_tuples(refresh_from_panel_files(spark, source_dir)) == [
        ("AAA", 2, 1, 2, 2, 0, "2020-02-29", 3),
        ("BBB", 2, 1, 2, 1, 0, "2020-02-29", 5),
    ]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert refresh_from_panel_files(spark, {}, panel_dir=str(tmp_path)).collect() == []
    with pytest.raises(MissingDataError):
        refresh_from_panel_files(spark, {}, panel_dir=str(tmp_path / "none"))


def test_ingests_single_and_multi_ticker_files_together(spark, tmp_path):
    for month, price_cols in enumerate(
        [{"Close": [2.0]}, {"close_one": [3.0], "close_two": [4.0]}], 1
    ):
        land_file(
            tmp_path,
            PRICE_PANELS,
            pa.table({"trade_date": [date(2020, month, 15)]} | price_cols),
        )
    assert sorted_tuples(ingest_equities_wide(spark, tmp_path, ticker="ONE")) == [
        ("2020-01-31", "ONE", 2, None),
        ("2020-02-29", "ONE", 3, 0.5),
        ("2020-02-29", "TWO", 4, None),
    ]


def test_reads_each_cell_exactly_once_from_small_and_large_files(
    spark, tmp_path, reading
):
    rng = random.Random(0)
    expected_cells = []
    expected_listings = []
    file_sizes = []
    for panel_id in range(20):
        days = [date(2020, 1, rng.randint(1, 9)) for _ in range(rng.randrange(6))]
        prices = {
            f"T{ticker_id}": [
                rng.choice([None, math.nan, 0, rng.randrange(99) / 4]) for _ in days
            ]
            for ticker_id in rng.sample(range(40), rng.randrange(5))
        }
        price_cols = {
            f"close_{ticker}": pa.array(closes, pa.float64())
            for ticker, closes in prices.items()
        }
        file = tmp_path / f"panel_id={panel_id}" / "day [1].parquet"
        file.parent.mkdir()
        pq.write_table(
            pa.table({"trade_date": pa.array(days, pa.date32())} | price_cols), file, 2
        )
        file_sizes.append(file.stat().st_size)
        expected_listings += [(panel_id, ticker) for ticker in prices if days]
        expected_cells += [
            (panel_id, str(day), ticker, price)
            for ticker, closes in prices.items()
            for day, price in zip(days, closes, strict=True)
            if price is not None and not math.isnan(price)
        ]
    folder = PanelFolder(spark, tmp_path, whole_file_bytes=sorted(file_sizes)[14])
    assert sorted(sorted_tuples(folder.cells())) == sorted(expected_cells)
    assert sorted(sorted_tuples(folder.listings())) == sorted(expected_listings)
    assert ("close_T" in get_physical_plan(PanelFolder(spark, tmp_path).cells())) == (
        reading == "merged"
    )
