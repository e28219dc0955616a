"""The default date window is read from Parquet footer statistics and matches a full scan."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from monthwise.plans.panel import Period, common_window
from monthwise.schemas import EQUITIES, HEADLINE, MONTHLY_TABLES, SECTORS
from monthwise.sources.coverage import (
    FOOTER_SETTINGS,
    date_ranges,
    read_footer_date_ranges,
)
from monthwise.sources.tables import read_table, table_path
from tests.builders import arrow_table, land_file
from tests.compare import get_physical_plan


def land_tables(folder):
    for day in ("2019-03-31", "2021-06-30"):
        land_file(folder, EQUITIES, [(day, "AAA", 1.0, None)])
    land_file(folder, HEADLINE, [("2018-01-01", 4.0), ("2020-05-15", 4.0)])
    land_file(
        folder,
        SECTORS,
        [("2010-01-01", "K1", None, 1.0), ("2030-01-01", "K1", None, 1.0)],
    )


def test_common_window_reads_only_footers(spark, tmp_path):
    land_tables(tmp_path)
    for file in tmp_path.glob("*/*.parquet"):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        # Deliberately corrupt everything between the magic number and the footer.
        file.write_bytes(
            content[:4].ljust(footer_offset, b"?") + content[footer_offset:]
        )
    assert common_window(spark, tmp_path) == Period(date(2019, 3, 1), date(2020, 5, 1))


def test_aggregate_pushdown_leaves_session_config_unchanged(spark, sample_dir):
    original_conf = {name: spark.conf.get(name) for name in FOOTER_SETTINGS}
    plan = get_physical_plan(
        read_footer_date_ranges(
            spark, {t: [table_path(sample_dir, t)] for t in MONTHLY_TABLES}
        )
    )
    assert plan.count("PushedAggregation: [MIN(period_date), MAX(period_date)]") == 3
    assert {name: spark.conf.get(name) for name in FOOTER_SETTINGS} == original_conf

    dfs = {table.name: read_table(spark, sample_dir, table) for table in MONTHLY_TABLES}
    scanned_ranges = date_ranges(spark, dfs, MONTHLY_TABLES)
    assert date_ranges(spark, sample_dir, MONTHLY_TABLES) == scanned_ranges


def test_files_without_statistics_are_scanned(spark, tmp_path):
    land_tables(tmp_path)
    rates = arrow_table(HEADLINE.schema, [("2020-09-01", 4.0)])
    pq.write_table(
        rates, Path(table_path(tmp_path, HEADLINE), "bare"), write_statistics=False
    )
    assert common_window(spark, tmp_path).end == date(2020, 9, 1)
