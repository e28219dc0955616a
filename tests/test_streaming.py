"""Streaming results match the reference SQL regardless of arrival order, batching and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from monthwise.catalog import JOBS
from monthwise.plans.etl.refresh import nightly_refresh
from monthwise.schemas import (
    CSV_FILES,
    DAILY_PRICES,
    EQUITIES,
    MONTHLY_TABLES,
    SECTOR_LABELS,
    SECTORS,
    SERIES_RESPONSES,
)
from monthwise.sources.warehouse import Warehouse
from monthwise.streaming import sql
from monthwise.streaming.latest import LABOUR_DELTAS, MONTH_TO_DATE
from monthwise.streaming.monitoring import RESPONSE_HEALTH
from monthwise.streaming.runner import STATE_STORE_SETTING, run_available_now
from tests.builders import body, land_file, sorted_tuples
from tests.compare import assert_same_rows, run_sql

FEEDS = (DAILY_PRICES, SERIES_RESPONSES, CSV_FILES)


@pytest.mark.parametrize(
    ("name", "stop_at", "after_commit"),
    [
        ("stream_month_to_date", MONTH_TO_DATE, True),
        ("stream_labour_deltas", LABOUR_DELTAS, True),
        ("stream_response_health", RESPONSE_HEALTH, True),
        ("stream_dedupe_prices", None, False),
    ],
)
def test_stream_matches_sql_with_out_of_order_input_and_restart(
    spark, awkward_dir, tmp_path, stop_once_at, name, stop_at, after_commit
):
    landing_dir = tmp_path / "landing"
    rng = np.random.default_rng(5)

    def read_source(table):
        return pq.read_table(Path(awkward_dir, f"{table.name}.parquet"))

    def run_stream():
        return JOBS[name](
            spark, landing_dir, warehouse_dir=tmp_path / "warehouse", files_per_batch=1
        )

    for table in (*MONTHLY_TABLES, SECTOR_LABELS):
        land_file(landing_dir, table, read_source(table))
    batch_indices = {
        feed: np.array_split(rng.permutation(len(read_source(feed))), 3)
        for feed in FEEDS
    }
    for feed in FEEDS:
        land_file(landing_dir, feed, read_source(feed).take(batch_indices[feed][0]))
    run_stream()

    for feed in FEEDS:
        for indices in batch_indices[feed][1:]:
            land_file(landing_dir, feed, read_source(feed).take(indices))
    if stop_at:
        stop_once_at(stop_at, after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()
    assert_same_rows(run_stream(), run_sql(awkward_dir, getattr(sql, name.upper())))
    assert spark.streams.active == []


def test_warns_when_state_store_is_on_heap(spark, caplog):
    on_heap_session = spark.newSession()
    on_heap_session.conf.unset(STATE_STORE_SETTING)
    for session in (spark, on_heap_session):
        run_available_now(Warehouse(session))
    assert caplog.text.count("on the heap") == 1
