import os
from pathlib import Path

import pytest

from monthwise.schemas import ALL_TABLES
from monthwise.session import build_session
from monthwise.sources.warehouse import Warehouse
from tests.awkward import PANEL_SCHEMA, write_edge_case_tables
from tests.builders import arrow_table, land_file
from tests.compare import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        land_file(folder, table, arrow_table(table.schema or PANEL_SCHEMA, []))
    return str(folder)


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Check plan scalability before each write or checkpoint, since both truncate the lineage."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def with_plan_check(method):
        def wrapper(df):
            assert_scalable(df)
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(write)))
        patch.setattr(df_class, "checkpoint", with_plan_check(checkpoint))
        yield


@pytest.fixture
def unmerged_partitions(spark):
    """Simulate large-table planning: multiple shuffle partitions and no automatic broadcast."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_once_at(monkeypatch):
    """Make the next upsert into a table fail, before or after it commits."""
    upsert, pending_failures = Warehouse.upsert, {}

    def failing_upsert(warehouse, table, *args):
        if table.name not in pending_failures:
            return upsert(warehouse, table, *args)
        if pending_failures.pop(table.name):
            upsert(warehouse, table, *args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Warehouse, "upsert", failing_upsert)
    return lambda table, after_commit=False: pending_failures.update(
        {table.name: after_commit}
    )
