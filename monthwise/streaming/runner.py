"""Helpers for building streaming sinks and running queries with the ``availableNow`` trigger."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from monthwise.scratch import cached
from monthwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def foreach_append_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch of a stateless stream to ``handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)

    return stream_df.writeStream.foreachBatch(process_batch)


def foreach_update_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass the rows updated by each micro-batch of a streaming aggregation to ``handler``.

    The batch is cached first; otherwise every action on it would update the state store again.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df, eager=True):
            handler(batch_df)

    return foreach_append_batch(stream_df, process_batch).outputMode("update")


def append_to_parquet(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Append the stream to a Parquet directory with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", path)


def run_available_now(warehouse: Warehouse, **writers: DataStreamWriter) -> None:
    """Run the named streaming queries concurrently until all available input is processed."""
    if "HDFSBacked" in warehouse.spark.conf.get(STATE_STORE_SETTING):
        log.warning(
            "stream state grows with every key and is on the heap: set %s to RocksDB",
            STATE_STORE_SETTING,
        )
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed = writer.option(
                "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
            )
            queries.append(checkpointed.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
