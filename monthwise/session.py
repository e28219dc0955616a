"""Spark session helpers and recommended settings. The jobs also work with any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Monthly rows are narrow, so even a small partition has enough rows to justify its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state grows with every distinct key, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh or dashboard page generates more classes than the default codegen cache size of 100,
    # so each micro-batch or subsequent page would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams and cached plans run in cloned sessions; let those share the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Without ``local_cores``, the master and shuffle partition count are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("monthwise").config(map=RECOMMENDED_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting the original."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def run_concurrently[T](
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run steps concurrently in the caller's job group and return their results by name.

    Waits for all steps to finish before raising any failure.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inherit_properties(step)) for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
