"""Corpus table definitions and DataFrame utilities shared by several operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from monthwise.schemas import Table
from monthwise.scratch import staged

DOCUMENTS = Table("documents", None)
LABELS = Table("labels", None)
BENCHMARK = Table("benchmark", None)
PAGES = Table("pages", None)
CONVERSATIONS = Table("conversations", None)

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maps each session to its number of active writers and the setting's original value.
_WRITERS: dict[SparkSession, tuple[int, str]] = {}
_WRITERS_LOCK = Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files.

    Spark would otherwise retain those files until the next garbage collection, so a multi-step
    job would need disk space for all of its shuffles at once.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return staged(df.sparkSession, df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the session's last concurrent write finishes."""
    with _WRITERS_LOCK:
        n_writers, original_value = _WRITERS.get(spark) or (
            0,
            spark.conf.get(RELEASE_SHUFFLES),
        )
        _WRITERS[spark] = n_writers + 1, original_value
        spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            n_writers, original_value = _WRITERS.pop(spark)
            if n_writers > 1:
                _WRITERS[spark] = n_writers - 1, original_value
            else:
                spark.conf.set(RELEASE_SHUFFLES, original_value)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by ``key``, keeping the row with the greatest ``content_col``.

    Uniqueness is checked on the id column first, so full rows are only shuffled if duplicates exist.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return non_null_df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(content_col, to_json(row_struct)))
    return non_null_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def hashed_sample(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return up to ``size`` rows, choosing those whose ``keys`` have the lowest hashes.

    Rows whose hash is far too high to qualify are filtered out map-side, so the final task
    receives a small multiple of ``size`` rows rather than ``size`` rows from every partition.
    """
    key_hash = xxhash64(*keys)
    fraction = (2 * size + 1000) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(size)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``max_examples`` ids, sampled by id hash.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The limit keeps the
    labels small enough to broadcast, which avoids shuffling the text.
    """
    non_null_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    labels_by_id = non_null_labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    sorted_labels = labels_by_id.agg(F.max("label").alias("label")).orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    examples = texts.join(broadcast(sorted_labels.limit(max_examples)), "doc_id")
    return deduplicate_by_id(materialize(examples))


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same ``keys``. Keys may be null.

    Rows are range-partitioned first, so a skewed key is spread across many tasks. Only one subtotal
    per partition and key has to be combined in a single task.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled. Materialize so both readers and any retries see the same partitions.
    partitioned_df = materialize(partitioned_df).withColumn(
        "_run", struct("_range", *keys)
    )
    offset_window = Window.partitionBy(
        lit(0), *(f"_run.{key}" for key in keys)
    ).orderBy("_run._range")
    offsets = (
        partitioned_df.groupBy("_run")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            "_run",
            (F.sum("_subtotal").over(offset_window) - col("_subtotal")).alias(
                "_offset"
            ),
        )
    )
    local_window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_offset") + F.sum(value).over(local_window) - value
    return partitioned_df.join(offsets, "_run").select(
        *df.columns, prefix_sum.alias(name)
    )
