"""Joins and ordered windows that keep partitions balanced under data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# Cap the number of salted keys to bound the broadcast size. Any other key accounts for less than
# 0.1% of the rows, and is still joined in full without salting.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 10_000
# Using more salts than the cluster has tasks would only increase replication.
MAX_SALTS = 20_000
ROWS_PER_TASK = 1_000_000
# A quote or monthly value takes 3 to 12 bytes in Parquet, but hundreds during aggregation.
FILE_BYTES_PER_TASK = 2 << 20
# Above this limit, shuffle blocks would be too small, so tasks grow instead and spill if needed.
MAX_TASKS = 20_000


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate from input file sizes how many partitions keep an aggregation's memory bounded.

    No data is scanned. Non-file sources, such as databases, do not contribute to the estimate.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (node for node in nodes if node.nodeName() == "LogicalRelation")
    sizes = (int(relation.stats().sizeInBytes()) for relation in relations)
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    n_bytes = sum(size for size in sizes if size != unknown_size)
    return min(math.ceil(n_bytes / FILE_BYTES_PER_TASK), MAX_TASKS)


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    Use this before a high-cardinality aggregation. Spark sizes tasks by compressed bytes, which
    would leave each task holding millions of groups. Spark still picks the count for small tables.
    """
    spark = rows.sparkSession
    n_tasks = estimate_partition_count(rows)
    if n_tasks <= min(spark.sparkContext.defaultParallelism, _shuffle_partitions(rows)):
        return rows.repartition(*keys)
    return rows.repartition(n_tasks, *keys)


def spread(rows: DataFrame, *keys: Column | str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` to the session's shuffle partition count, or ``at_least`` if larger.

    Use this before a compute-intensive stage. Adaptive query execution sizes partitions by bytes
    and would coalesce them into too few tasks.
    """
    return rows.repartition(max(_shuffle_partitions(rows), at_least), *keys)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the most frequent keys and the number of ``salts`` needed to split each evenly."""
    counts = rows.groupBy(*keys).agg(ceil(count("*") / rows_per_salt).alias("salts"))
    hot_keys = (
        counts.filter(col("salts") > 1)
        .orderBy(desc("salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.withColumn("salts", least("salts", lit(MAX_SALTS)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    count_in: DataFrame | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, salting the hot keys of ``left`` to split them across tasks.

    Rows with a hot key are salted by hashing their ``spread_by`` columns, and matching rows in
    ``right`` are replicated once per salt. Other keys are not replicated. Keys are counted in a
    separate pass over ``left``, or over ``count_in``, a cheaper table with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of unmatched rows")
    count_source = left if count_in is None else count_in
    hot_keys = broadcast(
        find_hot_keys(count_source, join_keys, rows_per_salt or ROWS_PER_SALT)
    )
    n_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(join_keys), "left")
            .withColumn("_salt", salt)
            .drop("salts")
        )

    salted_left = add_salt(left, pmod(xxhash64(*spread_by), n_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [*join_keys, "_salt"], how).drop("_salt")


def crowded_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Detect hot keys too large for one task by sampling. Return ``None`` if there are none."""
    sample_threshold = min(100, rows_per_task)
    sample_df = rows.select(*keys).sample(sample_threshold / rows_per_task, seed=0)
    hot_keys = find_hot_keys(sample_df, keys, sample_threshold).select(*keys).toArrow()
    return rows.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None


def repartition_for_deduplication(
    rows: DataFrame, keys: Sequence[str], delivery_col: str, crowded: DataFrame | None
) -> DataFrame:
    """Apply ``repartition_by_size`` before aggregating by key and delivery, then by key alone.

    Without skew, both aggregations share one shuffle. If ``crowded_keys`` found hot keys, each
    key's deliveries are distributed across all tasks instead, and the second aggregation combines
    them map-side before its shuffle.
    """
    return (
        repartition_by_size(rows, *keys)
        if crowded is None
        else repartition_by_size(rows, *keys, delivery_col)
    )


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    delivery_col: str,
    value: str,
    crowded: DataFrame | None,
    block_size: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``place``, ``previous`` and ``next`` columns, partitioned by key and ordered by delivery.

    These are ``row_number``, ``lag`` and ``lead`` of ``struct(delivery_col, value)``, assuming one
    row per key and delivery. A key can appear in every delivery, so the date range does not bound
    the window size. Hot keys from ``crowded_keys`` are therefore split into blocks by delivery
    number, and only each block's count and two boundary rows are shuffled to one partition per key.
    The result does not depend on which keys are split.
    """
    entry = struct(delivery_col, value)

    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(delivery_col)
        return {
            "place": row_number().over(window).cast("long"),
            "previous": lag(entry).over(window),
            "next": lead(entry).over(window),
        }

    if crowded is None:
        return rows.withColumns(build_window_columns(*keys))

    block_id = call_function("div", col(delivery_col), lit(block_size))
    hot_keys = broadcast(crowded.withColumn("_crowded", lit(True)))
    flagged_df = rows.join(hot_keys, list(keys), "left")
    blocked_df = flagged_df.withColumn(
        "_block", when(col("_crowded"), block_id).otherwise(0)
    )

    block_window = Window.partitionBy(*keys).orderBy("_block")
    boundaries_df = (
        blocked_df.filter("_crowded")
        .groupBy(*keys, "_block")
        .agg(
            count("*").alias("n"),
            F.min(entry).alias("first"),
            F.max(entry).alias("last"),
        )
        .select(
            *keys,
            "_block",
            (F.sum("n").over(block_window) - col("n")).alias("_offset"),
            lag("last").over(block_window).alias("_before"),
            lead("first").over(block_window).alias("_after"),
        )
    )
    within_block = build_window_columns(*keys, "_block")
    return blocked_df.join(boundaries_df, [*keys, "_block"], "left").select(
        *rows.columns,
        (within_block["place"] + zeroifnull("_offset")).alias("place"),
        coalesce(within_block["previous"], "_before").alias("previous"),
        coalesce(within_block["next"], "_after").alias("next"),
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
