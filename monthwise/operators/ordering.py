"""Global row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from monthwise.scratch import checkpoint_to_scratch


def add_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], alias: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_cols``."""
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled. Checkpoint to keep them stable across both reads and on retries.
    return add_row_number_by_partition(
        checkpoint_to_scratch(partitioned), "_range", order_cols, alias
    ).drop("_range")


def add_row_number_by_partition(
    df: DataFrame, part_col: str, order_cols: Sequence[Column | str], alias: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``part_col`` and then ``order_cols``.

    ``part_col`` identifies one partition or file of a sorted table, so each group fits in a task.
    Only the group counts are collected to the driver, about one per task in a stage.
    """
    sizes = df.groupBy(part_col).count().toArrow().sort_by(part_col)
    offsets = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    # Spark knows the exact size of a local relation, and broadcasts it only if it is small enough.
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({part_col: sizes[part_col], "_offset": offsets})
    )
    row_num = row_number().over(Window.partitionBy(part_col).orderBy(*order_cols))
    return (
        df.join(offsets_df, part_col)
        .withColumn(alias, col("_offset") + row_num)
        .drop("_offset")
    )
