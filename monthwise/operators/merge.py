"""Upserts as pure functions of a target and a batch. ``Warehouse`` persists the results."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
)

from monthwise.errors import InvalidKeysError


def check_keys(batch: DataFrame, keys: Sequence[str]) -> int:
    """Return the batch's row count, or raise ``InvalidKeysError`` on null or duplicate keys."""
    has_null_key = array_contains(array(*(isnull(key) for key in keys)), True)
    key_stats = (
        batch.groupBy(*keys)
        .agg(count("*").alias("_copies"))
        .agg(count("*"), count_if(has_null_key), count_if(col("_copies") > 1))
    )
    n_keys, n_null, n_duplicate = key_stats.first()
    if n_null or n_duplicate:
        raise InvalidKeysError(
            f"the batch has {n_null} null and {n_duplicate} repeated keys ({', '.join(keys)})"
        )
    return n_keys


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert batch rows with new keys, and update the batch's columns for existing keys.

    Nulls in the batch overwrite existing values. Columns missing from the batch are left unchanged,
    or are null for inserted rows. No rows are deleted. The batch must pass ``check_keys``.
    """
    update_cols = _updated_columns(target, batch, keys)
    if not update_cols:
        return insert_if_absent(target, batch, keys)
    if set(batch.columns) == set(target.columns):
        unmatched = target.join(batch, list(keys), "left_anti")
        return unmatched.unionByName(batch).select(target.columns)
    incoming = batch.select(*keys, struct(*update_cols).alias("_incoming"))
    new = col("_incoming")
    merged = target.join(incoming, list(keys), "full").withColumns(
        {
            name: when(new.isNotNull(), new[name]).otherwise(col(name))
            for name in update_cols
        }
    )
    return merged.select(target.columns)


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert batch rows with new keys, leaving existing rows unchanged."""
    return target.unionByName(
        batch.join(target, list(keys), "left_anti"), allowMissingColumns=True
    )


def get_changed_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the rows that ``upsert`` would insert or change, with all target columns.

    Comparisons are null-safe, so replaying a batch produces no changes.
    """
    update_cols = _updated_columns(target, batch, keys)
    existing = col("_stored")
    joined = batch.join(
        target.select(*keys, struct("*").alias("_stored")), list(keys), "left"
    )
    change_conditions = (~col(name).eqNullSafe(existing[name]) for name in update_cols)
    return joined.filter(reduce(or_, change_conditions, existing.isNull())).select(
        *(
            name if name in batch.columns else existing[name].alias(name)
            for name in target.columns
        )
    )


def _updated_columns(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> list[str]:
    unknown_cols = [name for name in batch.columns if name not in target.columns]
    if unknown_cols:
        raise ValueError(f"the target has no column {', '.join(unknown_cols)}")
    return [name for name in batch.columns if name not in keys]
