"""Correlation-based similarity search across many series, without materialising all pairs.

Each series over a fixed range of months is converted to a *profile*: a mean-centred unit vector,
so that correlation reduces to a dot product. Profiles are partitioned into blocks of bounded size,
and a pair of blocks forms a *tile*. A task multiplies the two blocks and emits only qualifying
pairs. Exact searches derive their blocks from ``Cells`` and replicate each profile only to the
blocks that could contain a match.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
)

from monthwise.defaults import TIE_DECIMALS
from monthwise.functions.binding import let
from monthwise.functions.statistics import is_non_constant
from monthwise.operators.cells import Cells
from monthwise.operators.hyperplanes import Bands
from monthwise.operators.series import top_per_group
from monthwise.operators.skew import salted_join, spread
from monthwise.scratch import checkpoint_to_scratch

# Larger blocks need less replication. Each limit depends on what a task holds in memory per tile:
# the pairs themselves, a boolean per pair, or only a few rows of correlations at a time.
MIN_BLOCK = 256
MAX_PAIR_BLOCK = 2048
MAX_LINK_BLOCK = 8192
MAX_MATCH_BLOCK = 32_768
ROWS_PER_PRODUCT = 256


def build_profiles(
    monthly_df: DataFrame, key: str, value_col: str, n_months: int
) -> DataFrame:
    """Return ``(key, profile)`` for each non-constant series with exactly ``n_months`` values."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def centre(values: Column) -> Column:
        return let(
            array_sum(values) / n_months,
            lambda avg: transform(values, lambda x: x - avg),
        )

    def normalise(vector: Column) -> Column:
        l2_norm = sqrt(array_sum(transform(vector, lambda x: x * x)))
        return let(
            l2_norm, lambda norm: transform(vector, lambda x: try_divide(x, norm))
        )

    series_df = (
        monthly_df.filter(isnotnull(value_col))
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("ym", value_col)))[value_col].alias(
                "values"
            ),
            ((count("*") == n_months) & is_non_constant(value_col)).alias("eligible"),
        )
    )
    profile = let(centre(col("values")), normalise)
    return series_df.filter("eligible").select(key, profile.alias("profile"))


def top_matches(
    queries: DataFrame,
    query_key: str,
    targets: DataFrame,
    target_key: str,
    n: int,
    block_size: int | None = None,
) -> DataFrame:
    """Return the exact top ``n`` targets per query as ``(query_key, target_key, corr, place)``.

    Each query probes its own cell first, then every other cell that could match or beat its
    ``n``-th best correlation. Each tile emits its local top ``n`` per query, and these are merged
    into a global top ``n``. Ties are broken by ascending target key.
    """

    def top_n_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by(target_key)
        rows, columns, corr = _top_n_per_row(as_matrix(left), as_matrix(right), n)
        return pa.table(
            {
                query_key: left[query_key].take(rows),
                target_key: right[target_key].take(columns),
                "corr": corr,
            }
        )

    queries, targets = checkpoint_to_scratch(queries), checkpoint_to_scratch(targets)
    n_queries = queries.count()
    n_targets = targets.count()
    block_size = block_size or _choose_block_size(
        queries, n_queries * n_targets, MAX_MATCH_BLOCK
    )
    cells = Cells.around(targets, math.ceil(n_targets / block_size))
    nearest_cell = cells.in_reach(lit(1.0))[0]
    targets = checkpoint_to_scratch(targets.withColumn("cell", nearest_cell))
    schema = f"{query_key} string, {target_key} string, corr double"

    def search_cells(probes_df: DataFrame) -> DataFrame:
        probes_df = checkpoint_to_scratch(
            probes_df.select(query_key, "profile", "cell")
        )
        grid = _block_counts(probes_df, ["cell"], block_size, "n_row").join(
            _block_counts(targets, ["cell"], block_size, "n_column"), "cell"
        )

        def group_by_tile(
            df: DataFrame, key: str, axis: str, other_axis: str
        ) -> GroupedData:
            replicated = (
                salted_join(df, grid, ["cell"], spread_by=[key])
                .withColumn(axis, _block_id(key, col(f"n_{axis}")))
                .withColumn(other_axis, _explode_block_ids(col(f"n_{other_axis}")))
                .select(
                    key,
                    "profile",
                    concat_ws(" ", "cell", "row", "column").alias("tile"),
                )
            )
            return spread(replicated, "tile").groupBy("tile")

        left = group_by_tile(probes_df, query_key, "row", "column")
        right = group_by_tile(targets, target_key, "column", "row")
        return left.cogroup(right).applyInArrow(top_n_in_tile, schema)

    def top_n(matches: DataFrame) -> DataFrame:
        return top_per_group(matches, [query_key], [desc("corr"), target_key], n)

    initial = checkpoint_to_scratch(
        top_n(search_cells(queries.withColumn("cell", nearest_cell)))
    )
    thresholds = initial.filter(col("place") == n).select(query_key, "corr")
    candidate_cells = cells.in_reach(coalesce("corr", lit(-1.0)))
    probes = queries.join(thresholds, query_key, "left").select(
        query_key, "profile", posexplode_outer(candidate_cells).alias("visit", "cell")
    )
    return top_n(
        initial.drop("place").unionByName(search_cells(probes.filter(col("visit") > 0)))
    )


def correlated_pairs(
    profiles: DataFrame,
    key: str,
    threshold: float,
    recall: float = 0.999,
    bucket_size: int | None = None,
    block_size: int = MAX_PAIR_BLOCK,
) -> DataFrame:
    """Return ``(low, high, corr)`` for pairs whose exact correlation is at least ``threshold``.

    Uses locality-sensitive hashing (LSH), so only profiles that share a bucket are compared. A pair
    exactly at the threshold is found with probability ``recall``, and more strongly correlated
    pairs with higher probability.
    """
    profiles = checkpoint_to_scratch(profiles)
    bands = Bands.for_search(profiles, threshold, recall, bucket_size)

    def find_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        left_mat = as_matrix(left)
        right_mat = as_matrix(right)
        corr = left_mat @ right_mat.T
        is_match = corr >= threshold
        rows, columns = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
        # Emit a pair only from the first band where it collides, so duplicates are never shuffled.
        for band in range(left["band"][0].as_py()):
            if not len(rows):
                break
            is_new = (
                bands.buckets(left_mat, band)[rows]
                != bands.buckets(right_mat, band)[columns]
            )
            rows, columns = rows[is_new], columns[is_new]
        pair_keys = {"a": left[key].take(rows), "b": right[key].take(columns)}
        return pa.table(pair_keys | {"corr": corr[rows, columns]})

    bucket_cols = ["band", "bucket"]
    blocks = _replicate_to_all_blocks(
        bands.place(profiles), bucket_cols, key, block_size
    )
    pairs = _compare_block_pairs(
        blocks, bucket_cols, find_pairs, "a string, b string, corr double"
    )
    return pairs.select(
        least("a", "b").alias("low"), greatest("a", "b").alias("high"), "corr"
    )


def spanning_links(
    profiles: DataFrame,
    key: str,
    group_col: str,
    threshold: float,
    recall: float = 1.0,
    bucket_size: int | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of the correlation graph.

    Two profiles are adjacent if their correlation is at least ``threshold``. Only profiles with the
    same ``group_col`` are compared, and identical profiles are deduplicated to one representative.
    A tile emits at most one edge per profile, regardless of how many pairs match. With ``recall``
    below 1, profiles must also share an LSH bucket, which avoids quadratic work.
    """

    def find_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        node_ids = pa.chunked_array(
            left[key].chunks + right[key].chunks, left[key].type
        )
        corr_chunks = _chunked_matmul(as_matrix(left), as_matrix(right))
        roots = _component_roots(
            np.vstack([corr >= threshold for _, corr in corr_chunks])
        )
        connected = np.flatnonzero(roots >= 0)
        connected = connected[connected < len(left)] if left is right else connected
        return pa.table(
            {"a": node_ids.take(connected), "b": node_ids.take(roots[connected])}
        )

    dedup_keys = [group_col, "profile"]
    unique = checkpoint_to_scratch(
        profiles.groupBy(*dedup_keys).agg(F.min(key).alias(key))
    )
    key_map = salted_join(
        profiles, unique.withColumnRenamed(key, "b"), dedup_keys, spread_by=[key]
    )

    block_size = block_size or _choose_block_size(
        unique, unique.count() ** 2 // 2, MAX_LINK_BLOCK
    )
    if recall < 1:
        bands = Bands.for_search(unique, threshold, recall, bucket_size)
        bucket_cols = [group_col, "band", "bucket"]
        blocks = _replicate_to_all_blocks(
            bands.place(unique), bucket_cols, key, block_size
        )
    else:
        bucket_cols = [group_col]
        blocks = replicate_to_candidate_blocks(
            unique, group_col, key, block_size, threshold
        )
    edges = _compare_block_pairs(blocks, bucket_cols, find_edges, "a string, b string")
    return edges.union(key_map.select(key, "b")).filter(col("a") != col("b"))


def as_matrix(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``profile`` column to a matrix with one row per profile."""
    values = pc.list_flatten(block["profile"]).to_numpy(zero_copy_only=False)
    return values.reshape(len(block), -1) if len(block) else np.empty((0, 0))


def replicate_to_candidate_blocks(
    profiles: DataFrame, group_col: str, key: str, block_size: int, threshold: float
) -> DataFrame:
    """Assign each profile a ``block`` and emit it per ``partner`` block that may hold a match."""
    cell_counts = checkpoint_to_scratch(
        _block_counts(profiles, [group_col], block_size, "n_cells")
    )
    cells = Cells.around(profiles, cell_counts.agg(F.max("n_cells")).first()[0] or 1)
    assigned_df = checkpoint_to_scratch(
        salted_join(profiles, cell_counts, [group_col], spread_by=[key])
        .withColumn("cells", cells.in_reach(lit(float(threshold)), col("n_cells")))
        .withColumn("cell", col("cells")[0])
    )
    # Split oversized cells into several blocks. There are few cells, so this map stays small.
    counts = _block_counts(assigned_df, [group_col, "cell"], block_size, "n").groupBy(
        group_col
    )
    layout = counts.agg(
        map_from_entries(collect_list(struct("cell", "n"))).alias("parts")
    )

    def block_count(cell_col: str) -> Column:
        return try_element_at("parts", col(cell_col))

    def pack_id(cell_col: str, block_index: Column) -> Column:
        return shiftleft(col(cell_col).cast("long"), 32) + block_index

    return (
        salted_join(assigned_df, layout, [group_col], spread_by=[key])
        .withColumn("block", pack_id("cell", _block_id(key, block_count("cell"))))
        .withColumn("other_cell", explode("cells"))
        .withColumn("part", _explode_block_ids(block_count("other_cell")))
        .select(
            *profiles.columns,
            "block",
            pack_id("other_cell", col("part")).alias("partner"),
        )
    )


def _replicate_to_all_blocks(
    df: DataFrame, bucket_cols: Sequence[str], key: str, block_size: int
) -> DataFrame:
    """Assign each profile a ``block`` and emit it once per ``partner`` block in its bucket."""
    oversized = _block_counts(df, bucket_cols, block_size, "n_blocks").filter(
        col("n_blocks") > 1
    )
    n_blocks = coalesce("n_blocks", lit(1))
    return (
        salted_join(df, oversized, bucket_cols, spread_by=[key], how="left")
        .withColumn("block", _block_id(key, n_blocks))
        .withColumn("partner", _explode_block_ids(n_blocks))
    )


def _block_counts(
    df: DataFrame, keys: Sequence[str], block_size: int, count_col: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        ceil(count("*") / block_size).cast("int").alias(count_col)
    )


def _compare_block_pairs(
    blocks: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each block pair. Diagonal tiles pass the same object as both sides."""
    block_cols = ("block", "partner")
    tiles = blocks.withColumns(
        {"row": least(*block_cols), "column": greatest(*block_cols)}
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        row, column = tile["row"][0], tile["column"][0]
        if row == column:
            return compare(tile, tile)
        left, right = (
            tile.filter(pc.equal(tile["block"], block_id)) for block_id in (row, column)
        )
        if not (len(left) and len(right)):
            # One block is empty. Return an empty table that still has the output schema.
            return compare(tile[:1], tile[:1])[:0]
        return compare(left, right)

    tile_key = [*bucket_cols, "row", "column"]
    return (
        spread(tiles, *tile_key).groupBy(*tile_key).applyInArrow(compare_tile, schema)
    )


def _choose_block_size(df: DataFrame, n_pairs: int, max_size: int) -> int:
    """Return the largest allowed block size that still yields one tile per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(MIN_BLOCK, min(max_size, math.isqrt(n_pairs // cores)))


def _block_id(key: str, n_blocks: Column) -> Column:
    return pmod(xxhash64(key), n_blocks).cast("int")


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _chunked_matmul(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute ``left @ right.T`` in row chunks, yielding ``(start_row, chunk)``."""
    for start in range(0, len(left) if len(right) else 0, ROWS_PER_PRODUCT):
        yield start, left[start : start + ROWS_PER_PRODUCT] @ right.T


def _top_n_per_row(
    left: np.ndarray, right: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return rows, columns and values of the top ``n`` entries per row of ``left @ right.T``."""
    n = min(n, len(right))
    columns = np.empty((len(left), n), dtype=np.int64)
    values = np.empty((len(left), n))
    for start, chunk in _chunked_matmul(left, right):
        corr = chunk.round(TIE_DECIMALS)
        rows = np.arange(len(corr))
        for rank in range(n):
            best_cols = corr.argmax(axis=1)
            columns[start + rows, rank], values[start + rows, rank] = (
                best_cols,
                corr[rows, best_cols],
            )
            corr[rows, best_cols] = -np.inf
    return np.repeat(np.arange(len(left)), n), columns.ravel(), values.ravel()


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Find the connected components of a bipartite adjacency matrix.

    Returns the component's root row for each row and then each column, or -1 for isolated nodes.
    """
    row_roots, column_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return np.concatenate([row_roots, column_roots])
