"""Keyed tables on plain Parquet with atomic upserts.

Parquet has no transactions, so nothing is rewritten in place. Each upsert commits a new version::

    <root>/equities_monthly/00000001-snapshot/year=2024/     full table, by year and series
    <root>/equities_monthly/00000002-changes/year=2024/      rows changed by a single upsert
    <root>/equities_monthly/00000010-compaction/year=2024/   full partition with changes merged in

An upsert reads only the partitions its batch affects and writes only new or changed rows, so a full
reload writes just the revisions, if any. Partitions are compacted individually after several change
commits to keep reads cheap. Rows are never deleted, and a table must have one writer at a time.
"""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import nullcontext
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_set,
    crc32,
    explode,
    lit,
    make_date,
    max_by,
    struct,
)

from monthwise.operators.merge import get_changed_rows, check_keys, upsert
from monthwise.operators.reshape import stack, union_all
from monthwise.operators.series import series_date_ranges
from monthwise.schemas import ALL_TABLES, EQUITIES, MONTHLY_TABLES, MonthlyTable, Table
from monthwise.scratch import cached, new_scratch_path
from monthwise.session import run_concurrently
from monthwise.sources.bucketed import (
    find_latest_copy,
    read_bucketed,
    list_superseded_copies,
    write_bucketed,
)
from monthwise.sources.commits import (
    CHANGES,
    COMPACTION,
    SNAPSHOT,
    CommitFolder,
    CommitHistory,
    Partitions,
    list_committed_folders,
)
from monthwise.sources.filesystem import ensure_folder
from monthwise.sources.tables import (
    Source,
    empty_table,
    has_table,
    read_table,
    table_path,
)
from monthwise.sources.versions import all_versions, committed_versions, write_version

log = logging.getLogger(__name__)

CHANGES_PER_PARTITION = 8
# Rebuild a bucketed copy once later commits exceed this fraction of its row count.
MAX_LAG = 0.1
# For batches with up to this many series, push the keys down to the scan as IN filters.
MAX_NAMED_KEYS = 200
# Longest IN list that Spark pushes down to Parquet as per-value page filters.
KEYS_PER_LIST = 10
# Tables with frequent series lookups, for which each commit also writes a series index.
WITH_DIRECTORY = (EQUITIES,)
# Subfolders for a commit's series index and a table's bucketed copies. Spark scans skip both.
DIRECTORY, BUCKETS = "_directory", "_buckets"


class Warehouse(Mapping[str, DataFrame]):
    """Versioned tables under ``root``. The constructor checks that the folder is accessible.

    A table without commits falls back to the read-only ``seed``, or starts empty. A warehouse maps
    table names to their current DataFrames, so it can be the ``source`` of any job.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, seed: Source | None = None
    ):
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "warehouse")
            if root is None
            else str(root).rstrip("/")
        )
        self.seed = {} if seed is None else seed
        self._listings: dict[str, list[CommitFolder]] = {}
        ensure_folder(spark, self.root)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read({table.name: table for table in ALL_TABLES}[name])

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in ALL_TABLES)

    def __len__(self) -> int:
        return len(ALL_TABLES)

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the table's current state. Later upserts do not affect the returned DataFrame.

        If ``partitions`` (years, for a monthly table) is given, all others are pruned and their
        files never opened. Reads covering most of the table use its bucketed copy, if any.
        """
        history = self._history(table)
        folders = history.holding(partitions)
        copy = (
            find_latest_copy(self.spark, self._copies(table))
            if history.is_most(folders)
            else None
        )
        if copy:
            newer_folders = [folder for folder in folders if copy.lacks(folder.commit)]
            if not history.is_most(newer_folders):
                revisions_df = (
                    self._scan(table, newer_folders) if newer_folders else None
                )
                df = read_bucketed(self.spark, table, copy, revisions_df)
                return filter_to_partitions(df, table, partitions)
        return self._assemble(table, history, partitions)

    def read_stacked(
        self, years: Mapping[MonthlyTable, Partitions] | None = None
    ) -> DataFrame:
        """Union the three monthly tables under a common schema, optionally filtered by year."""
        return stack({t: self.read(t, (years or {}).get(t)) for t in MONTHLY_TABLES})

    def directory(self, table: MonthlyTable) -> DataFrame:
        """Return the series index: each stored series with its ``first_date`` and ``last_date``.

        Reads the index stored with the latest commit. Commits without one (e.g. the job failed
        right after committing) are scanned directly, so the result is never stale.
        """
        history, date_dfs = self._history(table), []
        if not history.commits:
            return series_date_ranges(self._seeded(table), [table.series])
        for commit in history.commits:
            path = next(committed_versions(self.spark, f"{commit}/{DIRECTORY}"), None)
            if path is None:
                commit_folders = [
                    folder for folder in history.live if folder.commit == commit
                ]
                date_dfs.append(self._scan(table, commit_folders).select(*table.keys))
                continue
            schema = f"{table.series} string, first_date date, last_date date"
            index_df = self.spark.read.schema(schema).parquet(path)
            if not date_dfs:
                return index_df
            date_bounds = explode(array("first_date", "last_date")).alias("period_date")
            date_dfs.append(index_df.select(table.series, date_bounds))
            break
        return series_date_ranges(union_all(date_dfs), [table.series])

    def parquet_paths(self, table: Table) -> list[str]:
        """Return paths with exactly the table's keys, possibly duplicated, or [] if unknown."""
        paths = [folder.path for folder in self._history(table).live]
        if (
            paths
            or isinstance(self.seed, Mapping)
            or not has_table(self.spark, self.seed, table)
        ):
            return paths
        return [table_path(self.seed, table)]

    def upsert(
        self,
        table: Table,
        batch_df: DataFrame,
        prepared: bool = False,
        n_rows: int | None = None,
    ) -> int:
        """Upsert a batch with all or some of the table's columns and return its row count.

        Null or duplicate keys raise ``InvalidKeysError`` before anything is written. A batch with
        no changes creates no commit. Set ``prepared`` to skip validation and caching if the batch
        is already cached with unique, non-null keys. Also passing ``n_rows`` skips the count.
        """
        with nullcontext() if prepared else cached(batch_df):
            if not prepared:
                n_rows = check_keys(batch_df, table.keys)
            elif n_rows is None:
                n_rows = batch_df.count()
            if n_rows:
                self._apply(table, batch_df)
        log.info("%s: %d rows upserted", table.name, n_rows)
        return n_rows

    def upsert_all(
        self,
        batches: Mapping[Table, DataFrame],
        prepared: bool = False,
        n_rows: Mapping[Table, int] | None = None,
    ) -> dict[str, int]:
        """Upsert tables concurrently, in separate commits, and return row counts by table name."""
        upserts = {
            table.name: partial(
                self.upsert, table, batch_df, prepared, (n_rows or {}).get(table)
            )
            for table, batch_df in batches.items()
        }
        return run_concurrently(self.spark, upserts)

    def put(self, table: Table, changed_df: DataFrame) -> None:
        """Commit complete rows with unique keys, without comparing them to the stored rows.

        Intended for callers that have already read the stored rows. Cache ``changed_df`` first.
        """
        affected_partitions = get_partitions(changed_df, table)
        if not affected_partitions:
            return
        history = self._history(table)
        n_changes = history.n_changes()
        to_compact = {
            p for p in affected_partitions if n_changes[p] >= CHANGES_PER_PARTITION
        }
        if to_compact == affected_partitions or not history.commits:
            self._rewrite(table, history, affected_partitions, changed_df)
            return
        self._commit(table, changed_df, CHANGES)
        if to_compact:
            self._rewrite(table, self._history(table), to_compact)

    def compact(self, table: Table) -> int:
        """Force compaction of all partitions with change commits and return the partition count."""
        history = self._history(table)
        changed_partitions = set(history.n_changes())
        if changed_partitions:
            self._rewrite(table, history, changed_partitions)
        return len(changed_partitions)

    def bucket(
        self, table: MonthlyTable, n_buckets: int, max_lag: float = MAX_LAG
    ) -> None:
        """Create or refresh a copy of the table that is bucketed and sorted by series.

        Shuffling once here avoids a shuffle in every per-series analysis, with one task per bucket.
        Only rows from later commits still need a shuffle, so the copy is rebuilt only once they
        exceed ``max_lag`` times its row count.
        """
        if not self._history(table).commits:
            self._commit(table, self._seeded(table), SNAPSHOT)
        history = self._history(table)
        folder = self._copies(table)
        copy = find_latest_copy(self.spark, folder)
        if copy and copy.n_buckets == n_buckets:
            revisions_df = self._scan(
                table, [f for f in history.live if copy.lacks(f.commit)]
            )
            if (
                revisions_df.count()
                <= max_lag * read_bucketed(self.spark, table, copy).count()
            ):
                return
        write_bucketed(
            self._assemble(table, history), table, folder, history.commits[0], n_buckets
        )

    def superseded_folders(self, table: Table) -> list[str]:
        """List folders that new readers no longer need, for a storage retention policy to expire.

        Readers list every commit since the last snapshot, so expiring these also speeds up listing.
        """
        history = self._history(table)
        versions = all_versions(self.spark, self._folder(table))
        if not history.commits:
            return []
        # Retain the snapshot even if fully superseded: it marks where readers stop listing commits.
        retained = {history.commits[-1], *(folder.commit for folder in history.live)}
        older_versions = versions[: versions.index(history.commits[0])]
        partition_paths = [
            folder.path for folder in history.superseded if folder.commit in retained
        ]
        copies = list_superseded_copies(self.spark, self._copies(table))
        return sorted(
            [
                *(path for path in older_versions if path not in retained),
                *partition_paths,
                *copies,
            ]
        )

    def _apply(self, table: Table, batch_df: DataFrame) -> None:
        history = self._history(table)
        if not history.commits:
            self._commit(
                table, upsert(self._seeded(table), batch_df, table.keys), SNAPSHOT
            )
            return
        partitions, key_filter = get_pruning_filters(batch_df, table)
        existing_df = self._assemble(table, history, partitions).filter(key_filter)
        with cached(get_changed_rows(existing_df, batch_df, table.keys)) as changed_df:
            self.put(table, changed_df)

    def _rewrite(
        self,
        table: Table,
        history: CommitHistory,
        partitions: Collection[int | None],
        changed_df: DataFrame | None = None,
    ) -> None:
        target_partitions = partitions if history.can_rewrite_only(partitions) else None
        df = self._assemble(table, history, target_partitions)
        merged_df = df if changed_df is None else upsert(df, changed_df, table.keys)
        self._commit(
            table, merged_df, SNAPSHOT if target_partitions is None else COMPACTION
        )

    def _assemble(
        self, table: Table, history: CommitHistory, partitions: Partitions = None
    ) -> DataFrame:
        if not history.commits:
            return filter_to_partitions(self._seeded(table), table, partitions)
        folders = history.holding(partitions)
        df = self._scan(table, [folder for folder in folders if folder.is_whole])
        change_folders = [folder for folder in folders if not folder.is_whole]
        if change_folders:
            changes_df = self._scan(table, change_folders)
            unchanged_df = df.join(changes_df, list(table.keys), "left_anti").select(
                df.columns
            )
            needs_dedup = len({folder.commit for folder in change_folders}) > 1
            df = unchanged_df.unionByName(
                _latest_rows_per_key(changes_df, table) if needs_dedup else changes_df
            )
        if any(folder.partition is None for folder in folders):
            return filter_to_partitions(df, table, partitions)
        return df

    def _scan(self, table: Table, folders: list[CommitFolder]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        return self.spark.read.schema(table.schema).parquet(
            *(folder.path for folder in folders)
        )

    def _seeded(self, table: Table) -> DataFrame:
        """Read a table's seed data. Feeds and lookup tables must exist; others may start empty."""
        if table in MONTHLY_TABLES:
            in_seed = has_table(self.spark, self.seed, table)
        else:
            in_seed = table in ALL_TABLES
        if not in_seed:
            return empty_table(self.spark, table)
        return read_table(self.spark, self.seed, table)

    def _history(self, table: Table) -> CommitHistory:
        folders = []
        for path in reversed(all_versions(self.spark, self._folder(table))):
            # Commits are immutable, so their listings can be cached.
            listing = self._listings.get(path) or list_committed_folders(
                self.spark, table, path
            )
            if listing:
                folders += self._listings.setdefault(path, listing)
                if path.endswith(SNAPSHOT):
                    break
        return CommitHistory(folders)

    def _commit(self, table: Table, df: DataFrame, kind: str) -> None:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in table.schema)
        )
        if table.partitioning:
            # Rebalancing splits large partitions across tasks without range partitioning's sampling.
            partition_col = table.partitioning.name
            rebalanced_df = typed_df.withColumn(
                partition_col, _partition_number(table)
            ).hint("rebalance", partition_col)
            writer = rebalanced_df.sortWithinPartitions(
                partition_col, *table.keys
            ).write.partitionBy(partition_col)
        else:
            writer = (
                typed_df.hint("rebalance", *table.keys)
                .sortWithinPartitions(*table.keys)
                .write
            )
        commit = write_version(
            self.spark, writer.format("parquet"), self._folder(table), kind
        )
        if table in WITH_DIRECTORY:
            index_writer = (
                self.directory(table).sortWithinPartitions(table.series).write
            )
            write_version(
                self.spark,
                index_writer.format("parquet"),
                f"{commit}/{DIRECTORY}",
                "series",
            )

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _copies(self, table: Table) -> str:
        return f"{self._folder(table)}/{BUCKETS}"


def get_partitions(df: DataFrame, table: Table) -> set[int | None]:
    """Collect the distinct partition values in ``df``, bounded by the number of years or shards."""
    return {
        value for (value,) in df.select(_partition_number(table)).distinct().collect()
    }


def get_pruning_filters(batch_df: DataFrame, table: Table) -> tuple[list[int], Column]:
    """Return the batch's partitions and a predicate covering all its leading key values.

    Files are sorted by the leading key, so the predicate lets scans skip pages and row groups.
    Small batches use IN lists, as their few series may be scattered across the sort order. Larger
    batches use a min/max range.
    """
    leading_key = col(table.keys[0])
    partition = _partition_number(table)
    aggs = [
        collect_set(partition),
        F.min(leading_key),
        F.max(leading_key),
        approx_count_distinct(leading_key),
    ]
    partitions, min_key, max_key, approx_n_keys = batch_df.agg(*aggs).first()
    if min_key != max_key and approx_n_keys <= MAX_NAMED_KEYS:
        keys = [
            key
            for (key,) in batch_df.select(leading_key)
            .distinct()
            .take(MAX_NAMED_KEYS + 1)
        ]
        if len(keys) <= MAX_NAMED_KEYS:
            key_chunks = (
                keys[i : i + KEYS_PER_LIST] for i in range(0, len(keys), KEYS_PER_LIST)
            )
            return partitions, reduce(or_, map(leading_key.isin, key_chunks))
    return partitions, leading_key.between(min_key, max_key)


def filter_to_partitions(
    df: DataFrame, table: Table, partitions: Partitions
) -> DataFrame:
    """Filter ``df`` to the given partitions. Unpartitioned tables are returned unfiltered."""
    if partitions is None or table.partitioning is None:
        return df
    if partitions and table.partitioning.shards is None:
        # A range on the raw date is pushed down to Parquet or JDBC; a filter on year(date) is not.
        first_year = min(partitions)
        last_year = max(partitions)
        date_col = col(table.partitioning.column)
        df = df.filter(
            date_col.between(_year_start(first_year), _year_start(last_year + 1) - 1)
        )
        if len(set(partitions)) > last_year - first_year:
            return df
    return df.filter(_partition_number(table).isin(list(partitions)))


def _year_start(year: int) -> Column:
    return make_date(lit(year), lit(1), lit(1))


def _partition_number(table: Table) -> Column:
    spec = table.partitioning
    if spec is None:
        return lit(None).cast("int")
    return (
        F.year(spec.column) if spec.shards is None else crc32(spec.column) % spec.shards
    )


def _latest_rows_per_key(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return the most recently committed row for each key. File paths sort in commit order."""
    latest_row = max_by(struct(*table.schema.names), "_metadata.file_path").alias("row")
    # Select keys from the grouping columns so that filters on them are still pushed down.
    cols = (
        name if name in table.keys else f"row.{name}" for name in table.schema.names
    )
    return (
        changes_df.select("*", "_metadata")
        .groupBy(*table.keys)
        .agg(latest_row)
        .select(*cols)
    )
