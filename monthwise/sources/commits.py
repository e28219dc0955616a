"""Resolve which commit folders of a warehouse table contain its current rows."""

from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from monthwise.schemas import Table
from monthwise.sources.filesystem import list_names
from monthwise.sources.versions import COMMIT_MARKER

# Commit types: the full table, fully rewritten partitions, or only the rows changed by an upsert.
SNAPSHOT = "snapshot"
COMPACTION = "compaction"
CHANGES = "changes"

# Partition values to select, or ``None`` for all partitions.
Partitions = Collection[int] | None


class CommitFolder(NamedTuple):
    """The files of one commit and ``partition``. An unpartitioned folder may contain any rows."""

    commit: str
    partition: int | None
    path: str

    @property
    def is_whole(self) -> bool:
        """Whether this folder is a full rewrite that supersedes its partition's earlier folders."""
        return not self.commit.endswith(CHANGES)


def list_committed_folders(
    spark: SparkSession, table: Table, commit: str
) -> list[CommitFolder] | None:
    """Return a table version's folders using a single listing, or ``None`` if it is uncommitted."""
    names = list_names(spark, commit)
    if COMMIT_MARKER not in names:
        return None
    prefix = f"{table.partitioning.name}=" if table.partitioning else None
    partition_dirs = [name for name in names if prefix and name.startswith(prefix)]
    folders = [
        CommitFolder(commit, int(name[len(prefix) :]), f"{commit}/{name}")
        for name in partition_dirs
    ]
    return folders or [CommitFolder(commit, None, commit)]


class CommitHistory:
    """A table's ``commits`` back to its last snapshot, newest first, and their ``live`` folders.

    A folder is live until its partition is fully rewritten.
    """

    def __init__(self, newest_first: Sequence[CommitFolder]) -> None:
        self.commits = list(dict.fromkeys(folder.commit for folder in newest_first))
        self.live = []
        self.superseded = []
        rewritten = set()
        for folder in newest_first:
            (self.superseded if folder.partition in rewritten else self.live).append(
                folder
            )
            if folder.is_whole:
                rewritten.add(folder.partition)

    def holding(self, partitions: Partitions) -> list[CommitFolder]:
        """Return the live folders that may contain rows from ``partitions``."""
        if partitions is None:
            return self.live
        return [
            f for f in self.live if f.partition is None or f.partition in partitions
        ]

    def is_most(self, folders: Collection[CommitFolder]) -> bool:
        """Return whether ``folders`` include more than half of the live full-partition folders."""
        return 2 * sum(f.is_whole for f in folders) > sum(f.is_whole for f in self.live)

    def n_changes(self) -> Counter[int | None]:
        """Count the upserts to each partition since its last full rewrite."""
        return Counter(folder.partition for folder in self.live if not folder.is_whole)

    def can_rewrite_only(self, partitions: Collection[int | None]) -> bool:
        """Return whether ``partitions`` can be rewritten without rewriting the full table.

        At least one other partition must exist, and no live folder may be unpartitioned, since it
        could mix rows from several partitions.
        """
        live_partitions = {folder.partition for folder in self.live}
        return None not in live_partitions and not live_partitions <= set(partitions)
