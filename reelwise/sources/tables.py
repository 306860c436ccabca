"""Output tables with atomic overwrites, appends and upserts on plain Parquet.

Each commit is a new numbered directory, and readers see only directories with a ``_SUCCESS``
marker. An interrupted write therefore leaves the previous version readable, and writes with a
batch name are idempotent. A table supports only one writer at a time.

This module never deletes files. Overwritten or compacted commits are needed only to detect retries
of old batches, and a retention policy may remove them once those batches cannot be replayed.
"""

import re
from collections.abc import Sequence
from functools import cache, partial, reduce
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from reelwise.operators.joins import filter_by_keys
from reelwise.sources import files
from reelwise.sources.workspace import releasing_shuffles

# Each commit adds read overhead, so compact when more than this many have a similar size.
COMPACT_AFTER = 8

_FULL = "full"
_PART = "part"
# A compaction commit of kind "since12" supersedes all preceding commits numbered 12 or higher.
_SINCE = "since"
_FOLDER_NAME = re.compile(rf"(\d+)-[0-9a-f]+-({_FULL}|{_PART}|{_SINCE}\d+)-(.*)")


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str
    folder: str


class Table:
    """A versioned Parquet table: the latest full snapshot plus subsequent incremental batches.

    With a ``key`` of non-null columns, added rows are upserted by key, and a row whose boolean
    ``tombstone`` column is true deletes that key. With a ``schema``, reading before the first
    write returns an empty DataFrame. Rows are sorted by the ``order`` columns, which default to
    the key, so that lookups on the leading column benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        tombstone: str | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.tombstone = tombstone
        self.order = list(order or key)
        self._finished: set[str] = set()
        self._size_of = cache(partial(files.size_of, spark))

    def replace(
        self, df: DataFrame, batch: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _FULL, batch, partition_by)

    def add(self, data: DataFrame | list[DataFrame], batch: str) -> None:
        """Append a named batch. In a keyed table, the batch is upserted and must have unique keys.

        A large batch may be passed as a list of DataFrames, each already range-partitioned by the
        table's sort columns. They are written sequentially and committed atomically.
        """
        if not batch:
            raise ValueError(
                "An added batch needs a name, so that a retry can be recognised."
            )
        self._write(data, _PART, batch, ())

    def batches(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return [commit.batch for commit in self._writes() if commit.batch]

    def batches_after(self, applied: Sequence[str]) -> list[str]:
        """Return the batches committed after the last one ``applied`` to a downstream table."""
        applied_set = set(applied)
        return list(
            takewhile(lambda batch: batch not in applied_set, reversed(self.batches()))
        )[::-1]

    def began_with(self, batch: str) -> bool:
        """Return whether the table has no commits before this batch."""
        return not self._live_writes(before=batch)

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` the given batch.

        ``matching`` contains distinct column values to filter on. In a keyed table, its columns
        must be part of the key, because the filter runs before row versions are deduplicated.
        """
        live_commits = self._live_writes(before)
        if not live_commits:
            return self._empty()
        if self.key and len(live_commits) > 1:
            df = self._newest_per_key(live_commits, matching)
        else:
            df = (
                self._scan(live_commits)
                if matching is None
                else self._only(self._scan(live_commits), matching)
            )
        return df.filter(~col(self.tombstone)) if self.tombstone else df

    def row_versions(self) -> int:
        """Count the rows scanned by a full read, including superseded versions."""
        live_commits = self._live_writes()
        return self._scan(live_commits).count() if live_commits else 0

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by a single batch."""
        commits = [commit for commit in self._writes() if commit.batch == batch]
        if not commits:
            raise KeyError(f"{self.path} has no batch {batch!r}.")
        return self._scan(commits)

    def compact(self, after: int = COMPACT_AFTER) -> None:
        """Run size-tiered compaction on the most recent commits.

        A commit is merged with all later ones if there are at least ``after`` of them and their
        total size is at least its own. This limits write amplification: a large base is not
        rewritten until an equal amount of data has been added.
        """
        live_commits = self._live_writes()
        for start in range(len(live_commits) - after):
            base_size, *delta_sizes = (
                self._size_of(commit.folder) for commit in live_commits[start:]
            )
            if base_size <= sum(delta_sizes):
                self._write(
                    self._merged(live_commits, start),
                    f"{_SINCE}{live_commits[start].number}",
                    "",
                    (),
                )
                return

    def _merged(self, commits: list[_Commit], start: int) -> DataFrame:
        """Merge ``commits[start:]``, retaining tombstones unless the first commit is included."""
        if start == 0:
            df = self.read()
        else:
            df = (
                self._newest_per_key(commits[start:])
                if self.key
                else self._scan(commits[start:])
            )
        return df if self.order else df.hint("rebalance")

    def _write(
        self,
        data: DataFrame | list[DataFrame],
        kind: str,
        batch: str,
        partition_by: Sequence[str],
    ) -> None:
        commits = self._writes()
        if batch and any(commit.batch == batch for commit in commits):
            return
        commit_number = commits[-1].number + 1 if commits else 0
        attempt_id = uuid4().hex[:8]
        commit_dir = f"{self.path}/{commit_number:06d}-{attempt_id}-{kind}-{quote(batch, safe='')}"
        if not isinstance(data, list):
            data = [data.repartitionByRange(*self.order) if self.order else data]
        for part_number, part_df in enumerate(data, 1):
            sorted_df = (
                part_df.sortWithinPartitions(*self.order) if self.order else part_df
            )
            writer = sorted_df.write.mode("append").option(
                files.SUCCESS_MARKER_SETTING, part_number == len(data)
            )
            with releasing_shuffles(part_df.sparkSession):
                writer.partitionBy(*partition_by).parquet(commit_dir)
        self.schema = self.schema or data[0].schema

    def _writes(self) -> list[_Commit]:
        self._finished = set(
            files.list_completed_folders(self.spark, self.path, self._finished)
        )
        commits = []
        for name in self._finished:
            if match := _FOLDER_NAME.fullmatch(name):
                commit_number, kind, batch = match.groups()
                commits.append(
                    _Commit(
                        int(commit_number), kind, unquote(batch), f"{self.path}/{name}"
                    )
                )
        return sorted(commits)

    def _live_writes(self, before: str | None = None) -> list[_Commit]:
        live_commits: list[_Commit] = []
        for commit in self._writes():
            if commit.batch == before:
                break
            if commit.kind != _PART:
                first_superseded = (
                    0 if commit.kind == _FULL else int(commit.kind.removeprefix(_SINCE))
                )
                live_commits = [c for c in live_commits if c.number < first_superseded]
            live_commits.append(commit)
        return live_commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(commit.folder for commit in commits))

    def _empty(self) -> DataFrame:
        if not self.schema:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _only(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        return filter_by_keys(df, matching, sorted_by=next(iter(self.order), None))

    def _newest_per_key(
        self, commits: list[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        The oldest commit usually holds most of the table, so unfiltered reads anti-join it
        against later commits instead of aggregating it.
        """
        base_commit, *delta_commits = commits
        commits_to_dedupe = delta_commits if matching is None else commits
        commit_dfs = (
            self._scan([c]).withColumn("_number", lit(c.number))
            for c in commits_to_dedupe
        )
        versions_df = reduce(DataFrame.unionByName, commit_dfs)
        columns = versions_df.columns[:-1]
        if matching is not None:
            versions_df = self._only(versions_df, matching)
        if len(commits_to_dedupe) > 1:
            values = struct(*(name for name in columns if name not in self.key))
            latest_df = versions_df.groupBy(*self.key).agg(
                max_by(values, "_number").alias("_newest")
            )
            versions_df = latest_df.select(*self.key, "_newest.*")
        if matching is not None:
            return versions_df.select(*columns)
        unchanged_df = self._scan([base_commit]).join(
            self._scan(delta_commits), self.key, "left_anti"
        )
        return unchanged_df.select(*columns).union(versions_df.select(*columns))


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table."""
    table = Table(df.sparkSession, path)
    table.replace(df, partition_by=partition_by)
    return table.read()
