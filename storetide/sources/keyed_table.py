"""Atomic, idempotent upserts on plain Parquet."""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from storetide.functions import sum_columns
from storetide.session import persisted
from storetide.sources.folders import (
    iter_child_names,
    has_success_marker,
    create_marker_writer,
)
from storetide.sources.scratch import FolderTracker
from storetide.sources.tables import create_empty_table

# Captures a folder's last version and, for compacted folders, its compaction level and first version.
_FOLDER_PATTERN = re.compile(r"(\d+)-(?:changes|merged(\d+)-(\d+))-[0-9a-f]+")


class _VersionFolder(NamedTuple):
    path: str
    first: int
    last: int
    merges: int


class KeyedTable:
    """A single-writer, merge-on-read table with monotonically increasing versions.

    Each version writes only the changed rows to a new folder, which becomes visible once Spark writes its success
    marker, so commits are atomic. Readers take the latest row per key. To limit read amplification, every
    ``merge_every`` folders at the same level are compacted into one, so each row is rewritten only a few times and
    full rewrites are rare. Superseded folders written by this instance are deleted at the next compaction. Those from
    earlier runs are no longer read and are left to a retention policy.

    ``split_by`` is a date or integer partition expression derived from the key. Each value gets its own subfolder,
    which lets selective reads prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        split_by: Column | None = None,
        merge_every: int = 16,
    ) -> None:
        if merge_every < 2:
            raise ValueError(f"a merge needs at least two folders, got {merge_every}")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = f"{schema}, version bigint, deleted boolean"
        self._split_by = split_by
        self._merge_every = merge_every
        self._empty = create_empty_table(spark, schema)
        self._values = [name for name in self._empty.columns if name not in self.keys]
        self._own = FolderTracker(spark)
        self._superseded: list[str] = []

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        folders = self._live_folders()
        return folders[0].last if folders else None

    def has(self, version: int) -> bool:
        """Return whether the latest committed version is at least ``version``."""
        latest_version = self.version()
        return latest_version is not None and latest_version >= version

    def read(
        self,
        *,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` a recent version.

        ``where`` and ``matching`` (a semi-join) are applied before the shuffle that selects the latest row per key.
        If they keep a row, they must therefore keep all later versions of its key, as predicates on the key do.
        For a partitioned table, ``matching`` must include the columns used by the partition expression.
        """
        latest_df = self._newest(self._live_folders(before), where, matching)
        return latest_df.filter(~col("deleted")).select(*self._empty.columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a recent committed version, including their ``deleted`` flag."""
        for name in iter_child_names(
            self.spark, self.path, f"{version:020d}-changes-*"
        ):
            if has_success_marker(self.spark, f"{self.path}/{name}"):
                return self._scan([f"{self.path}/{name}"]).drop("version")
        raise LookupError(f"{self.path} has no version {version}")

    def commit(self, version: int, df: DataFrame) -> bool:
        """Upsert ``df``, which must have one row per key. Rows with ``deleted`` set to true delete their key.

        If the table has already reached ``version``, treat the call as a replay: write nothing and return False.
        """
        if version < 0:
            raise ValueError(f"versions start at 0, got {version}")
        active_folders = self._live_folders()
        if active_folders and active_folders[0].last >= version:
            return False
        self._merge(active_folders)
        self._write(version, "changes", df)
        return True

    def add(
        self, version: int, increments: DataFrame, derived_cols: Sequence[Column] = ()
    ) -> bool:
        """Add ``increments`` to the stored counters and upsert the totals, with ``derived_cols`` computed from them.

        Keys must not be null.
        """
        counter_cols = [name for name in increments.columns if name not in self.keys]
        with persisted(increments):
            existing_df = self.read(matching=increments.select(*self.keys)).select(
                *increments.columns
            )
            totals_df = (
                existing_df.unionByName(increments)
                .groupBy(*self.keys)
                .agg(*sum_columns(*counter_cols))
            )
            return self.commit(version, totals_df.select("*", *derived_cols))

    def _current(self, column: str) -> Column:
        """Return the aggregate expression that resolves a column's current value across a key's versions."""
        return max_by(column, "version")

    def _newest(
        self,
        folders: Sequence[_VersionFolder],
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row in ``folders`` for each selected key, including tombstones."""
        paths = [folder.path for folder in folders]
        if paths and matching is not None and self._split_by is not None:
            # Collects one row per partition, so the result is bounded by the number of dates.
            partitions = {
                f"part={part}"
                for (part,) in matching.select(self._split_by.cast("string"))
                .distinct()
                .collect()
            }
            pattern = f"{{{','.join(partitions)}}}"
            paths = [
                f"{path}/{name}"
                for path in paths
                if partitions
                for name in iter_child_names(self.spark, path, pattern)
            ]
        df = self._scan(paths)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if matching is not None or len(folders) > 1:
            # Keys are unique within a folder, so map-side aggregation would not help. Repartitioning by
            # the full key also lets Spark apply skew join optimization when part of the key is skewed.
            df = df.repartition(*self.keys)
        if len(folders) > 1:
            agg_exprs = [self._current(name).alias(name) for name in self._values]
            df = df.groupBy(*self.keys).agg(
                *agg_exprs, max_by("deleted", "version").alias("deleted")
            )
        return df

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_table(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merge(self, active_folders: Sequence[_VersionFolder]) -> None:
        """Compact the lowest full level, keeping its folders until the next compaction for in-flight reads."""
        for level in sorted({folder.merges for folder in active_folders}):
            folders = [folder for folder in active_folders if folder.merges == level]
            if len(folders) >= self._merge_every:
                self._write(
                    folders[0].last,
                    f"merged{level + 1}-{folders[-1].first}",
                    self._newest(folders),
                )
                self._own.remove(self._superseded)
                self._superseded = [folder.path for folder in folders]
                return

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        deleted = col("deleted") if "deleted" in df.columns else lit(False)
        typed_cols = [
            col(field.name).cast(field.dataType) for field in self._empty.schema
        ]
        output_df = df.select(
            *typed_cols,
            lit(version).cast("bigint").alias("version"),
            deleted.alias("deleted"),
        )
        partition_cols = [] if self._split_by is None else ["part"]
        if partition_cols:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            output_df = output_df.withColumn("part", self._split_by).hint(
                "rebalance", "part"
            )
        create_marker_writer(output_df).parquet(
            self._own.fresh(f"{self.path}/{version:020d}-{kind}"),
            partitionBy=partition_cols,
        )

    def _live_folders(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the committed folders that together cover each version exactly once, newest first."""
        limit = math.inf if before is None else before
        compacted: list[_VersionFolder] = []
        for folder in self._folders("merged"):
            if folder.last < (
                compacted[-1].first if compacted else limit
            ) and has_success_marker(self.spark, folder.path):
                compacted.append(folder)
        deltas = takewhile(
            lambda folder: not compacted or folder.last > compacted[0].last,
            self._folders("changes"),
        )
        return [
            *(
                folder
                for folder in deltas
                if folder.last < limit and has_success_marker(self.spark, folder.path)
            ),
            *compacted,
        ]

    def _folders(self, kind: str) -> Iterator[_VersionFolder]:
        for name in iter_child_names(self.spark, self.path, f"*-{kind}*"):
            if match := _FOLDER_PATTERN.fullmatch(name):
                yield _VersionFolder(
                    f"{self.path}/{name}",
                    int(match[3] or match[1]),
                    int(match[1]),
                    int(match[2] or 0),
                )


class CounterTable(KeyedTable):
    """A keyed table that stores counter increments and sums them on read, so batches need not read the table."""

    def _current(self, column: str) -> Column:
        return F.sum(column)
