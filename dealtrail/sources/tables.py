"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial data to readers and loses the old data if the
job fails. Instead, every change is a regular Spark write to a new folder, followed by a small
commit file that lists the folders in the new snapshot::

    NAME/data/write=<id>/[partition=value/]*.parquet
    NAME/commits/0000000007.json

Until that file exists, readers see the previous snapshot. This module never deletes data:
``Warehouse.unused_folders`` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealtrail.errors import NotFoundError
from dealtrail.functions.frames import create_literal_df
from dealtrail.functions.joins import skew_join
from dealtrail.sources.files import Folder
from dealtrail.sources.scratch import (
    get_compressed_writer,
    materialize,
    new_scratch_path,
)
from dealtrail.sources.specs import TableSpec, require_schema

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, str | int]
"""Metadata committed atomically with the data, such as the run or micro-batch that wrote it."""


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, str | int] = field(default_factory=dict)


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_commit(commits: Folder, last_seen: _Commit = _Commit()) -> _Commit:
    """Find the latest commit by exponential search from ``last_seen``; versions have no gaps."""
    version, stride = last_seen.version, 1
    while commits.holds(_format_commit_filename(version + stride)):
        version, stride = version + stride, 2 * stride
    while stride := stride // 2:
        if commits.holds(_format_commit_filename(version + stride)):
            version += stride
    if version == last_seen.version:
        return last_seen
    return _Commit(**json.loads(commits.read_text(_format_commit_filename(version))))


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    """Return the partition value in a folder name, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


class StoredTable:
    """A table defined by a spec and stored under a root folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._data = Folder(spark, f"{self.path}/data")
        self._commits = Folder(spark, f"{self.path}/commits")
        self._last_seen = _Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._head().version > 0

    def progress(self) -> CommitMetadata:
        """Return the latest committed value for each progress key."""
        return self._head().progress

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions as sorted strings, without scanning data."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._head().folders}
        )

    def require_declared_schema(self) -> None:
        """Raise ``SchemaMismatchError`` if the stored schema differs from the declared schema."""
        stored_schema = self._head().schema
        if stored_schema:
            require_schema(
                self.spec.name, StructType.fromJson(stored_schema), self.spec.schema
            )

    def writes(self) -> list[str]:
        """Return the current write IDs, oldest first. They identify the table's contents."""
        return list(dict.fromkeys(map(_parse_write_id, self._head().folders)))

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot; later commits don't affect the returned DataFrame.

        If ``since`` is given, partitions whose value is an earlier date are pruned.
        """
        head = self._head()
        min_partition = since.isoformat() if since else ""
        return self._read(
            head,
            [
                path
                for path in head.folders
                if _parse_partition_value(path) >= min_partition
            ],
        )

    def matching(self, keys_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the rows that match ``keys_df`` on the ``on`` columns (default: the table key).

        If the key includes the partition column, ``on`` must include it too.
        The table is filtered without a shuffle if Spark knows that ``keys_df`` is small.
        """
        head = self._head()
        return self._filter(
            head, self._candidate_folders(head, keys_df), keys_df, "left_semi", on
        )

    def replace(
        self,
        df: DataFrame,
        progress: CommitMetadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Only this operation can change the stored schema.

        ``check`` validates the written data before the commit and can abort it by raising.
        """
        head, new_folders = self._head(), self._write(df)
        if check:
            check(self._read(_Commit(), new_folders))
        self._commit(head, new_folders, progress)

    def record(self, progress: CommitMetadata | None) -> None:
        """Create a metadata-only commit for a run that adds no rows."""
        self.require_declared_schema()
        head = self._head()
        self._commit(head, head.folders, progress)

    def append(self, df: DataFrame, progress: CommitMetadata | None = None) -> None:
        """Append ``df`` without reading or rewriting existing rows."""
        head = self._head_accepting(df)
        self._commit(head, head.folders + self._write(df), progress)

    def replace_partitions(
        self, df: DataFrame, progress: CommitMetadata | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        head = self._head_accepting(df)
        new_folders = self._write(df)
        overwritten = set(map(_parse_partition_value, new_folders))
        retained_folders = [
            folder
            for folder in head.folders
            if _parse_partition_value(folder) not in overwritten
        ]
        self._commit(head, retained_folders + new_folders, progress)

    def upsert(
        self,
        df: DataFrame,
        progress: CommitMetadata | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Delete existing rows whose key appears in ``df``, then insert ``df``.

        If keys can change, pass the keys to delete as ``replacing`` instead.
        """
        self._rewrite(df, lambda matched_df, batch_df: batch_df, progress, replacing)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: CommitMetadata | None = None,
    ) -> None:
        """Union ``df`` with existing rows that share its keys, apply ``combine`` and upsert."""
        self._rewrite(
            df,
            lambda matched_df, batch_df: combine(matched_df.unionByName(batch_df)),
            progress,
        )

    def compact(self, last_writes: int = 0) -> None:
        """Compact partitions that span multiple writes, without changing query results.

        If ``last_writes`` is given, only that many of the most recent writes are compacted.
        """
        self.require_declared_schema()
        head = self._head()
        write_ids = set(self.writes()[-last_writes:])
        recent_folders = [
            folder for folder in head.folders if _parse_write_id(folder) in write_ids
        ]
        folder_counts = Counter(map(_parse_partition_value, recent_folders))
        fragmented = [
            folder
            for folder in recent_folders
            if folder_counts[_parse_partition_value(folder)] > 1
        ]
        if fragmented:
            self._exchange(head, fragmented, self._read(head, fragmented), None)

    def _rewrite(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: CommitMetadata | None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Rewrite only the folders that contain matched rows (copy-on-write); append new keys."""
        head = self._head_accepting(df)
        if not head.folders:
            self._commit(
                head, self._write(merge_fn(df.limit(0), df), deal=True), progress
            )
            return
        batch_df = materialize(df, f"{self.spec.name}-batch")
        keys_df = batch_df if replacing is None else replacing
        affected_folders = self._folders_holding(head, keys_df)
        merged_df = merge_fn(
            self._filter(head, affected_folders, keys_df, "left_semi"), batch_df
        )
        unmatched_df = self._filter(head, affected_folders, keys_df, "left_anti")
        self._exchange(
            head, affected_folders, unmatched_df.unionByName(merged_df), progress
        )

    def _exchange(
        self,
        head: _Commit,
        folders: list[str],
        df: DataFrame,
        progress: CommitMetadata | None,
    ) -> None:
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in head.folders if folder not in replaced_folders
        ]
        self._commit(head, retained_folders + self._write(df, deal=True), progress)

    def _filter(
        self,
        head: _Commit,
        folders: list[str],
        keys_df: DataFrame,
        how: str,
        on: Sequence[str] = (),
    ) -> DataFrame:
        existing_df = self._read(head, folders)
        join_keys = on or self.spec.key
        return skew_join(
            existing_df, keys_df.select(*join_keys), join_keys, how, nulls_match=True
        )

    def _candidate_folders(self, head: _Commit, keys_df: DataFrame) -> list[str]:
        """Return the folders that may contain the keys, without scanning the table."""
        if not (self.spec.key_tells_partition and head.folders):
            return head.folders
        partition_values = {
            value
            for (value,) in keys_df.selectExpr(self._partition_name)
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in head.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _folders_holding(self, head: _Commit, keys_df: DataFrame) -> list[str]:
        candidates = self._candidate_folders(head, keys_df)
        join_keys = self.spec.key
        if not candidates:
            return []
        existing_df = self._scan(self.spec.schema, candidates)
        matched_df = skew_join(
            existing_df,
            keys_df.select(*join_keys),
            join_keys,
            "left_semi",
            nulls_match=True,
        )
        location_rows = (
            matched_df.selectExpr("'write=' || write", self._partition_name)
            .distinct()
            .collect()
        )
        locations = set(map(tuple, location_rows))
        return [
            path
            for path in candidates
            if (_parse_write_id(path), _parse_partition_value(path)) in locations
        ]

    @property
    def _partition_name(self) -> str:
        """SQL expression for a row's partition value, as it appears in the folder name."""
        if self.spec.partitioning is None:
            return "''"
        return f"coalesce(string({self.spec.partitioning.expression}), '{_NULL_PARTITION}')"

    def _head(self) -> _Commit:
        self._last_seen = _find_latest_commit(self._commits, self._last_seen)
        return self._last_seen

    def _head_accepting(self, df: DataFrame) -> _Commit:
        require_schema(self.spec.name, self.spec.schema, df.schema)
        self.require_declared_schema()
        return self._head()

    def _read(self, head: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(head.schema) if head.schema else self.spec.schema
        if not folders:
            return create_literal_df(self.spark, [], schema.toDDL())
        df = self._scan(schema, folders).selectExpr(*schema.names)
        return (
            self.spec.combine(df).selectExpr(*schema.names) if self.spec.combine else df
        )

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*(f"{self._data.path}/{folder}" for folder in folders))

    def _write(self, df: DataFrame, deal: bool = False) -> list[str]:
        spec, folder = self.spec, f"write=w{uuid4().hex}"
        require_schema(spec.name, spec.schema, df.schema)
        df = df.selectExpr(*spec.schema.names)
        partition_cols = []
        if spec.partitioning:
            partition_cols = [spec.partitioning.name]
            df = df.withColumn(
                spec.partitioning.name, F.expr(spec.partitioning.expression)
            )
        # Avoid range partitioning: its sampling pass would compute the input's last stage twice.
        rebalance_cols = partition_cols or spec.cluster_by[:1]
        if rebalance_cols and (deal or not spec.arrives_dealt):
            df = df.hint("rebalance", *rebalance_cols)
        if spec.cluster_by:
            sort_cols = dict.fromkeys([*partition_cols, *spec.cluster_by, *spec.key])
            df = df.sortWithinPartitions(*sort_cols)
        get_compressed_writer(df).partitionBy(*partition_cols).parquet(
            f"{self._data.path}/{folder}"
        )
        return self._data.matching(f"{folder}/*=*") if partition_cols else [folder]

    def _commit(
        self, head: _Commit, folders: list[str], progress: CommitMetadata | None
    ) -> None:
        metadata = {**head.progress, **(progress or {})}
        commit = _Commit(
            head.version + 1, self.spec.schema.jsonValue(), folders, metadata
        )
        self._commits.publish(
            _format_commit_filename(commit.version), json.dumps(asdict(commit)).encode()
        )


class Warehouse:
    """A folder of stored tables. ``root`` defaults to a scratch folder for this application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec``, whether or not it exists yet."""
        return StoredTable(self.spark, self.root, spec)

    def built(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec``, raising ``NotFoundError`` if it doesn't exist."""
        table = self.table(spec)
        if not table.exists():
            raise NotFoundError(
                f"{spec.name} is needed but was never built in {self.root}"
            )
        return table

    def unused_folders(self) -> list[str]:
        """List data folders that no current snapshot references: superseded or uncommitted writes.

        This includes writes in progress, so only delete folders older than every running job.
        """
        root, unused = Folder(self.spark, self.root), []
        for data_dir in root.matching("*/data"):
            commits = Folder(
                self.spark, f"{root.path}/{data_dir.removesuffix('/data')}/commits"
            )
            referenced = {
                f"{data_dir}/{folder}"
                for folder in _find_latest_commit(commits).folders
            }
            for write_dir in set(root.matching(f"{data_dir}/write=*")) - referenced:
                partitions = set(root.matching(f"{write_dir}/*=*"))
                unused += (
                    partitions - referenced if partitions & referenced else [write_dir]
                )
        return sorted(f"{root.path}/{folder}" for folder in unused)
