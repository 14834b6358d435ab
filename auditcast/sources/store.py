"""Versioned result storage on plain Parquet or CSV directories.

Each write goes to a new versioned directory and is then committed by a sibling marker file. Readers see only
committed directories, so a rerun replaces a result atomically and an interrupted write leaves the previous
version readable. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, floor, max_by, pmod, struct, xxhash64
from pyspark.sql.types import IntegralType, StructType

from auditcast.runtime import (
    run_concurrently,
    create_empty_df,
    materialize,
    get_shared_root,
)
from auditcast.sources import filesystem

COMMIT_MARKER = ".committed"
SNAPSHOT, CHANGES = "snapshot", "changes"
CHANGES_PER_SNAPSHOT = 16
RANGE_BUCKETS, HASH_BUCKETS = 4_096, 8
KEYS_PER_RANGE = 1 << 24

# RFC 4180 quoting. Null is written as an empty field, and the empty string as a quoted empty field.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header, in the format written by :meth:`StoredResult.write_csv`."""
    # Set nullValue to a sentinel so that quoted empty fields are not read as null.
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue="\0", multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class StoredResult:
    """A versioned result that is fully replaced by each write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def current_path(self) -> str:
        """Return the directory of the latest commit."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"Nothing is stored in {self.folder}")
        return commits[-1].path

    def write(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as Parquet and read it back."""
        path = self._commit(frame.write.format("parquet"), SNAPSHOT)
        return self.spark.read.schema(frame.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the latest snapshot written by :meth:`write`."""
        return self.spark.read.parquet(self.current_path())

    def read_or_write(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the stored result, computing and writing it first if it doesn't exist."""
        return self.read() if self.exists() else self.write(compute())

    def write_csv(self, frame: DataFrame) -> None:
        """Write ``frame`` as CSV files with a header. Any sort order is preserved across the files."""
        self._commit(frame.write.format("csv").options(**CSV_OPTIONS), SNAPSHOT)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        """Read the latest snapshot written by :meth:`write_csv`."""
        return read_csv(self.spark, self.current_path(), schema)

    def _commits(self) -> list[_Commit]:
        commits = []
        for name in filesystem.list_names(self.spark, self.folder):
            if name.endswith(COMMIT_MARKER):
                version, kind, _ = name.split("-")
                commits.append(
                    _Commit(
                        int(version),
                        kind,
                        f"{self.folder}/{name.removesuffix(COMMIT_MARKER)}",
                    )
                )
        return commits

    def _has(self, version: int | None) -> bool:
        return any(commit.version == version for commit in self._commits())

    def _commit(
        self, writer: DataFrameWriter, kind: str, version: int | None = None
    ) -> str:
        if version is None:
            version = max((commit.version + 1 for commit in self._commits()), default=0)
        path = f"{self.folder}/{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer.save(path)
        filesystem.create_file(self.spark, path + COMMIT_MARKER)
        return path


class AppendOnlyTable(StoredResult):
    """An append-only Parquet table of versioned batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        super().__init__(spark, folder)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.schema(self.schema).parquet(
            *(commit.path for commit in self._commits())
        )

    def append(self, rows: DataFrame, version: int) -> None:
        """Append a batch. This is a no-op if ``version`` is already committed."""
        if not self._has(version):
            self._commit(rows.write.format("parquet"), CHANGES, version)


class KeyedTable(StoredResult):
    """A merge-on-read Parquet table that supports upserts on a unique, non-null key, bucketed by its first column.

    Integer keys are bucketed in ranges of ``keys_per_range`` so that updates to recent rows touch few buckets;
    other keys are hashed. An upsert writes only the changed rows, which readers merge with the bucket's latest
    snapshot. Once a bucket has ``CHANGES_PER_SNAPSHOT`` change commits, the next upsert to it compacts every bucket
    that upsert touches into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | str,
        keys_per_range: int,
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self.keys_per_range = keys_per_range
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``. A table with no commits is empty."""
        return self._combine(list(self._layers(before).values()))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys`` (the leading key columns), scanning only the relevant buckets."""
        bucket_commits = self._layers()
        rows = self._combine(
            [bucket_commits[bucket] for bucket in self._buckets_of(keys)]
            if bucket_commits
            else []
        )
        return rows.join(keys, keys.columns, "left_semi")

    def write(self, frame: DataFrame) -> DataFrame:
        """Write the initial snapshot of a new table and read it back."""
        if self.exists():
            raise FileExistsError(
                f"{self.folder} is already written and only takes upserts"
            )
        self._commit_buckets(frame, SNAPSHOT)
        return self.read()

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace ``rows`` by key. This is a no-op if ``version`` is already committed."""
        if self._has(version):
            return
        bucket_commits, kind = self._layers(), CHANGES
        if to_compact := {
            bucket
            for bucket, commits in bucket_commits.items()
            if len(commits) > CHANGES_PER_SNAPSHOT
        }:
            rows = materialize(rows)
            if to_compact & (touched := self._buckets_of(rows)):
                rows = self.overlay(
                    self._combine([bucket_commits[bucket] for bucket in touched]), rows
                )
                kind = SNAPSHOT
        self._commit_buckets(rows, kind, version)

    def overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the result of upserting ``updates`` into ``base``, without writing it."""
        return updates.select(*base.columns).unionByName(
            base.join(updates.select(*self.key), self.key, "left_anti")
        )

    def _bucket(self) -> Column:
        if isinstance(self.schema[self.key[0]].dataType, IntegralType):
            return pmod(floor(col(self.key[0]) / self.keys_per_range), RANGE_BUCKETS)
        return pmod(xxhash64(self.key[0]), HASH_BUCKETS)

    def _buckets_of(self, rows: DataFrame) -> set[str]:
        return {
            f"bucket={bucket_id}"
            for (bucket_id,) in rows.select(self._bucket()).distinct().collect()
        }

    def _commit_buckets(
        self, rows: DataFrame, kind: str, version: int | None = None
    ) -> None:
        bucketed = rows.select(*self.schema.names, self._bucket().alias("bucket")).hint(
            "rebalance", "bucket"
        )
        self._commit(
            bucketed.write.format("parquet").partitionBy("bucket"), kind, version
        )

    def _layers(self, before: int | None = None) -> dict[str, list[_Commit]]:
        """Map each bucket to its commits, starting from its latest snapshot."""
        bucket_commits = defaultdict(list)
        for commit in (
            commit
            for commit in self._commits()
            if before is None or commit.version < before
        ):
            for bucket in filesystem.list_names(self.spark, commit.path):
                if bucket.startswith("bucket="):
                    prior_commits = (
                        [] if commit.kind == SNAPSHOT else bucket_commits[bucket]
                    )
                    bucket_commits[bucket] = [
                        *prior_commits,
                        commit._replace(path=f"{commit.path}/{bucket}"),
                    ]
        return bucket_commits

    def _combine(self, buckets: list[list[_Commit]]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        commits = [commit for bucket in buckets for commit in bucket]
        snapshot_paths, change_paths = (
            [c.path for c in commits if c.kind == kind] for kind in (SNAPSHOT, CHANGES)
        )
        base = (
            reader.parquet(*snapshot_paths)
            if snapshot_paths
            else create_empty_df(self.spark, self.schema)
        )
        if not change_paths:
            return base
        updates = reader.parquet(*change_paths)
        if len({commit.version for commit in commits if commit.kind == CHANGES}) > 1:
            # Paths sort by version, so the greatest path holds each key's latest row.
            latest = max_by(struct(*self.schema.names), "_metadata.file_path").alias(
                "latest"
            )
            updates = updates.groupBy(*self.key).agg(latest).select("latest.*")
        return self.overlay(base, updates) if snapshot_paths else updates


class Outputs:
    """The named results of a job, in ``folder`` or else in a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder)
            if folder
            else f"{get_shared_root(spark)}/outputs-{uuid.uuid4().hex}"
        )

    def __getitem__(self, name: str) -> StoredResult:
        return StoredResult(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the directory of result ``name``."""
        return f"{self.folder}/{name}"

    def keyed(
        self,
        name: str,
        key: Sequence[str],
        schema: StructType | str,
        keys_per_range: int | None = None,
    ) -> KeyedTable:
        """Return result ``name`` as a table that supports upserts."""
        return KeyedTable(
            self.spark, self.path(name), key, schema, keys_per_range or KEYS_PER_RANGE
        )

    def seeded(self, name: str, key: Sequence[str], seed_rows: DataFrame) -> KeyedTable:
        """Like :meth:`keyed`, but first insert any ``seed_rows`` whose keys are not yet in the table."""
        table = self.keyed(name, key, seed_rows.schema)
        if not table.exists():
            table.write(seed_rows)
        elif not (
            new_rows := materialize(
                seed_rows.join(table.read(), table.key, "left_anti")
            )
        ).isEmpty():
            table.upsert(new_rows)
        return table

    def appended(self, name: str, schema: StructType) -> AppendOnlyTable:
        """Return result ``name`` as an append-only table."""
        return AppendOnlyTable(self.spark, self.path(name), schema)

    def write(self, **frames: DataFrame) -> dict[str, DataFrame]:
        """Write several Parquet results concurrently and return the stored DataFrames by name."""
        results = run_concurrently(
            self.spark, lambda name: self[name].write(frames[name]), frames
        )
        return dict(zip(frames, results))

    def write_csv(self, **frames: DataFrame) -> None:
        """Write several CSV results concurrently."""
        run_concurrently(
            self.spark, lambda name: self[name].write_csv(frames[name]), frames
        )
