"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions. Here every write goes to a new part directory, and a versioned
manifest lists the parts that make up each table. Readers see the previous snapshot until the next
manifest is committed; a failed job leaves only unreferenced parts.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestlake.runtime import hadoop_path, locate, parallelism
from pestlake.schemas import Columns, conform_to_schema, ddl, empty
from pestlake.sources.buckets import (
    get_bucket_ids,
    only_buckets,
    read_bucketed,
    write_bucketed,
)

# A table's delta parts are compacted when it has more than MAX_PARTS parts. The base (first) part,
# usually by far the largest, is rewritten only once the deltas reach COMPACTION_RATIO of its size.
MAX_PARTS = 12
COMPACTION_RATIO = 0.25

BUCKET_BYTES = 256 << 20

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the store after this one read it."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema. With a `key`, appends replace existing rows with the same key.

    With `bucket_by`, a subset of the key columns, all parts share the same bucketing. This avoids
    shuffling stored rows when new rows are joined or merged with them.
    """

    name: str
    columns: Columns
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()


class Store:
    """A snapshot of the tables under `root` when opened, plus this instance's uncommitted changes.

    `notes` is a small JSON metadata object that is committed along with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._filesystem, path = locate(spark, root)
        self.root: str = path.toString()
        self.version = self._latest_version()
        manifest = self._manifest(self.version) if self.version else {}
        self._parts: dict[str, list[str]] = manifest.get("parts", {})
        self._buckets: dict[str, int] = manifest.get("buckets", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._bucketed_scans: dict[str, DataFrame] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._parts

    def parts(self, table: Table) -> list[str]:
        """Return the table's parts, oldest first. Identical lists imply identical content."""
        return self._parts.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self._current(table, self.parts(table))

    def matching(self, table: Table, df: DataFrame) -> DataFrame:
        """Semi-join the table's current rows with `df` on the `bucket_by` columns.

        Buckets that cannot contain a match are pruned. `df` is evaluated twice.
        """
        join_keys = list(table.bucket_by)
        parts = self.parts(table)
        keys_df = df.select(join_keys).distinct()
        bucket_ids = None
        if buckets := self._bucket_count(table):
            bucket_ids = get_bucket_ids(df, join_keys, buckets)
            keys_df = keys_df.repartition(buckets, *join_keys)
        return self._current(table, parts, bucket_ids).join(
            keys_df, join_keys, "left_semi"
        )

    def create(self, table: Table, location: str | None = None) -> bool:
        """Create an empty table, or register the Parquet data at `location` in place.

        Return False if the table already exists.
        """
        if self.has(table):
            return False
        self._parts[table.name] = (
            [locate(self.spark, location)[1].toString()] if location else []
        )
        return True

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table."""
        self._parts[table.name] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        self._parts[table.name] = [self._write(table, df, self._fitting_buckets(table))]
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` as a new part and return the written rows."""
        self.ensure_buckets(table)
        part = self._write(
            table, df, self._bucket_count(table) or self._fitting_buckets(table)
        )
        self._parts[table.name] = [*self.parts(table), part]
        if len(self.parts(table)) > MAX_PARTS:
            self._merge(table)
        return self._scan(table, [part])

    def ensure_buckets(self, table: Table) -> None:
        """Rewrite a table created on unbucketed data into buckets, if it declares `bucket_by`."""
        if table.bucket_by and self.parts(table) and not self._bucket_count(table):
            self.replace(table, self.read(table))

    def commit(self) -> None:
        """Commit all changes atomically, or raise `ConcurrentWriteError` and commit nothing."""
        commit_id = uuid.uuid4().hex
        version = self.version + 1
        active_parts = {part for parts in self._parts.values() for part in parts}
        manifest = {
            "mark": commit_id,
            "parts": self._parts,
            "buckets": {
                part: count
                for part, count in self._buckets.items()
                if part in active_parts
            },
            "notes": self.notes,
        }
        staging_path = self._manifest_path(f"draft-{commit_id}")
        stream = self._filesystem.create(staging_path)
        try:
            stream.write(json.dumps(manifest, indent=1).encode())
        finally:
            stream.close()
        # A rename never overwrites a non-empty directory, so only one writer can claim a version.
        self._filesystem.rename(
            staging_path.getParent(), self._manifest_path(version).getParent()
        )
        if self._manifest(version)["mark"] != commit_id:
            raise ConcurrentWriteError(
                f"{self.root} changed after version {self.version} was read"
            )
        self.version = version
        _log.info("Committed version %d of %s", version, self.root)

    def superseded_parts(self) -> list[str]:
        """List part directories that no current table references and no running job can commit.

        They can be deleted once readers of earlier versions have finished.
        """
        if not self.version:
            return []
        manifest_status = self._filesystem.getFileStatus(
            self._manifest_path(self.version)
        )
        return sorted(
            self._location(part)
            for name, active_parts in self._parts.items()
            if self._filesystem.exists(self._path(name))
            for part_status in self._filesystem.listStatus(self._path(name))
            if (part := f"{name}/{part_status.getPath().getName()}") not in active_parts
            and part_status.getModificationTime()
            < manifest_status.getModificationTime()
        )

    def _current(
        self, table: Table, parts: list[str], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if not table.key or len(parts) < 2:
            return self._scan(table, parts, bucket_ids)
        base_df, *delta_dfs = (self._scan(table, [part], bucket_ids) for part in parts)
        latest_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            indexed_dfs = [
                df.withColumn("_part", F.lit(i)) for i, df in enumerate(delta_dfs)
            ]
            rank = F.rank().over(
                Window.partitionBy(*table.key).orderBy(F.desc("_part"))
            )
            latest_df = (
                reduce(DataFrame.union, indexed_dfs)
                .withColumn("_age", rank)
                .filter("_age = 1")
            )
        # With few changed keys per bucket, a shuffle hash join avoids sorting the base part.
        max_hash_bytes = (
            self._buckets.get(parts[0], 0) * COMPACTION_RATIO * BUCKET_BYTES
        )
        updates_df = (
            latest_df.hint("shuffle_hash")
            if sum(map(self._size, parts[1:])) < max_hash_bytes
            else latest_df
        )
        unchanged_df = base_df.join(updates_df, list(table.key), "left_anti")
        return unchanged_df.select(*table.columns).union(
            latest_df.select(*table.columns)
        )

    def _merge(self, table: Table) -> None:
        base, *deltas = self.parts(table)
        if sum(map(self._size, deltas)) < COMPACTION_RATIO * self._size(base):
            compacted = self._write(
                table, self._current(table, deltas), self._bucket_count(table)
            )
            self._parts[table.name] = [base, compacted]
        else:
            self.replace(table, self.read(table))

    def _bucket_count(self, table: Table) -> int | None:
        return next((self._buckets.get(part) for part in self.parts(table)), None)

    def _fitting_buckets(self, table: Table) -> int | None:
        if not table.bucket_by:
            return None
        return max(
            parallelism(self.spark),
            sum(map(self._size, self.parts(table))) // BUCKET_BYTES,
        )

    def _scan(
        self, table: Table, parts: list[str], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if not parts:
            return empty(self.spark, table.columns)
        paths, (part, *other_parts) = [self._location(part) for part in parts], parts
        if other_parts or part not in self._buckets:
            return self.spark.read.schema(ddl(table.columns)).parquet(*paths)
        if part not in self._bucketed_scans:
            self._bucketed_scans[part] = read_bucketed(
                self.spark,
                paths[0],
                table.columns,
                table.bucket_by,
                self._buckets[part],
            )
        scan = self._bucketed_scans[part]
        if bucket_ids is None:
            return scan
        return only_buckets(
            scan, bucket_ids if len(bucket_ids) < self._buckets[part] else None
        )

    def _write(self, table: Table, df: DataFrame, buckets: int | None) -> str:
        part = f"{table.name}/{uuid.uuid4().hex}"
        df = conform_to_schema(df, table.columns)
        if buckets:
            write_bucketed(df, self._location(part), table.bucket_by, buckets)
            self._buckets[part] = buckets
        else:
            df.write.parquet(self._location(part))
        return part

    def _size(self, part: str) -> int:
        filesystem, path = locate(self.spark, self._location(part))
        return filesystem.getContentSummary(path).getLength()

    def _location(self, name: str) -> str:
        return name if ":/" in name else f"{self.root}/{name}"

    def _path(self, name: str) -> Any:
        return hadoop_path(self.spark, self._location(name))

    def _manifest_path(self, version: int | str) -> Any:
        return self._path(f"_versions/{version}/manifest.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""

        def exists(version: int) -> bool:
            return self._filesystem.exists(self._manifest_path(version))

        version, step = 0, 1
        while exists(version + step):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step if exists(version + step) else 0
        return version

    def _manifest(self, version: int) -> dict[str, Any]:
        stream = self._filesystem.open(self._manifest_path(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
