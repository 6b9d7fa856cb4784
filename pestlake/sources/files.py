"""List, read, write and move whole files by name from Spark tasks.

Spark's built-in file sources are not sufficient for a landing zone. Their writers generate file
names, so a retry cannot overwrite a file. Their readers skip empty files and names that start with
'_' or '.', and cannot exclude files tracked in a table without reading them first.
"""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import Self
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pestlake.runtime import SMALL_BATCH_SETTINGS, default_settings, locate, parallelism

# The columns that distinguish different versions of the same file.
FINGERPRINT_COLUMNS = {"size": "bigint", "modified_at": "timestamp_ntz"}

_BATCH_BYTES = 1 << 20
_PATHS_PER_BATCH = 1000
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us")}
)

Batches = Iterator[pa.RecordBatch]


@dataclass
class Folder:
    """File access relative to a root directory. Can be created on the driver and used in tasks."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Resolve `root` through Spark and convert its URI scheme to the Arrow equivalent."""
        scheme, rest = locate(spark, root)[1].toUri().toASCIIString().split(":", 1)
        return cls(f"{'s3' if scheme == 's3a' else scheme}:{rest}")

    def entries(self, path: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
        """List the entries under `path`, keyed by relative path. Empty if `path` does not exist."""
        filesystem, base_path = self._connection
        selector = fs.FileSelector(
            self._full(path), allow_not_found=True, recursive=recursive
        )
        file_infos = filesystem.get_file_info(selector)
        return {info.path[len(base_path) :].lstrip("/"): info for info in file_infos}

    def files(
        self, path: str, recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and metadata of each file under `path`.

        Arrow materializes the entire listing, so local directories are walked with `os.scandir`.
        """
        if not isinstance(self._connection[0], fs.LocalFileSystem):
            yield from (
                item
                for item in self.entries(path, recursive).items()
                if item[1].is_file
            )
            return
        with suppress(FileNotFoundError), os.scandir(self._full(path)) as entries:
            for entry in entries:
                relative_path = posixpath.join(path, entry.name)
                if entry.is_file():
                    if (info := self.describe([relative_path])[0]).is_file:
                        yield relative_path, info
                elif recursive and entry.is_dir():
                    yield from self.files(relative_path, recursive)

    def read(self, path: str) -> bytes:
        """Read the entire contents of a file."""
        with self._connection[0].open_input_file(self._full(path)) as file:
            return file.read()

    def write(self, path: str, body: bytes | pa.Buffer) -> None:
        """Write a file atomically by moving a temporary file into place."""
        filesystem = self._connection[0]
        target_path = self._full(path)
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(posixpath.dirname(target_path))
        with filesystem.open_output_stream(temp_path) as file:
            file.write(body)
        filesystem.move(temp_path, target_path)

    def describe(self, paths: Sequence[str]) -> list[fs.FileInfo]:
        """Return the file type, size and modification time for each path."""
        return self._connection[0].get_file_info([self._full(path) for path in paths])

    def move(self, path: str, target: Self) -> None:
        """Move a file to the same relative path under `target`, within one file system."""
        if urlsplit(self.uri).scheme != urlsplit(target.uri).scheme:
            raise ValueError(f"{target.uri} is not on the file system of {self.uri}")
        filesystem = self._connection[0]
        target_path = target._full(path)
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(self._full(path), target_path)

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def _full(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} would leave {self.uri}")
        return f"{self._connection[1]}/{path}".rstrip("/")


def _get_fingerprints(file_infos: Sequence[fs.FileInfo]) -> dict[str, pa.Array]:
    mtimes_us = [info.mtime_ns // 1000 if info.is_file else None for info in file_infos]
    sizes = pa.array([info.size for info in file_infos], pa.int64())
    return {"size": sizes, "modified_at": pa.array(mtimes_us, pa.timestamp("us"))}


def list_subfolders(spark: SparkSession, root: str, depth: int) -> list[str]:
    """List relative directory paths `depth` levels below `root`. Intended for shallow depths."""
    folder, subdirs = Folder.at(spark, root), [""]
    for _ in range(depth):
        entries = [entry for path in subdirs for entry in folder.entries(path).items()]
        subdirs = [
            path for path, entry in entries if entry.type == fs.FileType.Directory
        ]
    return sorted(subdirs)


def list_files(
    spark: SparkSession,
    root: str,
    subdirs: Sequence[str] = ("",),
    *,
    recursive: bool = False,
) -> DataFrame:
    """List the `path` (relative to `root`), `size` and `modified_at` of each file in `subdirs`."""
    folder = Folder.at(spark, root)

    def list_partition(batches: Batches) -> Batches:
        for subdir in (
            subdir for batch in batches for subdir in batch["value"].to_pylist()
        ):
            for chunk in map(
                dict, batched(folder.files(subdir, recursive), _PATHS_PER_BATCH)
            ):
                columns = {
                    "path": list(chunk),
                    **_get_fingerprints(list(chunk.values())),
                }
                yield pa.record_batch(columns, schema=_LISTING_SCHEMA)

    # Use an RDD because Spark has no size estimate for one. Starting from a small table, it would
    # estimate that the listing, and the files read from it, are small enough to broadcast.
    rdd = spark.sparkContext.parallelize(
        subdirs, max(1, min(len(subdirs), parallelism(spark)))
    )
    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    return spark.createDataFrame(rdd, "string").mapInArrow(list_partition, schema)


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Add a `body` column with the contents of the file at each row's `path` under `root`."""
    spark = listing_df.sparkSession
    folder = Folder.at(spark, root)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), 1):
                bodies.append(folder.read(path))
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                    chunk = batch.slice(num_read - len(bodies), len(bodies))
                    yield chunk.append_column("body", pa.array(bodies, pa.binary()))
                    bodies, buffered_bytes = [], 0

    schema = listing_df.withColumn("body", F.lit(None).cast("binary")).schema
    files_df = listing_df.repartition(parallelism(spark), "path").mapInArrow(
        read_partition, schema
    )
    return files_df.withColumn("body", F.col("body").cast("string"))


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each `body` to its `path` under `root`, and replace it with fingerprint columns.

    Files are written lazily, when the result is evaluated. Each write is atomic, and a retried task
    overwrites the same files.
    """
    folder = Folder.at(files_df.sparkSession, root)

    def write_partition(batches: Batches) -> Batches:
        for batch in batches:
            paths = batch["path"].to_pylist()
            output_batch = batch.drop_columns("body")
            for path, body in zip(paths, batch["body"], strict=True):
                folder.write(path, body.as_buffer())
            for name, values in _get_fingerprints(folder.describe(paths)).items():
                output_batch = output_batch.append_column(name, values)
            yield output_batch

    new_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in FINGERPRINT_COLUMNS.items()
    }
    return files_df.mapInArrow(
        write_partition, files_df.drop("body").withColumns(new_cols).schema
    )


def save_files(files_df: DataFrame, root: str, *, blank: str | None = None) -> None:
    """Eagerly write each `body` to its `path` under `root`.

    A body equal to `blank` overwrites an existing file but never creates a new one.
    """
    folder = Folder.at(files_df.sparkSession, root)

    def write_batch(batch: pa.RecordBatch) -> None:
        for path, body, is_blank in zip(
            batch["path"].to_pylist(), *batch.columns[1:], strict=True
        ):
            if not is_blank.as_py() or folder.describe([path])[0].is_file:
                folder.write(path, body.as_buffer())

    _for_each_batch(
        files_df.select("path", "body", F.col("body").eqNullSafe(blank)), write_batch
    )


def move_files(listing_df: DataFrame, root: str, target_root: str) -> None:
    """Move files from `root` to `target_root`, skipping any modified or deleted since listing."""
    source, target = (
        Folder.at(listing_df.sparkSession, uri) for uri in (root, target_root)
    )

    def move_batch(batch: pa.RecordBatch) -> None:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            fingerprint = _get_fingerprints(source.describe([path]))
            if all(
                values[0] == batch[name][row_index]
                for name, values in fingerprint.items()
            ):
                source.move(path, target)

    files_df = listing_df.select("path", *FINGERPRINT_COLUMNS)
    _for_each_batch(
        files_df.repartition(parallelism(listing_df.sparkSession), "path"), move_batch
    )


def _for_each_batch(df: DataFrame, action: Callable[[pa.RecordBatch], None]) -> None:
    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            action(batch)
        yield from ()

    with default_settings(df.sparkSession, SMALL_BATCH_SETTINGS):
        df.mapInArrow(process_partition, "path string").write.format("noop").mode(
            "append"
        ).save()
