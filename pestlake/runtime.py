"""Spark runtime helpers for sessions, shared scratch storage and parallelism."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Arrow batches sent to Python are copied several times off-heap, so cap their size for wide rows.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_WRITE_SETTINGS = {
    # Once a result is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_SETTINGS,
}

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_scratch_owner: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for standalone job runs. The library also works in any other."""
    builder = (
        SparkSession.builder.appName("pestlake")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use when Spark cannot estimate the workload size."""
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(num_partitions) if num_partitions else spark.sparkContext.defaultParallelism
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding any that the user has set.

    Settings are reference-counted per session and unset when the last overlapping block exits.
    """
    acquired_keys = []
    with _settings_lock:
        for key, value in settings.items():
            if not _settings_ref_counts[spark, key]:
                if spark.conf.get(key, None) is not None:
                    continue
                spark.conf.set(key, value)
            _settings_ref_counts[spark, key] += 1
            acquired_keys.append(key)
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def hadoop_path(spark: SparkSession, location: str) -> Any:
    """Convert `location` to a Hadoop `Path`."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def locate(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Resolve `location` to its Hadoop file system and fully qualified path."""
    path = hadoop_path(spark, location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


@cache
def _local_work_root() -> str:
    return tempfile.mkdtemp(prefix="pestlake-")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _local_work_root()
    return f"{shared_dir.rstrip('/')}/pestlake-{label}-{uuid.uuid4().hex}"


class ScratchStorage:
    """Shared storage for intermediate tables, so they are computed once and survive executor loss.

    As a context manager, it deletes its directory on exit. Do not use it as one if a returned
    DataFrame still reads from it; the directory is then kept until `scratch_scope` exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = work_folder(spark, "scratch")
        if exit_stack := _scratch_owner.get():
            exit_stack.push(self)

    def new_folder(self) -> str:
        """Return a unique path within the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a scan of it, with exact size statistics."""
        path = self.new_folder()
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def save_counted(
        self, df: DataFrame, sum_col: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize `df` and return it with its row count, or the sum of `sum_col` if given."""
        # An `Observation` would save a job, but Spark 4.1 then cannot serialize a trained model.
        saved_df = self.save(df)
        total = F.count("*") if sum_col is None else F.sum(sum_col.cast("long"))
        return saved_df, saved_df.agg(total).first()[0] or 0

    def release(self) -> None:
        """Delete this instance's scratch directory. Its tables cannot be read afterwards."""
        filesystem, path = locate(self._spark, self._folder)
        filesystem.delete(path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables of every job and query called within the block.

    Their DataFrames must be written or collected before the block exits.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_scratch_owner.reset, _scratch_owner.set(exit_stack))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
