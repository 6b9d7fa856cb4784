"""Streaming sinks that apply each micro-batch to a `Store` exactly once."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from pestlake.runtime import default_settings, parallelism
from pestlake.sources.store import Store, Table

_LAST_BATCH_KEY = "last_batch"
# By default, Spark keeps 200 state stores and launches a listing task for each new file.
_PARALLELISM_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)
# State never expires, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    interval: str | None = None,
    run_maintenance: Callable[[], object] = lambda: None,
) -> None:
    """Call `process_batch` on each micro-batch available since the checkpoint, then stop.

    With a trigger `interval` such as '1 minute', keep polling until the query is stopped.
    `run_maintenance` is called at the end, or once per interval when polling, and never during a
    batch. The number of state partitions is fixed on the first run.
    """
    spark = stream.sparkSession
    lock = threading.Lock()

    def process_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with lock:
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    with default_settings(
        spark,
        _ROCKSDB_STATE_CONF | dict.fromkeys(_PARALLELISM_CONF_KEYS, parallelism(spark)),
    ):
        query = writer.foreachBatch(process_with_lock).trigger(**trigger).start()
        if not interval:
            query.awaitTermination()
            run_maintenance()
            return
        try:
            seconds = (
                spark.sql(f"SELECT INTERVAL '{interval}'").first()[0].total_seconds()
            )
            while not query.awaitTermination(seconds):
                with lock:
                    run_maintenance()
        finally:
            query.stop()


def stream_to_store(
    stream: DataFrame,
    root: str,
    apply_batch: Callable[[DataFrame, Store], object],
    mode: str = "append",
) -> Store:
    """Stage each batch's changes in the store at `root` with `apply_batch`, and return the store.

    The changes are committed together with the batch ID. If the job stops between that commit and
    Spark's checkpoint commit, the replayed batch is detected and not applied again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        if batch_id <= store.notes.get(_LAST_BATCH_KEY, -1):
            # Spark still has to execute the batch to update its own state store.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(batch_df, store)
        store.notes[_LAST_BATCH_KEY] = batch_id
        store.commit()

    run_stream(stream, f"{root}/_checkpoint", process_batch, mode)
    return Store(stream.sparkSession, root)


def upsert_stream_aggregates(
    aggregates: DataFrame, root: str, table: Table
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table, writing only the groups that change."""
    store = stream_to_store(
        aggregates,
        root,
        lambda batch_df, target: target.append(table, batch_df),
        "update",
    )
    return store.read(table)
