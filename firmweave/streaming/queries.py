"""Helpers for starting streaming queries and awaiting their termination."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FILES_PER_BATCH = 1000
# The file source accepts a directory or a glob, but not a single file. This glob matches a table in either layout.
PARQUET_SUFFIX_GLOB = "parque[t]"
# RocksDB keeps state on disk and off-heap. With changelog checkpointing, each batch uploads only its changed keys.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stateful_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a stateful query with RocksDB and one shuffle partition per core, unless the session overrides these.

    The checkpoint fixes these settings permanently. The session configuration is restored afterwards.
    """
    defaults = STATE_STORE_CONFIG | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return start(writer, checkpoint, every)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger if ``every`` is set, or an available-now trigger otherwise."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the remaining queries."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
