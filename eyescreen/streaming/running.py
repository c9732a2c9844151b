"""Shared helper for starting streaming queries with consistent settings."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Duplicates can arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk rather than on the heap,
# and changelog checkpointing uploads only each micro-batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with ``every`` as its trigger interval, such as ``"1 minute"``.

    Without an interval, the query processes all available data and then stops. Restarting with the same checkpoint
    resumes where it left off.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        # The query copies the session config on start, so the defaults can be unset afterwards.
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for name in defaults:
            spark.conf.unset(name)
