"""Start streaming queries and run them to the end of the available input.

``run_available`` uses the ``availableNow`` trigger: the query processes everything present
when it starts, in as many micro-batches as the source's admission limits require, then stops.
A restart on the same checkpoint resumes after the last committed batch, so reruns add nothing
and lose nothing.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str | None = "parquet",
    output_mode: str = "append",
    trigger: dict | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query writing to ``path`` in ``fmt`` (or through ``foreach_batch``).

    The format is required: a sink that is unavailable (for example a table format whose
    connector is not installed) fails at start instead of falling back silently.
    """
    if foreach_batch is None and not fmt:
        raise ValueError("a sink format is required")
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt)
        if path is not None:
            writer = writer.option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_available(df: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Start with the ``availableNow`` trigger and block until the input is drained."""
    query = start(df, checkpoint, trigger={"availableNow": True}, **kwargs)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB on each executor's local disk instead of the JVM heap,
    for stateful queries whose state outgrows memory (deduplication over long watermarks,
    sessions of many keys). Set it before a query first starts; its checkpoint records the
    provider."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
