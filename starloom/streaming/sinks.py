"""Streaming sinks that write all available data to warehouse tables and then stop."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.session import setting
from starloom.sources.batches import UpsertTable
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

# Defaults, applied only when the session does not already set these keys.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run_stream_to_completion(
    warehouse: Warehouse, name: str, writer: DataStreamWriter
) -> None:
    spark = warehouse.spark
    writer = writer.option(
        "checkpointLocation", f"{warehouse.location}/progress/{name}"
    ).trigger(availableNow=True)
    with ExitStack() as stack:
        for key, value in STATE_STORE_SETTINGS.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, value)))
        query = writer.start()
    query.awaitTermination()


def append_stream(warehouse: Warehouse, layer: str, name: str, df: DataFrame) -> Table:
    """Append a stream to a table with exactly-once semantics. Readers only see files from committed batches."""
    table = warehouse.table(layer, name, df.schema)
    _run_stream_to_completion(
        warehouse, name, df.writeStream.format("parquet").option("path", table.path)
    )
    return table


def for_each_update(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each batch of new or updated rows from a stateful stream. Batches may be replayed."""
    _run_stream_to_completion(
        warehouse, name, df.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def upsert_stream(
    warehouse: Warehouse, layer: str, name: str, df: DataFrame, keys: list[str]
) -> UpsertTable:
    """Upsert the results of a streaming aggregation into a table."""
    table = UpsertTable(warehouse, layer, name, df.schema, keys)
    for_each_update(warehouse, name, df, table.write)
    return table
