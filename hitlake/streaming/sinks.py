"""Helpers for starting streaming queries and writing their output exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitlake.operators.joins import null_safe_join
from hitlake.session import (
    CODEGEN_SETTINGS,
    adaptive_execution,
    is_local_mode,
    using_settings,
)
from hitlake.storage.table import StoredTable

# Keyword arguments for ``DataStreamWriter.trigger``. The default processes all available data and then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

MIN_STATE_PARTITIONS = 256

# State is kept in RocksDB, one store per partition, so it can exceed memory. Each batch uploads only its changelog.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_STORE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def default_state_partitions(spark: SparkSession) -> int:
    """How a stream's state is divided unless ``spark.sql.shuffle.partitions`` is set.

    Its first start fixes that for good. A cluster may have hardly any executors at that moment, and may grow later; a
    single machine will not.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(MIN_STATE_PARTITIONS, 2 * cores)


def start(
    spark: SparkSession, writer: DataStreamWriter, root: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session configures a provider."""
    store_conf = {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else _STATE_STORE_CONF
    with using_settings(
        spark,
        {
            **CODEGEN_SETTINGS,
            **store_conf,
            "spark.sql.shuffle.partitions": default_state_partitions(spark),
        },
    ):
        return (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def append_alerts(alerts: DataFrame, root: str, trigger: Trigger) -> StreamingQuery:
    """Append rows to a Parquet table using Spark's file sink, which commits each batch exactly once."""
    writer = alerts.writeStream.format("parquet").option("path", f"{root}/table")
    return start(alerts.sparkSession, writer, root, trigger)


def read_alerts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the table written by ``append_alerts``."""
    return spark.read.schema(schema).parquet(f"{root}/table")


def upsert_aggregates(
    updates: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    condition: Column,
    root: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table`` by key, deleting keys whose latest row fails ``condition``."""

    def upsert(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(condition).unionByName(
            null_safe_join(target_df, changes_df.select(*keys), keys, "left_anti")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with adaptive_execution(batch_df.sparkSession):
            table.merge(batch_df, upsert)

    return start(
        updates.sparkSession,
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
        root,
        trigger,
    )


def make_idempotent(
    table: StoredTable, write_batch: Callable[..., None]
) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` function so that a batch replayed after a restart is not written twice.

    ``write_batch(batch_df, **metadata)`` must commit the metadata atomically with its rows. The metadata identifies the
    batch, so a replay is detected even if the query stopped before Spark recorded the batch in its checkpoint.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if table.notes.get("stream", query_id) != query_id:
            raise RuntimeError(
                "this table was written under another checkpoint; going on would double its rows"
            )
        if batch_id > table.notes.get("batch", -1):
            with adaptive_execution(batch_df.sparkSession):
                write_batch(batch_df, stream=query_id, batch=batch_id)
        else:
            # The rows are already committed, but the state store advances only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return write_once
