"""Read incoming files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldmetrics.sources.schemas import Table
from fieldmetrics.sources.store import Store, Transaction


class LostCheckpointError(RuntimeError):
    """Raised when a stream with committed batches restarts without its checkpoint, making batch ids unreliable."""


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    batch_fn: Callable[[Transaction, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that runs ``batch_fn`` on each micro-batch in a transaction.

    The query triggers every ``interval``, e.g. ``10 minutes``. If that is unset, it processes the backlog and stops.

    After a restart, Spark replays the unfinished batch with the same batch id. That id is committed with the batch's
    changes, so an already committed batch is detected and skipped. The checkpoint is kept inside the store. If it is
    lost, the query gets a new id and fails rather than skipping or duplicating rows.
    """
    batch_id_key = f"{name}_stream"
    query_id_key = f"{name}_stream_id"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(store.folder.read(f"_streams/{name}/metadata"))["id"]
        with store.transaction() as txn:
            if txn.progress.setdefault(query_id_key, query_id) != query_id:
                raise LostCheckpointError(
                    f"Restore the checkpoint of {name}, or stream into a new store."
                )
            if batch_id > txn.progress.get(batch_id_key, -1):
                batch_fn(txn, batch_df)
                txn.progress[batch_id_key] = batch_id

    writer = stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
