"""Exactly-once ``foreachBatch`` sink that writes micro-batches to a warehouse."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from qavault.errors import StaleProgressError
from qavault.sources.warehouse import Snapshot, Transaction, Warehouse

COMPACT_EVERY = 25


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` in one transaction per micro-batch.

    With a trigger ``interval`` such as ``"1 minute"`` it keeps running; without one, it stops after
    processing all available data. The checkpoint is stored in the warehouse, so restarting with
    the same ``name`` resumes the query. The query ID and batch ID are recorded on the tables in
    the same commit as the batch's rows. A batch that Spark replays after a crash is therefore
    detected and skipped, while a lost or rolled-back checkpoint fails the query with
    :class:`StaleProgressError`.
    """
    checkpoint_dir = f"{warehouse.location}/_checkpoints/{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(warehouse.files.read(f"{checkpoint_dir}/metadata"))["id"]
        idempotency_key = f"{name}:{query_id}:{batch_id}"
        with warehouse.transaction(idempotency_key) as txn:
            _check_progress(txn, name, query_id, batch_id)
            if idempotency_key in map(txn.stamp, txn.tables()):
                # A replayed batch must still be consumed so that Spark updates its state stores.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(txn, batch_df)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            with warehouse.transaction() as txn:
                for table in txn.tables():
                    if txn.stamp(table) == idempotency_key:
                        txn.compact(table)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
        .start()
    )


def _check_progress(tables: Snapshot, name: str, query_id: str, batch_id: int) -> None:
    for table in tables.tables():
        match (tables.stamp(table) or "").split(":"):
            case [writer_name, writer_query_id, committed_batch_id] if (
                writer_name == name
            ):
                if writer_query_id != query_id or int(committed_batch_id) > batch_id:
                    raise StaleProgressError(
                        f"{table} was written from another checkpoint of {name}; "
                        "restore that checkpoint, or start at a new location"
                    )
