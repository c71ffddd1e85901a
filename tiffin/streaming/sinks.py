"""Streaming sink that applies each micro-batch to a table store exactly once.

The jobs keep their state in tables rather than in Spark's state store. They must never drop
late-arriving rows, so no watermark could expire that state. In tables, the state can grow, be
queried, and be committed atomically with the results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction, TableStore

# Each batch appends small files. Compact them once a table has this many appended parts.
PARTS_PER_MERGE = 100


def write_batches(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, StoreTransaction, Scratch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch in a transaction and commits it.

    The batch id is committed with the batch's changes, so a committed batch that Spark retries after
    a crash is skipped. The checkpoint is kept in the store so a restarted query can resume from it.
    ``every`` is a trigger interval such as ``"1 minute"``; if omitted, the query stops after
    processing all available data.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at zero with a new checkpoint, so track them per query id, which also changes.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_key = f"last batch of {name} {query_id}"
        with Scratch(store.spark) as scratch, store.draft() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                process_batch(batch_df, txn, scratch)
                txn.notes[last_batch_key] = batch_id
                for table in txn:
                    txn.merge_appended(table, PARTS_PER_MERGE)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.location}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
