"""Micro-batch processing with deterministic batch ids that are stable across replays."""

from collections.abc import Callable
from uuid import UUID, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnmart.scratch import scratch_scope

# Spark local property holding a running batch's query id. The id is stored in the checkpoint, so it survives restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def make_batch_uuid(query_id: str, batch_id: int) -> str:
    """Return a deterministic micro-batch UUID. A new checkpoint gets a new query id, preventing accidental reuse."""
    return str(uuid5(UUID(query_id), str(batch_id)))


def start_foreach_batch_query(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its batch UUID.

    After a restart, the last batch may be replayed with the same UUID. With an ``interval`` such as '5 minutes' the
    query runs until it is stopped; without one it terminates after processing all available data.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        with scratch_scope():
            handler(batch_df, make_batch_uuid(query_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(handle_batch).start()
