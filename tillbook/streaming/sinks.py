"""Exactly-once sinks. Each query stores its checkpoint under its destination and resumes from it on restart."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.errors import StoreError
from tillbook.incremental.loads import Merge
from tillbook.storage.versions import Change

CHECKPOINT_FOLDER = "_progress"

_STREAM_METADATA_KEY = "stream"
# Set by Spark while a micro-batch runs. The query ID is stable as long as the checkpoint folder exists.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


def _start_query(
    writer: DataStreamWriter, destination: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{destination}/{CHECKPOINT_FOLDER}")
        .trigger(**trigger)
        .start()
    )


def append_to_folder(
    stream_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder.

    With a trigger ``interval`` such as ``"5 minutes"``, the query keeps running; otherwise it stops after
    processing all available data.
    """
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", folder), folder, interval
    )


def _merge_batch_idempotently(
    change: Change, merge: Merge, batch_df: DataFrame, batch_id: int
) -> None:
    stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
    last_commit = change.marks.get(_STREAM_METADATA_KEY, {"id": stream_id, "batch": -1})
    if last_commit["id"] != stream_id:
        raise StoreError(
            f"The stream that filled {change.root} has lost its progress, so rows would count twice."
        )
    if batch_id > last_commit["batch"]:
        merge(change, batch_df)
        change.marks[_STREAM_METADATA_KEY] = {"id": stream_id, "batch": batch_id}
    else:
        # A replayed batch must still be evaluated, or upstream stateful operators would not commit their state.
        batch_df.count()


def merge_into_tables(
    stream_df: DataFrame, merge: Merge, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Commit one version of a table set per micro-batch. See ``append_to_folder`` for ``interval``.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is not
    applied twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with Change(batch_df.sparkSession, destination) as change:
                _merge_batch_idempotently(change, merge, batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return _start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
        destination,
        interval,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
