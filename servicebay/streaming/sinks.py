"""Exactly-once streaming sinks.

Without a trigger ``interval`` (such as ``"1 minute"``), a stream processes the available data and stops. When
restarted on the same workspace, it resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from servicebay.sources import filesystem
from servicebay.sources.workspace import Release, Workspace


def _create_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def get_append_table_path(workspace: Workspace, job: str, name: str) -> str:
    """Return the output directory of ``append_to_table``. Spark reads only the committed files in it."""
    return filesystem.join(workspace.root, job, name)


def append_to_table(
    stream_df: DataFrame,
    workspace: Workspace,
    job: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Append each row of a stream to a Parquet table exactly once."""
    checkpoint_dir = filesystem.join(workspace.root, job, "_checkpoint", name)
    return _create_stream_writer(stream_df, checkpoint_dir, interval).start(
        get_append_table_path(workspace, job, name), format="parquet"
    )


def publish_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    job: str,
    apply_batch: Callable[[Release, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Merge each micro-batch into the job's tables with ``apply_batch`` and commit them atomically with the batch ID.

    Spark may replay the last batch after a restart. The batch ID shows whether it was already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_release = workspace.find(job)
        last_batch_id = current_release.notes["batch_id"] if current_release else -1
        if batch_id == last_batch_id:
            # A replayed batch must still be consumed, or the stream's state store would not advance.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == last_batch_id + 1:
            with workspace.amend(job) as release:
                apply_batch(release, batch_df)
                release.notes["batch_id"] = batch_id
        else:
            raise RuntimeError(
                f"the checkpoint of '{job}' is at batch {batch_id}, but its tables are at {last_batch_id}"
            )

    checkpoint_dir = filesystem.join(workspace.root, job, "_checkpoint")
    return (
        _create_stream_writer(stream_df, checkpoint_dir, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
