"""Run a streaming query that writes to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import scratch_scope

_NO_BATCH_ID = -1


def run_stream(
    sources: Sources,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    table_name: str,
    poll_interval: str | None = None,
) -> DataFrame:
    """Call ``process_batch`` on each uncommitted micro-batch, then return the table ``table_name``.

    The checkpoint is stored in the output folder, alongside the tables it tracks. On restart, Spark replays
    the uncommitted batch with the same ID and rows. If no file has ever arrived, an empty batch creates the
    tables. ``sources`` is the stream's origin and validates each new file before it is loaded.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        sources.check_arrivals()
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch_with_cleanup)
        .option(
            "checkpointLocation",
            outputs.folder.location(f"stream_progress/{table_name}"),
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    table = outputs.table(table_name)
    if not table.exists():
        process_batch(
            outputs.spark.range(0).to(stream.schema.toNullable()), _NO_BATCH_ID
        )
    return table.read()
