"""Apply each micro-batch of a stream to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.storage.scratch import scratch_scope
from nightledger.storage.warehouse import Load, Warehouse

BatchStep = Callable[[Load, DataFrame], None]

# Control table that stores the last committed batch ID for each stream.
STREAM_BATCHES = "stream_batches"


def follow(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    *,
    interval: str | None = None,
    afterwards: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a streaming query that runs ``step`` on each micro-batch in a separate warehouse load.

    With an ``interval`` such as ``"1 minute"``, the query keeps running; otherwise it processes the
    available data and stops. When restarted with the same ``name``, it resumes from its checkpoint
    in the warehouse and does not reapply a batch that was committed just before the stop.
    The ``afterwards`` callback runs after every batch, including replays, and must be idempotent.
    """

    @scratch_scope(warehouse.spark)
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.control(STREAM_BATCHES).get(name, -1):
            with warehouse.load() as load:
                step(load, batch_df)
                load.record(STREAM_BATCHES, name, batch_id)
        if afterwards is not None:
            afterwards()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", warehouse.root.path(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )
