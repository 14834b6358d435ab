"""Run streaming queries with the ``availableNow`` trigger, storing checkpoints alongside their output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from auditcast.runtime import materialize, scratch_space
from auditcast.sources.store import Outputs

FILES_PER_BATCH = 1_000


def append_rows(stream: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Append a stream to table ``name`` through Spark's exactly-once file sink, and return the table."""
    _run_available_now(
        stream.writeStream.format("parquet").option("path", outputs.path(name)),
        outputs,
        name,
    )
    return outputs.spark.read.schema(stream.schema).parquet(outputs.path(name))


def upsert_aggregates(
    stream: DataFrame, outputs: Outputs, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into table ``name``, and return the table."""
    table = outputs.keyed(name, key, stream.schema)
    # Materialize the batch so the state store is updated even on a replay, where the upsert is a no-op.
    for_each_batch(
        stream,
        outputs,
        name,
        lambda batch, batch_id: table.upsert(materialize(batch), batch_id),
    )
    return table.read()


def for_each_batch(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    On restart, Spark replays an unfinished batch with the same ID. Tables staged during a batch
    are deleted when it ends.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(outputs.spark):
            process_batch(batch, batch_id)

    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
        outputs,
        name,
    )


def _run_available_now(writer: DataStreamWriter, outputs: Outputs, name: str) -> None:
    checkpoint_dir = outputs.path(f"{name}_progress")
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
