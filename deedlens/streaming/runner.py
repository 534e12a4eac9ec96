"""Helpers for running streaming queries that write to versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import get_shuffle_partitions
from deedlens.scratch import materialize
from deedlens.sources import files


def run_stream(
    stream: DataFrame,
    work_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Run the stream, calling ``batch_handler`` with each micro-batch and its batch ID.

    By default, process all available data and return. With a trigger interval in ``every``, such as
    '1 minute', keep running. The last batch may be replayed with the same ID after a restart; using
    that ID as the ``VersionedTable`` version makes the write idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be fully evaluated exactly once, or its state isn't committed.
        batch_handler(
            batch_df if output_mode == "append" else materialize(batch_df), batch_id
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    query = writer.start(checkpointLocation=files.join(work_dir, "progress"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_session_with_capped_partitions(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Create a session with the same config but at most ``max_partitions`` shuffle partitions.

    Each shuffle partition has a state store that writes files for every batch, so use this for
    streams whose state stays small regardless of input size.
    """
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in spark.conf.getAll.items() - defaults.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        min(get_shuffle_partitions(spark), max_partitions),
    )
    return session
