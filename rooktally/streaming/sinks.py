"""Streaming sinks that write to stored tables without data loss or duplicates on restart.

Spark's checkpoint records the input of each micro-batch, and an interrupted batch is replayed on
restart. Every sink in this module is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rooktally.sources.scratch import checkpoint
from rooktally.sources.tables import StoredTable


@dataclass(frozen=True)
class SinkConfig:
    """Output location and trigger settings for a streaming query.

    Attributes:
        folder: the table location. The query's checkpoint is in its ``_checkpoint`` subfolder.
        interval: the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
            available input and then stops, which suits scheduled runs.
    """

    folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start or resume a query that calls ``write_batch`` on each batch of ``stream_df``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/_checkpoint"
        )


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output. Raises if the query failed."""
        self.query.awaitTermination()
        return self.read()


def start_report_sink(
    counts: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    destination: SinkConfig,
) -> StreamingTable:
    """After each batch, overwrite the table with ``summarize`` applied to all running ``counts``.

    Use this for reports where any new input affects every row, such as percentages and ranks.
    """
    spark = counts.sparkSession
    table = StoredTable(spark, destination.folder)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Checkpoint because a report may scan its input repeatedly, but state must update only once.
        table.replace(summarize(checkpoint(batch_df)))

    def read() -> DataFrame:
        if table.exists():
            return table.read()
        return summarize(spark.createDataFrame([], counts.schema))

    return StreamingTable(destination.start(counts, "complete", write_batch), read)


def start_upsert_sink(
    aggregated_df: DataFrame, keys: Sequence[str], destination: SinkConfig
) -> StreamingTable:
    """Start a query that upserts the results of a streaming aggregation by ``keys``.

    Each batch appends only its changed rows, so its cost does not grow with the table. The table
    returns the latest row per key on read and drops superseded rows during compaction.
    """
    spark = aggregated_df.sparkSession
    table = StoredTable(
        spark, destination.folder, schema=aggregated_df.schema, keys=keys
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        # A replayed batch must still be consumed to update state. Upserting it again is idempotent.
        table.append(updates_df)

    return StreamingTable(
        destination.start(aggregated_df, "update", write_batch), table.read
    )
