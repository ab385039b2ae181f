"""Run streaming queries that commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dinemart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamTarget:
    """Sink, checkpoint and trigger configuration for a streaming query.

    Attributes:
        warehouse: Warehouse that holds the output tables.
        checkpoint: Checkpoint directory on shared storage. Reusing it resumes the query.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the query processes
            all available data and stops.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, load_id)`` for every micro-batch.

        The load ID is stable across replays of a batch. It includes the query ID, which is stored
        in the checkpoint, so a new query is never mistaken for a replay of an old one.
        """
        query_id: Future[str] = Future()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, f"{query_id.result()}.{batch_id}"
                )
            )
            .start()
        )
        query_id.set_result(query.id)
        return query


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, or fails to start, stop the others."""
    active_queries: list[StreamingQuery] = []
    try:
        for query in queries:
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def is_first_batch(load_id: str) -> bool:
    """Return whether a load ID belongs to the first micro-batch of its query."""
    return load_id.endswith(".0")
