"""Replay snapshot tables through a streaming job for a backfill or a test run."""

from collections.abc import Callable, Sequence
from posixpath import join

from pyspark.sql import SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from dinemart.schemas import TABLES
from dinemart.session import run_concurrently
from dinemart.sources import paths
from dinemart.sources.scratch import new_scratch_path
from dinemart.sources.snapshot import read_table
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.runner import StreamTarget

NUM_DELIVERIES = 3


def replay(
    spark: SparkSession,
    sf_dir: str,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Stream all rows of the tables through ``start_query(*streams, target=...)``, in no particular order.

    The rows land in an input directory as several file deliveries. The job processes each delivery,
    stops, and restarts from its checkpoint for the next, like a scheduled ingestion job.
    """
    replay_dir = new_scratch_path(spark, "replay")

    def stage_deliveries(table: str) -> None:
        df = read_table(spark, sf_dir, table).withColumn(
            "delivery", floor(rand(seed=0) * num_deliveries)
        )
        df.write.partitionBy("delivery").parquet(join(replay_dir, "pending", table))
        paths.make_folder(spark, join(replay_dir, "inbox", table))

    run_concurrently(spark, stage_deliveries, tables)
    target = StreamTarget(warehouse, join(replay_dir, "checkpoint"))
    streams = [
        spark.readStream.schema(TABLES[table]).parquet(
            join(replay_dir, "inbox", table), recursiveFileLookup=True
        )
        for table in tables
    ]
    for delivery_id in range(num_deliveries):
        for table in tables:
            delivery_dir = join(replay_dir, "pending", table, f"delivery={delivery_id}")
            if not paths.exists(spark, delivery_dir):
                read_table(spark, sf_dir, table).limit(0).write.parquet(delivery_dir)
            paths.move(
                spark, delivery_dir, join(replay_dir, "inbox", table, str(delivery_id))
            )
        start_query(*streams, target=target).awaitTermination()
