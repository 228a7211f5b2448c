"""Read incoming files as a stream and process each micro-batch with a callback."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files under ``path``, searched recursively.

    ``max_batch_bytes`` splits a backlog across multiple micro-batches.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval such as ``"5 minutes"``, the query processes all available data and stops.
    A query restarted with the same ``checkpoint`` resumes where the previous one stopped.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and a tag that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()
