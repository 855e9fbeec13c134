"""Base class for streaming jobs with a job directory, checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelrisk.session import configured, is_local
from panelrisk.sources import storage


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one directory and resumes from it on restart.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Tables use that ID as their
    version and skip versions that are already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or with ``availableNow`` if omitted."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        # Each state store partition writes files in every micro-batch, so in local mode having more partitions
        # than cores only adds overhead.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        with configured(
            self.spark,
            {"spark.sql.shuffle.partitions": num_cores} if is_local(self.spark) else {},
        ):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the result table."""
        self.start(*streams).awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        return storage.join(self.folder, name)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed micro-batch."""


def drain_batch(batch_df: DataFrame) -> None:
    """Write an already stored micro-batch to the noop sink. A stateful query must evaluate it to commit its state."""
    batch_df.write.format("noop").mode("overwrite").save()
