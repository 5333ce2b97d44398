"""Base class for streaming jobs: a Parquet file source, a checkpoint and a micro-batch handler.

Stores report days or weeks late and no data may be dropped, so a watermark could never evict
anything from a state store. The jobs keep their state in partitioned tables (``SlicedTable``)
instead. A batch processes only the partitions it affects, and every handler is idempotent, so
Spark's at-least-once replay of a failed batch is effectively exactly-once. Jobs that partition by
time take a ``period``: 'week' by default; use 'day' at around a million rows per day.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources import schemas
from shelfcast.sources.sliced import SlicedTable


class FileStreamJob(ABC):
    """A streaming job that reads files from ``inbox`` and stores its tables under ``folder``."""

    schema: ClassVar[schemas.Schema]

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    def table(self, name: str, partition_expr: str) -> SlicedTable:
        """Return the named table under the job's directory."""
        return SlicedTable(self.spark, f"{self.folder}/{name}", partition_expr)

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from the checkpoint.

        With a trigger interval such as '1 minute', the query runs until stopped. Without one, it
        processes the available files and terminates, which suits scheduled runs.
        """
        reader = self.spark.readStream.schema(schemas.to_ddl(self.schema))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            reader.parquet(self.inbox)
            .writeStream.foreachBatch(lambda batch_df, _: self.process(batch_df))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay a stored log through the stream and return the final result.

        Each batch is appended to ``inbox``, then processed by resuming from the checkpoint.
        """
        for batch_df in batches:
            batch_df.write.parquet(self.inbox, mode="append")
            self.catch_up()
        return self.read()
