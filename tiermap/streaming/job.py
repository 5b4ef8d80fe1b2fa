"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiermap.schemas import TABLES, to_ddl
from tiermap.sources.files import FileSystem


class StreamJob(ABC):
    """Streams Parquet files from `<inbox>/<table>` and maintains output tables under `folder`.

    Progress is checkpointed in the same directory. Spark replays an uncommitted micro-batch
    on restart, so every job's `store` implementation must be idempotent.
    """

    inputs: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"
    # Cap the micro-batch size so that a failure while processing a backlog loses only one batch of work.
    batch_limits: ClassVar[dict[str, int]] = {"maxBytesPerTrigger": 200 << 30}

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all micro-batches processed so far."""

    def arrivals(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        input_dir = f"{self.inbox}/{table}"
        FileSystem(self.spark, input_dir).ensure_folder(input_dir)
        reader = self.spark.readStream.schema(to_ddl(TABLES[table])).option(
            "recursiveFileLookup", True
        )
        return reader.options(**self.batch_limits).parquet(input_dir)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, blocking until complete."""
        self.start().awaitTermination()
