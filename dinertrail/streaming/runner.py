"""Base class and shared helpers for streaming jobs.

Exports can arrive days late and out of order, so no job uses a watermark and late rows are never dropped. Each job
keeps its checkpoint and tables in one folder. Every micro-batch is committed atomically under its batch id, so
replaying it after a restart has no effect.
"""

from __future__ import annotations

import abc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.storage.scratch import intermediates_released


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the files under ``folder`` recursively as a stream with an explicit schema.

    Each micro-batch includes all available files, so an export delivered as one folder is not split across batches.
    """
    return spark.readStream.load(folder, file_format, schema, recursiveFileLookup=True)


class StreamJob(abc.ABC):
    """Base class for jobs that incrementally update a table. To resume a job, start a new one on the same folder."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, site: Site = DEFAULT_SITE):
        self.spark = spark
        self.folder = folder
        self.site = site

    @abc.abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abc.abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abc.abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running if given a trigger interval such as ``"5 minutes"``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with intermediates_released():
                self.store(batch, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data and block until it is committed."""
        self.start(*streams).awaitTermination()
