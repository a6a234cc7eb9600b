"""Streaming query configuration and lifecycle: checkpoint location, starting offsets and trigger."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, replace
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonewatt.session import default_settings, is_local
from zonewatt.sources.files import ParquetFolder
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.topic import StartingOffsets, Topic

STREAM_SETTINGS = {
    # State grows with the topic, so keep it on disk and upload only the changelog after each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A batch is cached for only seconds, and compressing it costs half as much as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class StreamingJob:
    """A handle to a streaming job's `queries` and its `output`, which can be read while the job runs."""

    def __init__(self, output: ParquetFolder | KeyedTable, *queries: StreamingQuery):
        self.output = output
        self.queries = queries

    def stop(self) -> None:
        """Stop the job. A run with the same checkpoint resumes where it left off."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamRun:
    """Configuration and launcher for one run of a streaming job.

    Offsets saved in `checkpoint` always override `start`. With `until_drained`, starting the job blocks
    until all available data is processed; otherwise the job runs in the background until it is
    stopped, triggering a micro-batch every `interval`.
    """

    checkpoint: str
    start: StartingOffsets = "latest"
    until_drained: bool = False
    interval: str = "0 seconds"

    def __post_init__(self) -> None:
        if self.start not in get_args(StartingOffsets):
            raise ValueError(
                f"start must be one of {get_args(StartingOffsets)}, got {self.start!r}"
            )

    @classmethod
    def drain(cls, checkpoint: str) -> "StreamRun":
        """Create a run that processes the backlog of the job at `checkpoint` and then stops."""
        return cls(checkpoint, start="earliest", until_drained=True)

    def stage(self, name: str) -> "StreamRun":
        """Return a copy of this run with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def subscribe(self, topic: Topic) -> DataFrame:
        """Return a streaming DataFrame of the records in `topic` for this run to process."""
        return topic.stream(self.start, self.checkpoint)

    def append_to_folder(
        self, stream: DataFrame, path: str, *partition_by: str
    ) -> StreamingJob:
        """Append `stream` to a Parquet folder, exactly once, through Spark's file sink."""
        writer = (
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        query = self._finish(self._start(stream.sparkSession, writer))
        return StreamingJob(
            ParquetFolder(stream.sparkSession, path, stream.schema), query
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch(batch, batch_name)` for every micro-batch of `stream`.

        The batch name is stable across retries. It includes the query id, so it is unique even across
        checkpoints, although a new checkpoint restarts batch ids from 0.
        """
        query_id: Future[str] = Future()
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            lambda batch, batch_id: write_batch(
                batch, f"{query_id.result()}-{batch_id}"
            )
        )
        query = self._start(stream.sparkSession, writer)
        query_id.set_result(query.id)
        return self._finish(query)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_drained
            else {"processingTime": self.interval}
        )
        # State partitions are never coalesced at runtime, and the default of 200 is too many for local mode.
        local_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with default_settings(
            spark, STREAM_SETTINGS | (local_settings if is_local(spark) else {})
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _finish(self, query: StreamingQuery) -> StreamingQuery:
        if self.until_drained:
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return query
