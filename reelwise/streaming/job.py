"""Base classes that manage streaming jobs' output folders, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwise.sources.workspace import materialize, scratch_scope

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggered every ``interval``.

        Without an interval, the query processes the available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.trigger(**trigger).start()

    def run(
        self,
        stream: DataFrame,
        interval: str | None = None,
        other_jobs: Sequence["StreamJob"] = (),
    ) -> DataFrame:
        """Start the query, await termination and return the result.

        ``other_jobs`` read the same stream concurrently. If any job fails, all are stopped.
        """
        with ExitStack() as stack:
            queries = []
            for job in (self, *other_jobs):
                queries.append(job.start(stream, interval))
                stack.callback(queries[-1].stop)
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=5)
                ]
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the stream runs."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer for the job's sink."""


class TableJob(StreamJob):
    """A job that merges micro-batches into tables, using batch names to make replays idempotent."""

    def _changes(self, stream: DataFrame) -> DataFrame:
        """Transform the stream into rows to merge. Aggregations emit only the updated groups."""
        return stream

    @abstractmethod
    def _apply(self, changes: DataFrame, batch: str) -> None:
        """Merge one micro-batch of `_changes` into the tables."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once. Reading it back through
        # the job's own session restores adaptive query execution, which Spark disables in stateful
        # streams.
        with scratch_scope(self.spark):
            self._apply(materialize(changes, self.spark), f"batch-{batch_id}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB if no state store provider is configured, since state grows with the feed."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
