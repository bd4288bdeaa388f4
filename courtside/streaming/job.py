"""Shared streaming job logic: query startup and exactly-once batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtside.filesystem import FileSystem
from courtside.session import unless_set
from courtside.sinks.keyed_table import KeyedTable
from courtside.sources.declared import SchemaError
from courtside.workspace import scratch_space


class CheckpointError(RuntimeError):
    """A job's output tables were written under a different checkpoint than the current one."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch writer and a reader for the output so far.

    Offsets and state live in ``<folder>/checkpoint``. On restart Spark replays the unfinished
    batch with the same id, so ``store`` must be idempotent per batch id. A new checkpoint would
    reuse those ids, so the job records which checkpoint its tables belong to.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with a processing-time trigger of ``interval``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        try:
            self._start(availableNow=True).awaitTermination()
        except StreamingQueryException as error:
            if schema_error := SchemaError.behind(error):
                raise schema_error from error
            raise
        return self.result()

    def _query_ids(self) -> tuple[str | None, str | None]:
        """Return the ids of the checkpoint's query and of the query that wrote the tables."""
        filesystem = FileSystem(self.stream.sparkSession)
        checkpoint_query_id = filesystem.read_text(f"{self.folder}/checkpoint/metadata")
        return checkpoint_query_id, filesystem.read_text(
            f"{self.folder}/written_by.json"
        )

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        checkpoint_query_id, writer_query_id = self._query_ids()
        if writer_query_id and writer_query_id != checkpoint_query_id:
            raise CheckpointError(
                f"The checkpoint of {self.folder} is gone. Restore it, or rebuild in a new folder."
            )
        spark = self.stream.sparkSession
        sc = spark.sparkContext
        # Each shuffle partition gets a state store, so the default 200 only add overhead locally.
        local_settings = {"spark.sql.shuffle.partitions": sc.defaultParallelism}
        with unless_set(spark, local_settings if sc.master.startswith("local") else {}):
            return (
                self.stream.writeStream.outputMode("update")
                .foreachBatch(self._store_batch)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/checkpoint")
            )

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_query_id, writer_query_id = self._query_ids()
        if not writer_query_id:
            FileSystem(batch.sparkSession).write_text(
                f"{self.folder}/written_by.json", checkpoint_query_id
            )
        with scratch_space(batch.sparkSession):
            self.store(batch, batch_id)


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def upsert_updates(table: KeyedTable, updates: DataFrame, batch_id: int) -> None:
    """Upsert the rows that a streaming aggregation updated in one batch."""
    if not table.upsert(batch_label(batch_id), updates):
        # This replayed batch is already committed, but must still run for Spark to save its state.
        updates.write.format("noop").mode("append").save()
