"""Helpers for reading a landing directory as a stream and starting queries over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.session import is_local, session_defaults
from panelcast.sources.inputs import schema_of
from panelcast.sources.scratch import scratch_scope

# Late data is always accepted, so state is never evicted and belongs on disk, not on the heap.
# These are defaults; the session configuration takes precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileFeed:
    """A streaming Parquet file source, with the checkpoint and trigger settings for one query.

    landing_dir: Directory that is scanned recursively for new files.
    checkpoint_dir: Location of the query's progress and state. Reuse it to resume the query.
    interval: Trigger interval, such as '1 minute'. If omitted, the query processes all available
        files and stops.
    max_files: Maximum files per micro-batch; the rest are deferred to later batches.
    """

    spark: SparkSession
    landing_dir: str
    checkpoint_dir: str
    interval: str | None = None
    max_files: int = 10_000

    def read(self, table_name: str) -> DataFrame:
        """Stream incoming files using the declared schema of the input ``table_name``."""
        reader = self.spark.readStream.schema(schema_of(table_name))
        options = {"recursiveFileLookup": True, "maxFilesPerTrigger": self.max_files}
        return reader.options(**options).parquet(self.landing_dir)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the streaming query defined by ``writer``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint_dir).trigger(
            **trigger
        )
        defaults = dict(_STATE_STORE_SETTINGS)
        if is_local(self.spark):
            # Each partition has its own state store; the default 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with session_defaults(self.spark, defaults):
            return writer.start()

    def for_each_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        handler: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. An interrupted batch is replayed on restart.

        Scratch tables are released after each batch.
        """
        return self.for_each_numbered_batch(
            stream, output_mode, lambda batch_df, _: handler(batch_df)
        )

    def for_each_numbered_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but also pass a zero-based batch ID, stable on replay."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )
