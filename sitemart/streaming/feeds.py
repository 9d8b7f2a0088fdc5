"""Base class for streaming jobs that read file feeds and commit each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sitemart.incremental.tables import StatefulJob
from sitemart.model.spec import Source
from sitemart.plans.cleaning import clean
from sitemart.session import setting
from sitemart.storage.scratch import materialize, temporary_stages
from sitemart.storage.snapshots import SnapshotTransaction

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class FeedJob(StatefulJob, ABC):
    """Maintain tables in ``folder`` from the Parquet files landing in ``<feed_dir>/<source>/``.

    There is no watermark, because corrections can arrive months late and must not be dropped. Each
    micro-batch is committed with its batch ID, so replays after a crash are idempotent. State that
    can never expire is kept off-heap in RocksDB.
    """

    sources: ClassVar[tuple[Source, ...]]
    output_mode: ClassVar[str] = "append"

    def transform(self, feeds: Mapping[Source, DataFrame]) -> DataFrame:
        """Build the stream that ``update`` consumes. Defaults to the job's single cleaned feed."""
        (feed_df,) = feeds.values()
        return feed_df

    @abstractmethod
    def update(self, txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        """Apply one staged micro-batch to the tables in the transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed micro-batch."""

    def start(
        self,
        feed_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        With a trigger ``interval`` such as ``"5 minutes"`` it runs until stopped. Without one it
        processes all available files and terminates.
        """
        feeds = {
            source: self.spark.readStream.schema(source.raw_schema)
            .options(
                **(
                    {"maxFilesPerTrigger": max_files_per_batch}
                    if max_files_per_batch
                    else {}
                )
            )
            .parquet(f"{feed_dir}/{source.name}", recursiveFileLookup=True)
            for source in self.sources
        }
        stream_df = self.transform(
            {source: clean(feed_df, source) for source, feed_df in feeds.items()}
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/checkpoint")
            .foreachBatch(self.commit_batch)
            .trigger(**trigger)
        )
        with setting(self.spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
            return writer.start()

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch unless it has already been committed."""
        txn = self.store.draft()
        if batch_id <= txn.properties.get("batch_id", -1):
            # Force evaluation: Spark saves streaming state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_stages():
            # The batch's session may have AQE disabled; the job's keeps the configured setting.
            self.update(txn, materialize(batch_df, reader=self.spark))
        txn.commit(batch_id=batch_id)
