"""Backfill a streaming job by replaying historical data through its feed in chunks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitemart.concurrency import for_each
from sitemart.model.spec import ORDER_COLUMN, Source
from sitemart.plans.batch import Batch
from sitemart.storage.files import FileSystem
from sitemart.streaming.feeds import FeedJob


def backfill(
    job: FeedJob, history: Batch, feed_dir: str, num_chunks: int = 3
) -> DataFrame:
    """Replay every row of ``history`` through the job and return the job's result.

    Rows are assigned to chunks by a hash of their position, which balances chunk sizes and ignores
    arrival order. The job stops after each chunk and resumes from its checkpoint for the next.
    """
    fs = FileSystem(job.spark, feed_dir)
    staging_dir = f"{feed_dir}/backfill"

    def stage_chunks(source: Source) -> None:
        chunked_df = history.raw(source).withColumn(
            "wave", expr(f"pmod(xxhash64({ORDER_COLUMN}), {num_chunks})")
        )
        chunked_df.write.partitionBy("wave").parquet(f"{staging_dir}/{source.name}")
        fs.make_folder(f"{feed_dir}/{source.name}")

    for_each(job.spark, job.sources, stage_chunks)
    for chunk_id in range(num_chunks):
        for source in job.sources:
            chunk_path = f"{staging_dir}/{source.name}/wave={chunk_id}"
            if fs.exists(chunk_path):
                fs.move(chunk_path, f"{feed_dir}/{source.name}/backfill-{chunk_id}")
        job.start(feed_dir).awaitTermination()
    return job.result()
