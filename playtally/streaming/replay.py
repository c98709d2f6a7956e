"""Backfill a streaming job's tables by replaying a stored feed.

A feed stored as a directory of many files can be streamed in place with `read_feed_stream`. Replay is for
single files and catalog tables, whose rows must first be split into batches.
"""

from pyspark.sql import DataFrame

from playtally.functions.dates import epoch_micros
from playtally.operators.batches import batch_number
from playtally.session import temporary_settings
from playtally.sources.feeds import Feeds, read_feed_stream
from playtally.sources.folders import Folder
from playtally.streaming.job import StreamJob

_ARRIVAL_TIME_COLUMNS = {"video_detail": "load_ts", "player_events": "received_ts"}


def replay(job: StreamJob, feeds: Feeds, batches: int = 3) -> DataFrame:
    """Stream the whole feed through a new job in order of arrival, and return the stored result.

    The job's input columns are staged once, partitioned by `delivery`. Each partition is then moved into the
    job's input directory, and the job resumes, processes it as one micro-batch, and stops.
    """
    feed_df = feeds.read(job.feed)
    staging_dir, input_dir = (
        Folder(job.spark, f"{job.folder}/{name}") for name in ("pending", "inbox")
    )
    delivery = batch_number(
        feed_df, epoch_micros(_ARRIVAL_TIME_COLUMNS[job.feed]), batches
    )
    # Allow one concurrent writer per output partition to avoid a sort.
    with temporary_settings(
        job.spark, {"spark.sql.maxConcurrentOutputFileWriters": str(batches + 1)}
    ):
        feed_df.select(*job.columns, delivery.alias("delivery")).write.partitionBy(
            "delivery"
        ).parquet(staging_dir.path)
    if not staging_dir.data_names():
        # Stage one empty batch for an empty feed, so the job still creates its tables.
        feed_df.write.parquet(f"{staging_dir.path}/delivery=0")
    for delivery_id in sorted(
        int(name.removeprefix("delivery=")) for name in staging_dir.data_names()
    ):
        Folder(job.spark, f"{staging_dir.path}/delivery={delivery_id}").move_into(
            input_dir, str(delivery_id)
        )
        job.start(
            read_feed_stream(
                job.spark, job.feed, f"{input_dir.path}/*", columns=job.columns
            )
        ).awaitTermination()
    return job.read()
