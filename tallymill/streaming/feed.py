"""A streaming file source with exactly-once processing."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Feed:
    """The input directory and checkpoint location of a streaming job.

    With a trigger ``interval`` such as ``"5 minutes"``, the job keeps running. Without one, it
    processes the available files and stops. On restart, it resumes from its ``checkpoint``.

    If ``archive`` is set, Spark moves processed files there to keep listing fast. The job still
    tracks every file name; to bound that metadata, periodically switch to a new directory and
    checkpoint. Any number of feeds may write to the same table, one at a time.
    """

    folder: str
    checkpoint: str
    file_format: str = "parquet"
    options: Mapping[str, str | bool] = field(default_factory=dict)
    files_per_batch: int = 10_000
    interval: str | None = None
    archive: str | None = None

    def arrivals(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame that reads the input directory recursively."""
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
            # By default, Spark skips files last modified more than a week before the newest one.
            "maxFileAge": "100000d",
            **self.options,
        }
        if self.archive:
            options |= {"cleanSource": "archive", "sourceArchiveDir": self.archive}
        return spark.readStream.load(self.folder, self.file_format, schema, **options)

    def consume(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch of ``stream_df`` and its ID.

        After a restart, the last batch may be replayed with the same rows and the same ID.
        """
        # Batch IDs reset with a new checkpoint, so prefix them with the query ID, which is stored
        # in the checkpoint and is only available once the query has started.
        query_id: Future[str] = Future()

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{query_id.result()}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=self.checkpoint)
        query_id.set_result(query.id)
        return query
