"""The rating event stream and the base class for jobs that consume it.

No job uses a watermark or Spark's state store, so late events are never dropped. Processed event IDs and all
aggregates per movie, user or pair are stored in ``IncrementalTable``s, to which each micro-batch adds a change under
its batch number.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import SECONDS_PER_DAY, epoch_seconds_to_utc_date
from starsift.operators.joins import prefilter_by_keys
from starsift.session import run_concurrently
from starsift.sources.incremental import IncrementalTable
from starsift.sources.replay import split_into_batches
from starsift.sources.scratch import materialize, release
from starsift.sources.tables import FEED_SCHEMA
from starsift.streaming.running import create_file_stream_reader, start_query

RECEIVED_DAY_NUMBER = f"floor(unix_seconds(received_at) / {SECONDS_PER_DAY})"


def read_events(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from Parquet files in ``input_dir``. Files may arrive out of order and contain duplicates."""
    return create_file_stream_reader(spark, FEED_SCHEMA, files_per_batch).parquet(
        input_dir
    )


def received_day() -> Column:
    return epoch_seconds_to_utc_date(unix_seconds("received_at")).alias("received_day")


class FeedJob(ABC):
    """Base class for jobs that process each event exactly once, with their tables and checkpoint under ``output``.

    Processed event IDs are partitioned by the day of ``received_at``, which is the same for all duplicates of an
    event. Deduplication therefore reads only the days present in a batch, regardless of how long the job has run.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        schema = "event_id bigint, received_at timestamp"
        self._seen = IncrementalTable(
            spark, f"{output}/seen_events", schema, partition_by=RECEIVED_DAY_NUMBER
        )

    def transform(self, events_df: DataFrame) -> DataFrame:
        """Transform a batch's new events before they are passed to ``store``."""
        return events_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        """Write one micro-batch of ``transform`` output. After a failure, it is retried with the same batch."""

    def account(
        self, delivered_df: DataFrame, new_events_df: DataFrame, batch_number: int
    ) -> None:
        """Audit hook for a batch's rows, including duplicates, and its new events. Called even if none are new."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the output table."""

    def start(
        self, events_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream from ``read_events``."""
        return start_query(
            events_df.writeStream.foreachBatch(self._process),
            f"{self.output}/checkpoint",
            interval,
        )

    def backfill(
        self, feed_df: DataFrame, input_dir: str, n_deliveries: int
    ) -> DataFrame:
        """Replay an archived feed into ``input_dir`` in arrival order, resuming the job after each batch."""
        for batch_df in split_into_batches(
            feed_df, unix_micros("received_at"), n_deliveries
        ):
            batch_df.write.mode("append").parquet(input_dir)
            self.start(read_events(self.spark, input_dir)).awaitTermination()
        return self.result()

    def _process(self, delivered_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        days = {
            day
            for (day,) in delivered_df.selectExpr(RECEIVED_DAY_NUMBER)
            .distinct()
            .collect()
        }
        # Read only earlier batches, so a retry is not deduplicated against its own previous attempt.
        seen_ids_df = prefilter_by_keys(
            self._seen.read(before=batch_number, partitions=days).select("event_id"),
            delivered_df,
            "event_id",
        )
        new_events_df = materialize(
            delivered_df.dropDuplicates(["event_id"]).join(
                seen_ids_df, "event_id", "left_anti"
            )
        )
        try:
            actions = [lambda: self.account(delivered_df, new_events_df, batch_number)]
            if not new_events_df.isEmpty():
                actions.append(
                    lambda: self._seen.add(
                        new_events_df.select("event_id", "received_at"), batch_number
                    )
                )
                actions.append(
                    lambda: self.store(self.transform(new_events_df), batch_number)
                )
            run_concurrently(self.spark, actions)
        finally:
            release(new_events_df)
