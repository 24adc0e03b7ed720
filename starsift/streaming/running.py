"""Helpers for creating file stream readers and starting streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

# By default, Spark silently skips files over a week older than the latest one, which can easily affect copied files.
MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up files of any age, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. '1 minute'). If unset, process available data and stop."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
