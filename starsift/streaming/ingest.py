"""Streaming ingestion of rating files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.features import with_rating_year
from starsift.sources import delimited
from starsift.sources.replay import split_into_batches, export_lines
from starsift.sources.tables import RATINGS_SCHEMA
from starsift.streaming.running import create_file_stream_reader, start_query


class RatingFileIngest:
    """Appends valid lines to the Parquet table ``output/ratings`` and invalid lines to ``output/rejected_ratings``.

    Both are Spark file sinks, which commit each micro-batch exactly once, so a restart never drops or duplicates lines.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the streaming queries for both tables."""
        lines_df = create_file_stream_reader(
            self.spark, delimited.TEXT_SCHEMA, files_per_batch
        ).text(input_dir)
        parsed_df = delimited.parse_rating_lines(lines_df)
        tables = {
            "ratings": with_rating_year(delimited.accepted_ratings(parsed_df)),
            "rejected_ratings": delimited.rejected_ratings(parsed_df),
        }
        return [
            start_query(
                df.writeStream.format("parquet").option(
                    "path", f"{self.output}/{name}"
                ),
                f"{self.output}/checkpoint/{name}",
                interval,
            )
            for name, df in tables.items()
        ]

    def backfill(
        self, lines_df: DataFrame, input_dir: str, n_deliveries: int
    ) -> DataFrame:
        """Replay archived lines into ``input_dir``, resuming after each batch. Not idempotent: every call appends."""
        for batch_df in split_into_batches(lines_df, "line_no", n_deliveries):
            for query in self.start(export_lines(batch_df, input_dir)):
                query.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.spark.read.schema(f"{RATINGS_SCHEMA}, rating_year int").parquet(
            f"{self.output}/ratings"
        )

    def rejected(self) -> DataFrame:
        schema = f"line string, {RATINGS_SCHEMA}, status string"
        return self.spark.read.schema(schema).parquet(f"{self.output}/rejected_ratings")
