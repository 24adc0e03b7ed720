"""Exactly-once storage of feed events, with daily reconciliation counts for all delivered rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from starsift.functions.expressions import named_exprs
from starsift.functions.numbers import on_scale
from starsift.session import run_concurrently
from starsift.sources.incremental import IncrementalTable
from starsift.sources.tables import FEED_SCHEMA
from starsift.streaming.feed import FeedJob, received_day

OUTCOMES = ("delivered", "stored", "quarantined")


class ReconciledFeed(FeedJob):
    """Stores events with a valid rating unchanged, regardless of age, and quarantines the rest."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._stored = IncrementalTable(spark, f"{output}/events", FEED_SCHEMA)
        self._quarantined = IncrementalTable(spark, f"{output}/quarantine", FEED_SCHEMA)
        schema = ", ".join(
            ["received_day date", *(f"n_{outcome} bigint" for outcome in OUTCOMES)]
        )
        merge_exprs = {f"n_{outcome}": f"sum(n_{outcome})" for outcome in OUTCOMES}
        self._days = IncrementalTable(
            spark, f"{output}/daily_account", schema, ["received_day"], merge_exprs
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        is_valid = on_scale().eqNullSafe(True)
        run_concurrently(
            self.spark,
            [
                lambda: self._stored.add(batch_df.filter(is_valid), batch_number),
                lambda: self._quarantined.add(batch_df.filter(~is_valid), batch_number),
            ],
        )

    def account(
        self, delivered_df: DataFrame, new_events_df: DataFrame, batch_number: int
    ) -> None:
        new_outcomes_df = new_events_df.select(
            received_day(),
            when(on_scale(), "stored").otherwise("quarantined").alias("outcome"),
        )
        outcomes_df = new_outcomes_df.union(
            delivered_df.select(received_day(), lit("delivered"))
        )
        count_exprs = named_exprs(
            **{
                f"n_{outcome}": f"count_if(outcome = '{outcome}')"
                for outcome in OUTCOMES
            }
        )
        self._days.add(
            outcomes_df.groupBy("received_day").agg(*count_exprs), batch_number
        )

    def result(self) -> DataFrame:
        """Return delivered, stored, quarantined and duplicate row counts per UTC arrival date."""
        return self._days.read().select(
            "*", *named_exprs(n_copies="n_delivered - n_stored - n_quarantined")
        )

    def events(self) -> DataFrame:
        return self._stored.read()

    def quarantined(self) -> DataFrame:
        return self._quarantined.read()
