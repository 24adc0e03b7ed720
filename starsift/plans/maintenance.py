"""Update stored tables and refresh the saved model. Each job updates its target atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from starsift.functions.numbers import on_scale
from starsift.models.effects import EffectsModel, fit_effects
from starsift.operators.upserts import (
    CLAIM_TYPE,
    PAIR,
    claims_that_win,
    strongest_claims,
    upsert_movies,
)
from starsift.plans.ingest import load_movie_tables
from starsift.session import run_concurrently
from starsift.sources.incremental import IncrementalTable
from starsift.sources.scratch import materialize, release
from starsift.sources.snapshots import find_snapshot, open_snapshot, publish
from starsift.sources.tables import FEED_SCHEMA, RATING_COLUMNS


def merge_catalog(
    spark: SparkSession,
    delivery_path: str,
    output: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Upsert incoming catalogue files into the ``movies`` table of ``output/catalog``, seeded from ``initial`` if absent.

    Returns every movie with its merge action. No new catalogue version is published if nothing changed.
    Newly rejected lines are appended to ``catalog_quarantine``.
    """
    catalog_path = f"{output}/catalog"
    if initial is not None and find_snapshot(spark, catalog_path) is None:
        publish(spark, catalog_path, movies=initial)
    incoming = load_movie_tables(spark, delivery_path)
    _append_new_rejects(
        catalog_quarantine(spark, output), incoming["rejected_movies"], "line"
    )
    merged = materialize(
        upsert_movies(
            open_snapshot(spark, catalog_path).table("movies"), incoming["movies"]
        )
    )
    if not merged.filter("action != 'unchanged'").isEmpty():
        publish(spark, catalog_path, movies=merged.drop("action"))
    return merged


def catalog_quarantine(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table of lines rejected by ``merge_catalog``, each recorded from the first batch that contained it."""
    return IncrementalTable(
        spark, f"{output}/rejected_movies", "line string, status string"
    )


class CurrentRatings:
    """A persisted table of the current rating for each (user, movie) pair."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.quarantine = IncrementalTable(
            spark, f"{output}/rejected_events", FEED_SCHEMA
        )
        schema = f"user_id bigint, movie_id bigint, claim {CLAIM_TYPE}"
        self._claims = IncrementalTable(
            spark, f"{output}/current_ratings", schema, PAIR, {"claim": "max(claim)"}
        )

    def seed(self, history: DataFrame) -> None:
        """Initialize the table from the valid ratings in ``history``. No-op if it is already initialized."""
        self._claims.seed(strongest_claims(history.filter(on_scale())))

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert rating events and return every (user, movie) pair with its merge action.

        Only events that add a pair or supersede its stored rating are written, so the merge is idempotent. New events
        without a valid rating are appended to ``quarantine``.
        """
        is_valid = coalesce(on_scale(), lit(False))
        incoming, _ = run_concurrently(
            self._spark,
            [
                lambda: materialize(strongest_claims(feed.filter(is_valid))),
                lambda: _append_new_rejects(
                    self.quarantine, feed.filter(~is_valid), "event_id"
                ),
            ],
        )
        existing = self._claims.read()
        upserts = materialize(claims_that_win(existing, incoming))
        if not upserts.isEmpty():
            self._claims.add(upserts.drop("action"))
        unchanged = existing.join(upserts, list(PAIR), "left_anti").withColumn(
            "action", lit("kept")
        )
        return unchanged.unionByName(upserts).select(
            *PAIR, "claim.rating", "claim.ts", "action"
        )

    def read(self) -> DataFrame:
        return self._claims.read().select(*PAIR, "claim.rating", "claim.ts")


def refresh_model(
    model_path: str, history: DataFrame, feed: DataFrame, movies: DataFrame
) -> DataFrame:
    """Publish a new version of a saved model and return its coefficients with their previous values (``old_coef``).

    New ratings shift the global mean and therefore every effect, so the model is fully refitted with its saved
    shrinkage on the valid ratings in ``history`` and the deduplicated valid events in ``feed``. No state is
    accumulated, so reruns do not double-count events.
    """
    spark = history.sparkSession
    snapshot = open_snapshot(spark, model_path)
    if snapshot.info.get("kind") != "effects":
        raise ValueError(
            f"{model_path} does not hold a plain additive model, the only kind that can be refreshed"
        )
    old_model = EffectsModel.read_from(snapshot)
    events = materialize(
        feed.filter(on_scale())
        .select("event_id", *RATING_COLUMNS)
        .distinct()
        .drop("event_id")
    )
    new_model = fit_effects(
        history.filter(on_scale()).unionByName(events), movies, old_model.shrinkage
    ).save(spark, model_path)
    return new_model.compared_with(old_model)


def _append_new_rejects(
    quarantine: IncrementalTable, rejected: DataFrame, key: str
) -> None:
    new_rejects = materialize(
        rejected.join(quarantine.read().select(key).distinct(), key, "left_anti")
    )
    if not new_rejects.isEmpty():
        quarantine.add(new_rejects)
    release(new_rejects)
