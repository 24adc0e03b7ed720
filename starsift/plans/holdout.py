"""Load raw text files and split the ratings into development and hold-out sets."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.features import enrich_with_movies
from starsift.operators.splits import (
    HOLDOUT_SEED,
    HOLDOUT_SHARE,
    filter_cold_start_rows,
    split_holdout,
)
from starsift.plans.ingest import load_movie_tables, load_rating_tables
from starsift.sources.files import fingerprint
from starsift.sources.snapshots import SnapshotDraft, Snapshot, run_stage


def load_raw_data(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str
) -> Snapshot:
    """Run the ``output/delivery`` stage, which writes typed ``ratings`` and ``movies`` and their rejected lines."""

    def build(draft: SnapshotDraft) -> None:
        draft.write(
            **load_rating_tables(spark, ratings_path),
            **load_movie_tables(spark, movies_path),
        )

    inputs = [ratings_path, movies_path, fingerprint(spark, ratings_path, movies_path)]
    return run_stage(spark, f"{output}/delivery", inputs, build)


def publish_holdout_split(
    ingested: Snapshot,
    output: str,
    share: float = HOLDOUT_SHARE,
    seed: int = HOLDOUT_SEED,
) -> Snapshot:
    """Run the ``output/holdout_split`` stage, publishing ``dev`` and ``holdout`` only if the coverage check passes."""

    def build(draft: SnapshotDraft) -> None:
        split = split_holdout(ingested.table("ratings"), share, seed)
        movies = ingested.table("movies")
        draft.write(
            **{
                part: enrich_with_movies(split.filter(split.part == part), movies)
                for part in ("dev", "holdout")
            }
        )
        validate_coverage(draft.table("holdout"), draft.table("dev"))

    return run_stage(
        ingested.spark,
        f"{output}/holdout_split",
        [ingested.version, share, seed],
        build,
    )


def prepare_holdout(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    share: float = HOLDOUT_SHARE,
    seed: int = HOLDOUT_SEED,
) -> Snapshot:
    """Load the files and split the ratings. A restart skips completed stages and produces the same two tables."""
    return publish_holdout_split(
        load_raw_data(spark, ratings_path, movies_path, output), output, share, seed
    )


def validate_coverage(holdout: DataFrame, dev: DataFrame) -> None:
    """Raise ``ValueError`` if any user or movie in ``holdout`` is missing from ``dev``."""
    n_cold_start = filter_cold_start_rows(
        holdout.select("user_id", "movie_id"), dev
    ).count()
    if n_cold_start:
        raise ValueError(
            f"{n_cold_start} hold-out ratings have a user or movie that the development set lacks"
        )
