"""End-to-end study pipeline, from raw text files to the final hold-out RMSE."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.functions.expressions import double, named_exprs
from starsift.operators.splits import HOLDOUT_SEED
from starsift.plans.exploration import write_report
from starsift.plans.holdout import load_raw_data, publish_holdout_split
from starsift.plans.training import SPLIT_PARTS, TrainingStages, train_and_evaluate
from starsift.session import run_concurrently
from starsift.sources.snapshots import Snapshot, run_stage
from starsift.sources.tables import RATING_COLUMNS


@dataclass(frozen=True)
class StudyStages:
    """The snapshots published by the stages of ``run_study``."""

    delivery: Snapshot
    holdout_split: Snapshot
    report: Snapshot
    training: TrainingStages

    def ratings(self) -> DataFrame:
        """Return every loaded rating with its split label (``part``) and, for hold-out rows, its ``prediction``.

        Each row also includes the selected shrinkage ``lam`` and the ``holdout_rmse``.
        """
        split = self.training.split
        evaluation = self.training.evaluation
        parts = {
            part: split.table(part).select("*", *named_exprs(prediction="double(NULL)"))
            for part in SPLIT_PARTS
        }
        parts["holdout"] = evaluation.table("predictions")
        all_ratings = reduce(
            DataFrame.unionByName,
            [df.withColumn("part", lit(part)) for part, df in parts.items()],
        )
        lam_col, rmse_col = named_exprs(
            lam=double(self.training.tuning.info["lam"]),
            holdout_rmse=double(evaluation.info["rmse"]),
        )
        return all_ratings.select(
            *RATING_COLUMNS, "part", lam_col, "prediction", rmse_col
        )


def run_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    seed: int = HOLDOUT_SEED,
) -> StudyStages:
    """Load, split and explore the data, then compare, tune, refit and evaluate models.

    Each stage has its own directory under ``output``. A restart skips completed stages unless the input files or the
    seed have changed.
    """
    ingested = load_raw_data(spark, ratings_path, movies_path, output)
    split = publish_holdout_split(ingested, output, seed=seed)
    dev, holdout = (
        split.table(part).select(*RATING_COLUMNS) for part in ("dev", "holdout")
    )
    movies = ingested.table("movies")
    report, training = run_concurrently(
        spark,
        [
            lambda: run_stage(
                spark,
                f"{output}/report",
                split.version,
                lambda draft: write_report(draft, dev, movies),
            ),
            lambda: train_and_evaluate(
                dev, holdout, movies, output, source=split.version, seed=seed + 1
            ),
        ],
    )
    return StudyStages(ingested, split, report, training)
