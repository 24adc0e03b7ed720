"""Tune and fit a model on development ratings, then save and evaluate it. A restart skips completed stages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.expressions import double, named_exprs
from starsift.functions.numbers import on_scale
from starsift.models import tuning
from starsift.models.effects import TARGET_RMSE, EffectsModel, fit_effects
from starsift.models.evaluation import overall_error
from starsift.models.trials import Experiment
from starsift.operators.splits import (
    VALIDATION_SEED,
    VALIDATION_SHARE,
    split_validation,
)
from starsift.sources.files import fingerprint
from starsift.sources.scratch import materialize
from starsift.sources.snapshots import SnapshotDraft, Snapshot, publishing, run_stage
from starsift.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, RATING_COLUMNS

logger = logging.getLogger(__name__)

SPLIT_PARTS = ("train", "validation", "dropped")
FINAL_LABEL = "Final hold-out"


@dataclass(frozen=True)
class TrainingStages:
    """The snapshots published by the stages of ``train_and_evaluate``.

    Attributes:
        split: the ``train``, ``validation`` and ``dropped`` tables.
        tuning: the ``curve`` and ``comparison`` tables, and the selected ``lam``.
        model: the final model, which ``EffectsModel.load`` reads from ``output/model``.
        evaluation: the hold-out ``predictions`` table, and the metrics ``n``, ``rmse`` and ``meets_target``.
    """

    split: Snapshot
    tuning: Snapshot
    model: Snapshot
    evaluation: Snapshot

    def results(self) -> DataFrame:
        """Return the validation RMSE of the seven candidate models and the hold-out RMSE of the final model."""
        final_step = len(tuning.NESTED_MODEL_SHRINKAGES) + 2
        labels = named_exprs(
            step=str(final_step),
            model=repr(FINAL_LABEL),
            lam=double(self.tuning.info["lam"]),
        )
        holdout_metrics = overall_error(self.evaluation.table("predictions")).select(
            *labels, "n", "rmse"
        )
        metrics = (
            self.tuning.table("comparison").drop("gain").unionByName(holdout_metrics)
        )
        return metrics.select(
            "step",
            "model",
            "lam",
            *named_exprs(mu=double(self.model.info["mu"])),
            "n",
            "rmse",
        )


def train_and_evaluate(
    dev: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    output: str,
    source: object,
    seed: int = VALIDATION_SEED,
    share: float = VALIDATION_SHARE,
    grid: Sequence[float] = tuning.SHRINKAGE_GRID,
) -> TrainingStages:
    """Split valid ``dev`` ratings, compare and tune models, refit on all of ``dev`` and evaluate on ``holdout``.

    ``source`` is a JSON-serializable value that must change whenever any of the three inputs does; see ``run_stage``.
    Hold-out ratings are used only in the evaluation stage.
    """
    spark = dev.sparkSession

    def build_split(draft: SnapshotDraft) -> None:
        split_df = split_validation(dev, share, seed)
        draft.write(
            **{
                part: split_df.filter(split_df.part == part).select(*RATING_COLUMNS)
                for part in SPLIT_PARTS
            }
        )

    split = run_stage(
        spark, f"{output}/validation_split", [source, share, seed], build_split
    )

    def build_tuning(draft: SnapshotDraft) -> None:
        experiment = Experiment.holdout(
            split.table("train"), split.table("validation"), movies
        )
        scores = materialize(tuning.score_comparison_trials(experiment, grid))
        draft.write(
            curve=tuning.build_sweep_curve(scores, grid),
            comparison=tuning.build_comparison_table(scores, grid),
        )
        draft.info.update(
            lam=tuning.select_best_shrinkage(draft.table("curve")),
            mu=experiment.means[0],
        )

    tuning_result = run_stage(
        spark, f"{output}/tuning", [split.version, list(grid)], build_tuning
    )

    def build_model(draft: SnapshotDraft) -> None:
        fit_effects(
            dev, movies, tuning_result.info["lam"], mu=tuning_result.info["mu"]
        ).write_to(draft)

    model = run_stage(spark, f"{output}/model", tuning_result.version, build_model)

    def build_evaluation(draft: SnapshotDraft) -> None:
        predictions = EffectsModel.read_from(model).predict(holdout, movies)
        draft.write(predictions=predictions.select(*RATING_COLUMNS, "prediction"))
        draft.info.update(
            evaluate_against_target(draft.table("predictions")).first().asDict()
        )

    evaluation = run_stage(
        spark, f"{output}/evaluation", model.version, build_evaluation
    )
    _log_holdout_error(evaluation)
    return TrainingStages(split, tuning_result, model, evaluation)


def train_from_tables(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    movies_path: str,
    output: str,
    seed: int = VALIDATION_SEED,
) -> TrainingStages:
    """Run ``train_and_evaluate`` on Parquet tables, filtering out ratings outside the valid range."""
    dev, holdout = (
        spark.read.schema(RATINGS_SCHEMA).parquet(path).filter(on_scale())
        for path in (ratings_path, holdout_path)
    )
    movies = spark.read.schema(MOVIES_SCHEMA).parquet(movies_path)
    paths = [ratings_path, holdout_path, movies_path]
    return train_and_evaluate(
        dev, holdout, movies, output, [*paths, fingerprint(spark, *paths)], seed
    )


def publish_final_model(
    train: DataFrame,
    validation: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    output: str,
    grid: Sequence[float] = tuning.SHRINKAGE_GRID,
) -> Snapshot:
    """Tune on ``validation``, refit on ``train`` plus ``validation``, and evaluate on ``holdout``.

    The inputs must contain only valid ratings. The refit reuses the mean of ``train``, since the shrinkage was tuned
    with it. One snapshot is published atomically under ``output``, containing the model, which ``EffectsModel.load``
    reads without any rating table; the grid search ``curve``; and the saved model's hold-out metrics (``verdict``),
    which are also recorded in ``info``.
    """
    experiment = Experiment.holdout(train, validation, movies)
    with publishing(train.sparkSession, output) as draft:
        draft.write(curve=tuning.sweep_shrinkage(experiment, grid))
        lam = tuning.select_best_shrinkage(draft.table("curve"))
        fit_effects(
            train.unionByName(validation), movies, lam, mu=experiment.means[0]
        ).write_to(draft)
        draft.write(
            verdict=evaluate_against_target(
                EffectsModel.read_from(draft).predict(holdout, movies)
            )
        )
        metrics = draft.table("verdict").first()
        draft.info.update(
            n=experiment.sizes[0],
            lam=lam,
            rmse=metrics.rmse,
            meets_target=metrics.meets_target,
        )
    _log_holdout_error(draft)
    return draft


def evaluate_against_target(predictions: DataFrame) -> DataFrame:
    """Return the ``overall_error`` metrics with a ``meets_target`` flag for RMSE below ``TARGET_RMSE``."""
    return overall_error(predictions).select(
        "*", *named_exprs(meets_target=f"rmse < {double(TARGET_RMSE)}")
    )


def _log_holdout_error(evaluation: Snapshot) -> None:
    comparison = "below" if evaluation.info["meets_target"] else "not below"
    logger.info(
        "the hold-out error is %s, which is %s the target of %s",
        evaluation.info["rmse"],
        comparison,
        TARGET_RMSE,
    )
