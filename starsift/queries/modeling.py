"""Queries that train, tune and evaluate rating prediction models.

Models are trained on ``ratings``, compared and tuned on ``probe_ratings`` (the validation set), and evaluated on
``exam_ratings`` (the test set).
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.expressions import double, named_exprs
from starsift.models import evaluation, tuning, variance
from starsift.models.effects import (
    DEFAULT_SHRINKAGE,
    EFFECTS,
    EffectsModel,
    fit_effects,
    fit_effects_batch,
)
from starsift.models.ensemble import fit_ensemble
from starsift.models.factors import fit_factors
from starsift.models.forest import fit_forest
from starsift.models.neighbors import fit_neighbors
from starsift.models.penalized import fit_jointly
from starsift.models.trials import Experiment
from starsift.plans import maintenance, training
from starsift.plans.study import run_study
from starsift.queries.loading import get_raw_file_dirs
from starsift.sources.outputs import new_output_path
from starsift.sources.snapshots import Snapshot, open_snapshot, publish
from starsift.sources.tables import (
    RATING_COLUMNS,
    read_table,
    read_valid_ratings,
    table_path,
)


def load_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid historical ratings and the movie catalog."""
    return read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")


def fit_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the additive model with the default shrinkage, save it to a new directory, and return the path."""
    path = new_output_path(spark, "effects-model")
    fit_effects(*load_training_tables(spark, data_dir)).save(spark, path)
    return path


def plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean and the five unregularized effects, fitted sequentially as mean residuals."""
    return fit_effects(
        *load_training_tables(spark, data_dir), shrinkage=0
    ).coefficients()


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model with every effect shrunk towards zero, and return its coefficients."""
    return EffectsModel.load(spark, fit_and_save_model(spark, data_dir)).coefficients()


def penalized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four effects jointly by minimizing the penalized loss, save the model, and return its coefficients."""
    fit_result = fit_jointly(*load_training_tables(spark, data_dir)).save(
        spark, new_output_path(spark, "joint-model")
    )
    return fit_result.model.coefficients(with_mu=False)


def refresh_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved model with the rating feed, and return the old and new coefficients."""
    history, feed, movies = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "rating_feed", "movies")
    )
    return maintenance.refresh_model(
        fit_and_save_model(spark, data_dir), history, feed, movies
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row, valid or not, with the saved model, and write predictions with per-effect contributions."""
    model = EffectsModel.load(spark, fit_and_save_model(spark, data_dir))
    scored = model.predict(
        read_table(spark, data_dir, "exam_ratings"),
        read_table(spark, data_dir, "movies"),
    )
    predictions = scored.select(
        *RATING_COLUMNS, *[f"b_{effect}" for effect in EFFECTS], "prediction"
    )
    return publish(
        spark, new_output_path(spark, "predictions"), predictions=predictions
    ).table("predictions")


def probe_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE for known users and movies, and count the missing predictions."""
    return evaluation.warm_start_error(_fit_and_score(spark, data_dir)[0])


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's bias and error per genre combination, release year and rating year."""
    return evaluation.error_by_segment(_fit_and_score(spark, data_dir)[0])


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per prediction bucket, with RMSE before and after clipping to the scale."""
    return evaluation.calibration(_fit_and_score(spark, data_dir)[0])


def cold_start_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error for cold-start users and movies, which the standard evaluation excludes."""
    return evaluation.error_by_coverage(
        *_fit_and_score(spark, data_dir, "exam_ratings")
    )


def ladder_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each added effect's paired MSE reduction, with a standard error to assess its significance."""
    return evaluation.effect_gains(*_fit_and_score(spark, data_dir, shrinkage=0))


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error with and without shrinkage, bucketed by the movie's or user's rating count."""
    ratings, movies = load_training_tables(spark, data_dir)
    unregularized, regularized = fit_effects_batch(
        ratings, movies, [0, DEFAULT_SHRINKAGE]
    )
    return evaluation.error_by_support(
        read_valid_ratings(spark, data_dir, "probe_ratings"),
        movies,
        unregularized,
        regularized,
    )


def model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of six nested unregularized models, from the global mean to all five effects."""
    return evaluation.nested_model_errors(*_fit_and_score(spark, data_dir, shrinkage=0))


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error for 41 shrinkage values from 2 to 6, and flag the best one."""
    return tuning.sweep_shrinkage(_build_probe_experiment(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the six nested models and the best regularized model, with the RMSE reduction at each step."""
    return tuning.build_comparison_table(
        tuning.score_comparison_trials(_build_probe_experiment(spark, data_dir))
    ).drop("n")


def per_effect_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a separate shrinkage for each of the five effects until no single change lowers the error."""
    return tuning.build_shrinkage_table(_build_probe_experiment(spark, data_dir))


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error with each effect omitted in turn."""
    return tuning.run_ablation(_build_probe_experiment(spark, data_dir))


def estimated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movie and user shrinkage from variance components, without a hyperparameter search."""
    return variance.estimate_shrinkage(read_valid_ratings(spark, data_dir))


def rating_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the irreducible error from the variance of users' repeat ratings of the same movie."""
    return variance.estimate_noise_floor(read_valid_ratings(spark, data_dir))


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five shrinkage values with five-fold cross-validation instead of a single split."""
    return tuning.cross_validate(*load_training_tables(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each year's ratings, training only on earlier years."""
    return tuning.backtest(*load_training_tables(spark, data_dir))


def final_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the validation set, refit on training plus validation data, save the model, and report the test RMSE."""
    snapshot = _publish_final_model(spark, data_dir)
    param_cols = named_exprs(
        lam=double(snapshot.info["lam"]), mu=double(snapshot.info["mu"])
    )
    return snapshot.table("verdict").select(*param_cols, "*")


def publish_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit, evaluate and publish the final model, and return its coefficients reloaded from the snapshot."""
    snapshot = open_snapshot(spark, _publish_final_model(spark, data_dir).path)
    summary_cols = named_exprs(
        lam=double(snapshot.info["lam"]), holdout_rmse=double(snapshot.info["rmse"])
    )
    return EffectsModel.read_from(snapshot).coefficients().select("*", *summary_cols)


def train_tune_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the historical ratings, compare models, tune, refit and score the test set; return the eight results."""
    paths = [
        table_path(data_dir, name) for name in ("ratings", "exam_ratings", "movies")
    ]
    return training.train_from_tables(
        spark, *paths, new_output_path(spark, "training")
    ).results()


def full_rating_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end study on the raw files, and return every rating with its split and holdout prediction."""
    return run_study(
        spark, *get_raw_file_dirs(spark, data_dir), new_output_path(spark, "study")
    ).ratings()


def factor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a latent factor model, and score the validation rows that have an additive baseline prediction."""
    ratings, movies = load_training_tables(spark, data_dir)
    model = fit_factors(ratings, movies, fit_effects(ratings, movies)).save(
        spark, new_output_path(spark, "factor-model")
    )
    return model.predict(
        read_valid_ratings(spark, data_dir, "probe_ratings"), movies
    ).filter("baseline IS NOT NULL")


def forest_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest, and score the validation rows that have an additive baseline prediction."""
    ratings, movies = load_training_tables(spark, data_dir)
    model = fit_forest(ratings, movies, fit_effects(ratings, movies)).save(
        spark, new_output_path(spark, "forest-model")
    )
    return model.predict(
        read_valid_ratings(spark, data_dir, "probe_ratings"), movies
    ).filter("baseline IS NOT NULL")


def neighbor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an item-based neighborhood model, and score the validation rows that have an additive baseline prediction.

    The model adjusts the baseline using the user's own ratings of similar movies.
    """
    ratings, movies = load_training_tables(spark, data_dir)
    model = fit_neighbors(ratings, movies, fit_effects(ratings, movies))
    return model.predict(
        read_valid_ratings(spark, data_dir, "probe_ratings"), movies
    ).filter("baseline IS NOT NULL")


def ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an ensemble, and score the test rows that have an additive baseline prediction.

    The additive, factor and forest models are blended on the validation set.
    """
    ratings, movies = load_training_tables(spark, data_dir)
    validation, test = (
        read_valid_ratings(spark, data_dir, name)
        for name in ("probe_ratings", "exam_ratings")
    )
    model = fit_ensemble(ratings, validation, movies).save(
        spark, new_output_path(spark, "ensemble-model")
    )
    return model.predict(test, movies).filter("baseline IS NOT NULL")


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "probe_ratings",
    shrinkage: float = DEFAULT_SHRINKAGE,
) -> tuple[DataFrame, EffectsModel]:
    ratings, movies = load_training_tables(spark, data_dir)
    model = fit_effects(ratings, movies, shrinkage)
    return model.predict(read_valid_ratings(spark, data_dir, table_name), movies), model


def _publish_final_model(spark: SparkSession, data_dir: str) -> Snapshot:
    ratings, movies = load_training_tables(spark, data_dir)
    validation, test = (
        read_valid_ratings(spark, data_dir, name)
        for name in ("probe_ratings", "exam_ratings")
    )
    return training.publish_final_model(
        ratings, validation, test, movies, new_output_path(spark, "final-model")
    )


def _build_probe_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    ratings, movies = load_training_tables(spark, data_dir)
    return Experiment.holdout(
        ratings, read_valid_ratings(spark, data_dir, "probe_ratings"), movies
    )
