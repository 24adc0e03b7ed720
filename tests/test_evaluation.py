"""Test the evaluation queries against hand-computed cases and pandas references, independently of their SQL."""

import math

import numpy as np
import pytest

from starsift.models import variance
from starsift.models.effects import EFFECTS, Shrinkage
from starsift.models.trials import Experiment, Split
from starsift.queries import modeling
from tests import brute_force
from tests.support import make_ratings_df, collect_sorted_rows

DEFAULT_SHRINKAGE = Shrinkage.of(4.8)


@pytest.fixture(scope="module")
def history(data_dir):
    return brute_force.load_facts(data_dir)


@pytest.fixture(scope="module")
def probe(data_dir, history):
    """Return the probe ratings whose levels for all five effects appear in the training history."""
    rows = brute_force.load_facts(data_dir, "probe_ratings")
    return rows[
        np.isfinite(brute_force.compute_predictions(history, rows, DEFAULT_SHRINKAGE))
    ]


def test_backtest_matches_separate_fit_per_year(spark, data_dir, history):
    expected = []
    for year in sorted(history.rating_year.dropna().unique())[1:]:
        train, test = (
            history[history.rating_year < year],
            history[history.rating_year == year],
        )
        terms = brute_force.contributions(train, test, DEFAULT_SHRINKAGE)
        errors = [
            brute_force.rmse(predicted, test.rating)
            for predicted in (terms[0], np.nansum(terms, axis=0))
        ]
        expected.append(
            (year, len(train), len(test), np.isnan(terms[1] + terms[2]).sum(), *errors)
        )
    np.testing.assert_allclose(
        collect_sorted_rows(modeling.yearly_backtest(spark, data_dir)), expected
    )


def test_cross_validation_matches_separate_fit_per_fold_and_shrinkage(
    spark, data_dir, history
):
    folds = (history.user_id % 5 + history.movie_id % 5) % 5
    expected = []
    for lam in range(2, 7):
        splits = [(history[folds != fold], history[folds == fold]) for fold in range(5)]
        fold_residuals = [
            (
                brute_force.compute_predictions(*split, Shrinkage.of(lam))
                - split[1].rating
            ).dropna()
            for split in splits
        ]
        pooled_rmse = brute_force.rmse(np.concatenate(fold_residuals), 0)
        expected += [
            (lam, fold, len(residuals), brute_force.rmse(residuals, 0), pooled_rmse)
            for fold, residuals in enumerate(fold_residuals)
        ]
    np.testing.assert_allclose(
        collect_sorted_rows(modeling.cross_validated_lambda(spark, data_dir)), expected
    )


def test_bucket_aggregation_bounds_output_rows_with_many_splits(spark):
    columns = [
        "id AS movie_id",
        "concat('Tale (', 1900 + id % 97, ')') AS title",
        "string(id % 101) AS genres",
    ]
    movies = spark.range(5000).selectExpr(*columns)
    columns = [
        "id % 30011 AS user_id",
        "id % 4999 AS movie_id",
        "3D AS rating",
        "id % 16 * 32000000 AS ts",
    ]
    ratings = spark.range(300_000).selectExpr(*columns, "int(id % 16) AS slice")
    experiment = Experiment(
        ratings, movies, [Split(tuple(range(year)), year) for year in range(1, 16)]
    )
    totals_df = experiment._total_buckets([(4.8, 4.8)], score_unseen=True)
    assert totals_df.count() / experiment._n_buckets <= 15 * (97 + 101 + 16 + 1)


def test_ablation_matches_refit_without_each_effect(spark, data_dir, history, probe):
    full_rmse = brute_force.compute_rmse(history, probe, DEFAULT_SHRINKAGE)
    actual = {
        row.effect: row[1:]
        for row in modeling.effect_ablation(spark, data_dir).collect()
    }
    for effect in EFFECTS:
        ablated_rmse = brute_force.compute_rmse(
            history, probe, DEFAULT_SHRINKAGE._replace(**{effect: math.inf})
        )
        assert actual[effect] == pytest.approx(
            (len(probe), ablated_rmse, ablated_rmse - full_rmse)
        )


def test_gains_are_paired_differences_of_squared_errors(
    spark, data_dir, history, probe
):
    nested_predictions = brute_force.contributions(
        history, probe, Shrinkage.of(0)
    ).cumsum(axis=0)
    actual = {
        row.effect: row[1:]
        for row in modeling.ladder_gain_significance(spark, data_dir).collect()
    }
    for effect, gains in zip(
        EFFECTS, -np.diff((nested_predictions - probe.rating.to_numpy()) ** 2, axis=0)
    ):
        assert actual[effect] == pytest.approx(
            (len(gains), gains.mean(), gains.std(ddof=1) / math.sqrt(len(gains)))
        )


def test_calibration_groups_predictions_by_nearest_half_star(
    spark, data_dir, history, probe
):
    scored = probe.assign(
        prediction=brute_force.compute_predictions(history, probe, DEFAULT_SHRINKAGE)
    )
    expected = []
    for half_stars, rows in scored.groupby((2 * scored.prediction).round()):
        errors = [
            brute_force.rmse(values, rows.rating)
            for values in (rows.prediction, rows.prediction.clip(0.5, 5))
        ]
        expected.append(
            (half_stars, len(rows), rows.prediction.mean(), rows.rating.mean(), *errors)
        )
    np.testing.assert_allclose(
        collect_sorted_rows(modeling.prediction_calibration(spark, data_dir)), expected
    )


def test_noise_floor_matches_hand_computed_values(spark):
    rerated_rows = [
        (1, 1, 2.0, 0),
        (1, 1, 4.0, 1),
        (1, 1, 4.0, 1),
        (1, 2, 3.0, 0),
        (1, 2, 3.0, 1),
        (1, 2, 3.0, 2),
    ]
    duplicate_rows = [(2, 1, 5.0, 0), (2, 1, 5.0, 0)]
    [actual] = collect_sorted_rows(
        variance.estimate_noise_floor(
            make_ratings_df(spark, rerated_rows + duplicate_rows)
        )
    )
    assert actual == pytest.approx((2, 5, 1, math.sqrt(2 / 3)))


def test_estimated_shrinkage_matches_known_variance_ratios(spark):
    """Variances: movie 1, user 1/4, noise 1. User variance counts as noise for the movie effect only."""
    rng = np.random.default_rng(1)
    users = rng.integers(4000, size=120_000)
    movies = rng.integers(1000, size=120_000)
    values = (
        rng.normal(size=1000)[movies]
        + 0.5 * rng.normal(size=4000)[users]
        + rng.normal(size=120_000)
    )
    ratings = make_ratings_df(
        spark, zip(users.tolist(), movies.tolist(), values.tolist(), [0] * len(values))
    )
    actual = {
        row.effect: row.lam for row in variance.estimate_shrinkage(ratings).collect()
    }
    assert actual == pytest.approx({"movie": 1.25, "user": 4}, rel=0.12)
