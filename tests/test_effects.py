from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from starsift.models import tuning
from starsift.models.effects import (
    EFFECTS,
    EffectsModel,
    Shrinkage,
    fit_effects,
    fit_effects_batch,
)
from starsift.models.penalized import JointFit, fit_jointly
from starsift.models.trials import Experiment
from starsift.operators import joins
from starsift.queries import modeling
from starsift.session import settings
from starsift.sources.tables import read_table, read_valid_ratings
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    make_df,
    make_movies_df,
    make_ratings_df,
    collect_sorted_rows,
    collect_stage_metrics,
)

IN_2000 = 960_000_000
IN_2001 = 990_000_000
IN_2002 = 1_020_000_000

MOVIES = [
    (10, "A (1995)", "Comedy|Drama"),
    (20, "B (2000)", "Comedy|Drama"),
    (30, "C (1995)", "Thriller"),
]
TRAIN = [
    (1, 10, 5.0, IN_2000),
    (1, 20, 3.0, IN_2000),
    (2, 10, 4.0, IN_2001),
    (2, 30, 2.0, IN_2001),
    (3, 10, 4.5, IN_2000),
    (3, 20, 2.5, IN_2001),
]
VALIDATION = [(1, 30, 3.0, IN_2001), (2, 20, 2.0, IN_2000)]

# Hand-computed coefficients by shrinkage, with effects in fitting order and levels in ascending order.
COEFFICIENTS = {
    0: [
        [1, -3 / 4, -3 / 2],
        [3 / 8, -1 / 4, -1 / 8],
        [-1 / 20, 1 / 4],
        [3 / 80, -3 / 40],
        [11 / 120, -11 / 120],
    ],
    2: [
        [3 / 5, -3 / 8, -1 / 2],
        [31 / 160, -11 / 40, -9 / 160],
        [9 / 140, -29 / 120],
        [1111 / 10080, -569 / 2240],
        [13799 / 100800, -19597 / 100800],
    ],
}


@pytest.mark.parametrize("shrinkage", COEFFICIENTS)
def test_coefficients_match_hand_computed_values(spark, shrinkage):
    model = fit_effects(
        make_ratings_df(spark, TRAIN), make_movies_df(spark, MOVIES), shrinkage
    )
    assert (model.mu, model.n) == (3.5, 6)
    for effect, expected in zip(EFFECTS, COEFFICIENTS[shrinkage]):
        assert [
            coef for _, _, coef in collect_sorted_rows(model.effects[effect])
        ] == pytest.approx(expected)


def test_rmse_matches_hand_computed_values(spark):
    train = make_ratings_df(spark, TRAIN)
    validation = make_ratings_df(spark, VALIDATION)
    experiment = Experiment.holdout(train, validation, make_movies_df(spark, MOVIES))
    comparison_rows = sorted(
        tuning.build_comparison_table(
            tuning.score_comparison_trials(experiment, [2]), [2]
        ).collect()
    )
    expected = [1.118034, 0.883883, 0.565962, 0.414201, 0.356743, 0.448309, 0.571368]
    assert [row.rmse for row in comparison_rows] == pytest.approx(expected, abs=1e-6)


def test_saved_model_predictions_are_unclipped_and_null_for_unseen_levels(
    spark, tmp_path
):
    movies = make_movies_df(spark, [*MOVIES, (40, "New (2000)", "Thriller")])
    fit_effects(
        make_ratings_df(spark, [*TRAIN, (4, 30, 5.0, IN_2000)]), movies, 0
    ).save(spark, str(tmp_path))
    input_df = make_ratings_df(
        spark, [(1, 10, None, IN_2002), (1, 40, None, IN_2000), (4, 10, None, IN_2000)]
    )
    scored_df = EffectsModel.load(spark, str(tmp_path)).predict(input_df, movies)
    new_year, new_movie, high_bias_user = scored_df.orderBy(
        "user_id", "movie_id"
    ).collect()
    assert new_year.b_rating_year is None and new_year.prediction is None
    assert (
        new_movie.b_movie is None
        and new_movie.b_genres is not None
        and new_movie.prediction is None
    )
    assert high_bias_user.prediction > 5


def test_best_shrinkage_prefers_smallest_on_tie_and_ignores_null_rmse(spark):
    scores = make_df(
        spark,
        [(0, 0, None), (1, 5, 1.0), (2, 5, 1.0)],
        "trial int, n bigint, rmse double",
    )
    curve = tuning.build_sweep_curve(scores, [1, 2, 3])
    assert [row.is_best for row in sorted(curve.collect())] == [False, True, False]
    assert tuning.select_best_shrinkage(curve) == 2


def test_rejects_negative_shrinkage():
    with pytest.raises(ValueError):
        Shrinkage.of(-1)


def test_trials_match_brute_force_when_skewed_users_span_buckets(
    spark, data_dir, either_join
):
    """Skew the data by assigning a third of all ratings to one user and a sixth to another."""
    skew_expr = (
        "CASE WHEN ts % 3 = 0 THEN 1 WHEN ts % 6 = 1 THEN 2 ELSE user_id END AS user_id"
    )
    tables = ("ratings", "probe_ratings")
    columns = [skew_expr, "movie_id", "rating", "ts"]
    train, test = (
        read_valid_ratings(spark, data_dir, name).selectExpr(columns) for name in tables
    )
    trials = [Shrinkage.of(0), Shrinkage.of(3), Shrinkage(1, 20, 300, 4, 5)]
    experiment = Experiment.holdout(
        train, test, read_table(spark, data_dir, "movies"), ratings_per_user_shard=200
    )

    facts = [
        brute_force.load_facts(
            data_dir, f"(SELECT * REPLACE ({skew_expr}) FROM {name})"
        )
        for name in tables
    ]
    expected = [brute_force.compute_rmse(*facts, trial) for trial in trials]
    scores = sorted(tuning.score_trials(experiment, trials).collect())
    assert [row.rmse for row in scores] == pytest.approx(expected, rel=1e-10)


def test_shrinkage_search_finds_coordinate_wise_optimum(spark, data_dir):
    best_by_effect = {
        row.effect: row
        for row in modeling.per_effect_lambda_search(spark, data_dir).collect()
    }
    best = Shrinkage(**{effect: row.lam for effect, row in best_by_effect.items()})
    facts = brute_force.load_facts(data_dir), brute_force.load_facts(
        data_dir, "probe_ratings"
    )
    assert best_by_effect["user"].rmse == pytest.approx(
        brute_force.compute_rmse(*facts, best), rel=1e-10
    )

    candidates = [
        best._replace(**{effect: lam})
        for effect in EFFECTS
        for lam in tuning.SHRINKAGE_GRID
    ]
    candidates += map(Shrinkage.of, tuning.SHRINKAGE_GRID)
    assert (
        min(brute_force.compute_rmse(*facts, candidate) for candidate in candidates)
        >= best_by_effect["user"].rmse - 1e-6
    )


def build_ridge_problem(facts):
    """Return the dense design matrix for the four effects (columns named by effect and level) and centred ratings."""
    levels = facts[["movie_id", "user_id", "genres", "release_year"]].astype(
        {"release_year": "Int64"}
    )
    levels = levels.astype("string").fillna("missing")
    return (
        pd.get_dummies(levels, prefix=list(EFFECTS[:4]), dtype=float),
        facts.rating - facts.rating.mean(),
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_joint_fit_minimizes_ridge_loss(request, spark, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    design, target = build_ridge_problem(brute_force.load_facts(folder))

    def ridge_loss(coefs):
        return ((target - design @ coefs) ** 2).sum() + 4.8 * (coefs**2).sum()

    min_loss = ridge_loss(
        np.linalg.solve(
            design.T @ design + 4.8 * np.eye(design.shape[1]), design.T @ target
        )
    )
    fit_jointly(*modeling.load_training_tables(spark, folder)).save(
        spark, str(tmp_path)
    )
    fit = JointFit.load(spark, str(tmp_path))
    coefs_pdf = fit.model.coefficients(with_mu=False).toPandas()
    coefs_pdf.index = coefs_pdf.effect + "_" + coefs_pdf.level.fillna("missing")

    assert coefs_pdf.n.to_dict() == design.sum().to_dict()
    assert fit.loss == pytest.approx(ridge_loss(coefs_pdf.coef))
    assert fit.lower_bound <= min_loss <= fit.loss <= 1.001 * min_loss


def test_joint_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_jointly(
            make_ratings_df(spark, TRAIN),
            make_movies_df(spark, MOVIES),
            tolerance=1e-12,
            max_iterations=1,
        )


def test_iterative_fits_terminate_on_empty_tables(spark, empty_dir):
    assert modeling.penalized_effects(spark, empty_dir).isEmpty()
    assert [
        row.rmse
        for row in modeling.per_effect_lambda_search(spark, empty_dir).collect()
    ] == [None] * 5


def test_batch_fit_above_broadcast_threshold_shuffles_most_ratings_once_without_materializing(
    spark,
):
    """Use skewed data: 20 movies have 90% of the ratings, and one user with 20% is split across several tasks."""
    key_exprs = (
        "IF(id % 5 = 1, 0, id % 101) AS user_id",
        "IF(id % 10 = 0, id % 9001, id % 20) AS movie_id",
    )
    ratings = spark.range(60_000).selectExpr(
        *key_exprs, "double(1 + id % 7 / 2) AS rating", "0L AS ts"
    )
    movies = make_movies_df(spark, MOVIES)
    expected = [fit_effects(ratings, movies, shrinkage) for shrinkage in (0, 3)]
    actual = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8KB"}), patch.object(
        joins, "ROWS_PER_TASK", 5000
    ):
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(fit_effects_batch(ratings, movies, [0, 3]))
        )
    assert (
        sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 1.5 * 60_000
    )
    for model, reference in zip(actual, expected, strict=True):
        assert_tables_equal(
            model.coefficients().toArrow(), reference.coefficients().toArrow()
        )
