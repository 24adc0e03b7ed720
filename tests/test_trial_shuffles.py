"""Test shuffle volume when tuning with many distinct genre strings and shrinkage values."""

from unittest.mock import patch

import pytest

from starsift.models import trials, tuning
from starsift.models.effects import fit_effects
from starsift.models.evaluation import overall_error
from tests.support import count_shuffled_rows

N_GENRES = 100


def test_aggregation_shares_shuffled_rows_across_shrinkage_values(spark):
    movies_df = spark.range(N_GENRES).selectExpr(
        "id AS movie_id", "'Tale (1999)' AS title", "string(id) AS genres"
    )
    columns = (
        "id DIV 30 AS user_id",
        f"id % {N_GENRES} AS movie_id",
        "double(1 + id % 7 / 2) AS rating",
        "0L AS ts",
    )
    train_df, test_df = (
        spark.range(0, 20_000, step).selectExpr(*columns) for step in (1, 11)
    )
    experiment = trials.Experiment.holdout(train_df, test_df, movies_df)
    with patch.object(
        trials, "materialize", wraps=trials.materialize
    ) as materialize_spy:
        rmse_by_lam = {
            row.lam: row.rmse for row in tuning.sweep_shrinkage(experiment).collect()
        }

    totals_df = materialize_spy.call_args_list[0].args[0]
    assert (
        count_shuffled_rows(spark, totals_df.toArrow) - 22_000
        < experiment._n_buckets * N_GENRES * len(rmse_by_lam) / 4
    )
    for lam in (3.3, 3.4, 6.0):
        expected = overall_error(
            fit_effects(train_df, movies_df, lam).predict(test_df, movies_df)
        ).first()
        assert rmse_by_lam[lam] == pytest.approx(expected.rmse, rel=1e-11)
