"""Tests for the factor model, the forest model and their ensemble on held-out ratings."""

import numpy as np
import pytest
from starsift.queries import modeling
from starsift.queries.shared_sql import (
    rating_facts_sql,
    single_fit_ctes,
    single_score_sql,
)
from starsift.sources.tables import RATING_COLUMNS
from tests.brute_force import rmse
from tests.support import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def training(spark, data_dir):
    return modeling.load_training_tables(spark, data_dir)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query, table",
    [
        (modeling.factor_model_predictions, "probe_ratings"),
        (modeling.forest_model_predictions, "probe_ratings"),
        (modeling.neighbor_model_predictions, "probe_ratings"),
        (modeling.ensemble_predictions, "exam_ratings"),
    ],
)
def test_every_covered_row_gets_finite_predictions(
    request, spark, query, table, folder
):
    folder = request.getfixturevalue(folder)
    result = query(spark, folder).toArrow()
    covered_rows_sql = f"""
        WITH {single_fit_ctes("additive", 4.8)}
        SELECT user_id, movie_id, rating, ts, prediction AS baseline
        FROM {single_score_sql("additive", rating_facts_sql(table))} WHERE prediction IS NOT NULL"""
    assert_tables_equal(
        result.select([*RATING_COLUMNS, "baseline"]), run_sql(covered_rows_sql, folder)
    )
    assert np.isfinite(result.drop_columns(list(RATING_COLUMNS)).to_pandas()).all(
        axis=None
    )
