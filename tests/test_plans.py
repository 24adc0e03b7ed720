"""Tests for batch job outputs, failure recovery and idempotency."""

import subprocess
import sys
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from starsift.models import tuning
from starsift.models.effects import EffectsModel, Shrinkage, fit_effects
from starsift.models.evaluation import NESTED_MODEL_LABELS
from starsift.models.penalized import JointFit
from starsift.operators.features import enrich_with_movies
from starsift.plans import exploration, holdout, ingest, maintenance, training
from starsift.plans.study import run_study
from starsift.queries import loading, modeling
from starsift.queries.loading_sql import INGESTED_RATINGS
from starsift.session import settings
from starsift.sources.outputs import get_latest_output_path
from starsift.sources.snapshots import list_versions, open_snapshot
from starsift.sources.tables import FEED_SCHEMA, read_table, read_valid_ratings
from tests import brute_force
from tests.datasets import FEED_START
from tests.support import (
    assert_tables_equal,
    make_df,
    make_movies_df,
    make_ratings_df,
    collect_sorted_rows,
    run_sql,
)

STAGES = (
    "delivery",
    "holdout_split",
    "report",
    "validation_split",
    "tuning",
    "model",
    "evaluation",
)


@pytest.fixture(scope="module")
def study_output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="module")
def study(spark, data_dir, study_output):
    """Return a study that was interrupted during the refit and then restarted."""
    paths = loading.get_raw_file_dirs(spark, data_dir)
    with patch.object(
        training, "fit_effects", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_study(spark, *paths, study_output)
    return run_study(spark, *paths, study_output)


def test_restart_skips_completed_stages(spark, study, study_output):
    assert [
        len(list_versions(spark, f"{study_output}/{stage}")) for stage in STAGES
    ] == [1] * len(STAGES)


def test_study_preserves_all_ingested_ratings(study, data_dir):
    ingested_ratings = run_sql(INGESTED_RATINGS, data_dir)
    assert_tables_equal(
        study.ratings().select(ingested_ratings.column_names).toArrow(),
        ingested_ratings,
    )


def test_study_results_match_brute_force_on_same_split(study):
    facts = enrich_with_movies(
        study.ratings(), study.delivery.table("movies")
    ).toPandas()
    train_pdf, validation_pdf, holdout_pdf = (
        facts[facts.part == part] for part in ("train", "validation", "holdout")
    )
    validation_curve = [
        brute_force.compute_rmse(train_pdf, validation_pdf, Shrinkage.of(lam))
        for lam in tuning.SHRINKAGE_GRID
    ]
    best_lam = tuning.SHRINKAGE_GRID[np.argmin(validation_curve)]
    predictions = brute_force.compute_predictions(
        facts[facts.part != "holdout"],
        holdout_pdf,
        Shrinkage.of(best_lam),
        train_pdf.rating.mean(),
    )
    holdout_rmse = brute_force.rmse(predictions, holdout_pdf.rating)

    assert set(facts.lam) == {best_lam}
    assert facts[facts.part != "holdout"].prediction.isna().all()
    np.testing.assert_allclose(holdout_pdf.prediction, predictions)
    np.testing.assert_allclose(facts.holdout_rmse, holdout_rmse)
    np.testing.assert_allclose(
        [row.rmse for row in sorted(study.training.tuning.table("curve").collect())],
        validation_curve,
    )

    results = study.training.results().toPandas().sort_values("step")
    nested_model_rmses = [
        brute_force.compute_rmse(train_pdf, validation_pdf, shrinkage)
        for shrinkage in tuning.NESTED_MODEL_SHRINKAGES
    ]
    np.testing.assert_allclose(
        results.rmse, [*nested_model_rmses, min(validation_curve), holdout_rmse]
    )
    np.testing.assert_allclose(results.mu, train_pdf.rating.mean())
    assert list(results.lam) == [0] * 6 + [best_lam] * 2
    assert study.training.evaluation.info["meets_target"] == (holdout_rmse < 0.8649)


def test_report_describes_dev_set(study):
    n_dev = study.holdout_split.table("dev").count()
    report = study.report
    assert report.table("shape").first().n_rows == n_dev
    assert sum(row.n for row in report.table("hist_rating").collect()) == n_dev
    assert {
        total
        for _, total in report.table("group_statistics")
        .groupBy("section")
        .sum("n")
        .collect()
    } == {n_dev}
    for name in exploration.BOX_PLOTS:
        assert (
            sum(row.n_outliers for row in report.table(name).collect())
            == report.table(f"{name}_outliers").count()
        )


def test_train_tune_evaluate_scores_holdout_with_train_mean(spark, awkward_dir):
    *validation_results, holdout_result = sorted(
        modeling.train_tune_evaluate(spark, awkward_dir).collect()
    )
    facts = brute_force.load_facts(awkward_dir), brute_force.load_facts(
        awkward_dir, "exam_ratings"
    )
    assert [row.model for row in validation_results] == [
        *NESTED_MODEL_LABELS,
        "Regularization",
    ]
    assert (holdout_result.model, holdout_result.lam) == (
        "Final hold-out",
        validation_results[-1].lam,
    )
    assert holdout_result.mu != facts[0].rating.mean()
    assert holdout_result.rmse == pytest.approx(
        brute_force.compute_rmse(
            *facts, Shrinkage.of(holdout_result.lam), holdout_result.mu
        )
    )


def test_application_exit_keeps_final_model_and_cleans_up_scratch_dir(
    spark, awkward_dir, tmp_path
):
    script = f"""
from starsift.queries.modeling import final_holdout_rmse
from starsift.session import build_session
options = {{"spark.checkpoint.dir": "{tmp_path}", "spark.sql.shuffle.partitions": "2"}}
options["spark.driver.extraJavaOptions"] = "{spark.conf.get("spark.driver.extraJavaOptions")}"
print(final_holdout_rmse(build_session("local[2]", options), "{awkward_dir}").first().rmse)"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], timeout=300
    )
    assert [path.name for path in tmp_path.glob("starsift-*")] == ["starsift-output"]

    with settings(
        spark, {"spark.starsift.output.dir": str(tmp_path / "starsift-output")}
    ):
        path = get_latest_output_path(spark, "final-model")
    exam_ratings = read_valid_ratings(spark, awkward_dir, "exam_ratings")
    movies = read_table(spark, awkward_dir, "movies")
    metrics = training.evaluate_against_target(
        EffectsModel.load(spark, path).predict(exam_ratings, movies)
    ).first()
    assert metrics.rmse == pytest.approx(float(stdout.split()[-1]))
    assert open_snapshot(spark, path).table("curve").count() == len(
        tuning.SHRINKAGE_GRID
    )


def test_study_returns_no_rows_for_empty_input(spark, empty_dir):
    assert modeling.full_rating_study(spark, empty_dir).isEmpty()


def test_validate_coverage_rejects_cold_start_holdout_rows(spark):
    with pytest.raises(ValueError, match="1 hold-out rating"):
        holdout.validate_coverage(
            make_ratings_df(spark, [(1, 2, 3.0, 0)]),
            make_ratings_df(spark, [(1, 1, 3.0, 0)]),
        )


def test_build_facts_quarantines_bad_lines_counts_unmatched_ratings_and_overwrites_output(
    spark, tmp_path
):
    # These files, including their malformed lines, are synthetic test data.
    (tmp_path / "r.dat").write_text(
        "1::10::4::0\n1::10::4::0\n2::99::3::0\n2::10::four::0\n"
    )
    (tmp_path / "m.dat").write_text("10::Tale (1999)::Drama\nid::title::genres\n")
    for _ in range(2):
        ingest.build_facts(
            spark,
            str(tmp_path / "r.dat"),
            str(tmp_path / "m.dat"),
            str(tmp_path / "out"),
        )
    snapshot = open_snapshot(spark, str(tmp_path / "out"))
    assert Counter(row.title for row in snapshot.table("facts").collect()) == {
        "Tale (1999)": 2,
        None: 1,
    }
    assert snapshot.info["n_unlisted_ratings"] == 1
    assert collect_sorted_rows(
        snapshot.table("rejected_ratings").select("line", "status")
    ) == [("2::10::four::0", "bad_rating")]
    assert collect_sorted_rows(
        snapshot.table("rejected_movies").select("line", "status")
    ) == [("id::title::genres", "bad_id")]


def test_merge_catalog_is_atomic_and_idempotent(spark, tmp_path):
    (tmp_path / "m.dat").write_text(
        "1::New Title::\n2::Same::Drama\n4::Added::Comedy\nno id\n"
    )
    existing_rows = [
        (1, "Old Title", "Drama"),
        (2, "Same", "Drama"),
        (3, "Untouched", ""),
    ]
    merge_args = (
        spark,
        str(tmp_path / "m.dat"),
        str(tmp_path),
        make_movies_df(spark, existing_rows),
    )
    catalog_path = str(tmp_path / "catalog")

    with patch.object(
        maintenance, "materialize", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        maintenance.merge_catalog(*merge_args)
    assert (
        collect_sorted_rows(open_snapshot(spark, catalog_path).table("movies"))
        == existing_rows
    )

    actions = [
        row[-1] for row in collect_sorted_rows(maintenance.merge_catalog(*merge_args))
    ]
    assert actions == ["updated", "unchanged", "unchanged", "inserted"]
    versions = list_versions(spark, catalog_path)
    assert {row.action for row in maintenance.merge_catalog(*merge_args).collect()} == {
        "unchanged"
    }
    assert list_versions(spark, catalog_path) == versions
    merged_rows = collect_sorted_rows(
        open_snapshot(spark, catalog_path).table("movies")
    )
    assert merged_rows == [
        (1, "New Title", None),
        *existing_rows[1:],
        (4, "Added", "Comedy"),
    ]

    (tmp_path / "m.dat").write_text("none either\n")
    maintenance.merge_catalog(*merge_args)
    quarantined_df = maintenance.catalog_quarantine(spark, str(tmp_path)).read()
    assert collect_sorted_rows(quarantined_df) == [
        ("no id", "bad_id"),
        ("none either", "bad_id"),
    ]


def test_feed_merge_is_order_independent_and_idempotent(spark, tmp_path, either_join):
    def make_feed_df(*events):
        return make_df(spark, [(*event, FEED_START) for event in events], FEED_SCHEMA)

    current_ratings = maintenance.CurrentRatings(spark, str(tmp_path))
    history = [
        (1, 1, 2.0, 50),
        (1, 1, 3.0, 50),
        (1, 2, 5.0, 50),
        (1, 3, 4.0, None),
        (1, 5, 1.0, 0),
    ]
    current_ratings.seed(make_ratings_df(spark, history))
    newer_feed = make_feed_df(
        (9, 1, 2, 1.0, 50),
        (8, 1, 1, 5.0, 49),
        (7, 1, 3, 0.5, None),
        (6, 1, 4, 2.5, 1),
        (5, 1, 1, None, 99),
    )
    assert [
        row[-1] for row in collect_sorted_rows(current_ratings.merge(newer_feed))
    ] == ["kept", "updated", "updated", "inserted", "kept"]
    assert collect_sorted_rows(
        current_ratings.quarantine.read().select("event_id")
    ) == [(5,)]

    for noop_feed in (
        newer_feed,
        make_feed_df((4, 1, 2, 4.5, 50), (3, 1, 2, 99.0, 60)),
    ):
        assert {row.action for row in current_ratings.merge(noop_feed).collect()} == {
            "kept"
        }
    expected = [
        (1, 1, 3.0, 50),
        (1, 2, 1.0, 50),
        (1, 3, 0.5, None),
        (1, 4, 2.5, 1),
        (1, 5, 1.0, 0),
    ]
    assert collect_sorted_rows(current_ratings.read()) == expected
    assert collect_sorted_rows(
        current_ratings.quarantine.read().select("event_id")
    ) == [(3,), (5,)]
    assert len(list_versions(spark, f"{tmp_path}/current_ratings/changes")) == 1


def test_refresh_model_is_idempotent_and_keeps_previous_version(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path)
    original_model = fit_effects(
        *modeling.load_training_tables(spark, awkward_dir), Shrinkage(1, 2, 3, 4, 5)
    )
    original_model.save(spark, path)
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("ratings", "rating_feed", "movies")
    ]
    first_refresh, second_refresh = (
        maintenance.refresh_model(path, *tables).drop("old_coef").toArrow()
        for _ in range(2)
    )
    assert_tables_equal(second_refresh, first_refresh)
    oldest_model = EffectsModel.load(spark, path, list_versions(spark, path)[0])
    latest_model = EffectsModel.load(spark, path)
    assert oldest_model.n == original_model.n < latest_model.n
    assert latest_model.shrinkage == original_model.shrinkage

    JointFit(original_model, loss=1.0, lower_bound=1.0, iterations=1).save(spark, path)
    with pytest.raises(ValueError, match="plain additive model"):
        maintenance.refresh_model(path, *tables)
